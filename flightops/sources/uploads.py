"""Dashboard uploads: all-text flight files whose columns use one of several alias names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import first_present, trim_cell

# Alias columns per field, highest priority first, as the dashboard resolves them.
AIRCRAFT_ALIASES = ["TAIL_NUMBER", "TAIL", "TAIL_NO", "TAILNUM", "TAIL_NUM", "N_NUMBER", "REG",
                    "REGISTRATION", "MKT_CARRIER_FL_NUM", "FLIGHT_NUMBER", "FL_NUM", "FLT_NO", "FLIGHT"]
ORIGIN_ALIASES = ["ORIGIN", "ORIG", "SOURCE", "DEPARTURE", "DEPART", "FROM", "ORIGIN_AIRPORT", "ORIGIN_CITY"]
DESTINATION_ALIASES = ["DESTINATION_AIRPORT", "DEST", "DEST_AIRPORT", "DEST_CITY", "ARRIVAL", "TO"]
CARRIER_ALIASES = ["MKT_UNIQUE_CARRIER", "CARRIER", "AIRLINE", "OP_UNIQUE_CARRIER", "OP_CARRIER"]

KEY_COLUMNS = ("LINE_ID", "UPLOAD_ID")


def read_text_table(spark: SparkSession, path: str) -> DataFrame:
    """Lenient all-text CSV read: headers and cells trimmed, short rows padded with ''.

    Spark's permissive CSV mode already drops surplus cells and leaves missing ones
    null; nulls then become empty strings so the table matches the all-text model.
    """
    raw = (spark.read.option("header", True).option("mode", "PERMISSIVE")
           .option("inferSchema", False).option("multiLine", True).csv(path))
    return as_text_table(raw)


def as_text_table(df: DataFrame, keep: tuple[str, ...] = KEY_COLUMNS) -> DataFrame:
    """Every column (but ``keep``) as trimmed text; missing cells become ''."""
    cols = []
    seen = set()
    for c in df.columns:
        name = c.strip().upper()
        if name in seen:
            continue
        seen.add(name)
        if name in keep:
            cols.append(F.col(f"`{c}`").alias(name))
        else:
            cols.append(F.coalesce(trim_cell(F.col(f"`{c}`").cast("string")), F.lit("")).alias(name))
    return df.select(*cols)


def resolve_aliases(df: DataFrame) -> DataFrame:
    """Adds aircraft, origin, destination and carrier: per row the first non-empty alias value.

    Alias columns absent from the table are skipped; values keep their case.
    """
    cols = df.columns
    return df.withColumns({
        "aircraft": first_present(AIRCRAFT_ALIASES, cols),
        "origin": first_present(ORIGIN_ALIASES, cols),
        "destination": first_present(DESTINATION_ALIASES, cols),
        "carrier": first_present(CARRIER_ALIASES, cols),
    })


def resolved_uploads(df: DataFrame) -> DataFrame:
    """line_id, upload_id and the four resolved fields of each upload line."""
    return (resolve_aliases(as_text_table(df))
            .select(F.col("LINE_ID").alias("line_id"), F.col("UPLOAD_ID").alias("upload_id"),
                    "aircraft", "origin", "destination", "carrier"))
