"""Flight history in the history dialect: column check, dates, series keys, canonical names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import HISTORY_DATE_FORMATS, date_from_parts, parse_date
from ..functions.text import clean_code, nan_to_null

# The twenty columns every history file must have, besides a date.
HISTORY_COLUMNS = [
    "DAY_OF_WEEK", "AIRLINE", "FLIGHT_NUMBER", "TAIL_NUMBER", "ORIGIN_AIRPORT",
    "DESTINATION_AIRPORT", "SCHEDULED_DEPARTURE", "DEPARTURE_TIME", "DEPARTURE_DELAY", "DISTANCE",
    "SCHEDULED_ARRIVAL", "ARRIVAL_TIME", "ARRIVAL_DELAY", "CANCELLED", "CANCELLATION_REASON",
    "AIR_SYSTEM_DELAY", "SECURITY_DELAY", "AIRLINE_DELAY", "LATE_AIRCRAFT_DELAY", "WEATHER_DELAY",
]
DATE_PARTS = ["YEAR", "MONTH", "DAY"]

HISTORY_RENAMES = {
    "ORIGIN_AIRPORT": "origin",
    "DESTINATION_AIRPORT": "dest",
    "SCHEDULED_DEPARTURE": "crs_dep_time",
    "SCHEDULED_ARRIVAL": "crs_arr_time",
    "DEPARTURE_DELAY": "dep_delay",
    "ARRIVAL_DELAY": "arr_delay",
    "AIRLINE_DELAY": "carrier_delay",
    "AIR_SYSTEM_DELAY": "nas_delay",
}

HISTORY_OUTPUT = [
    "row_id", "fl_date", "day_of_week", "airline", "flight_number", "tail_number", "origin", "dest",
    "route", "crs_dep_time", "departure_time", "dep_delay", "distance", "crs_arr_time",
    "arrival_time", "arr_delay", "cancelled", "cancellation_reason", "nas_delay", "security_delay",
    "carrier_delay", "late_aircraft_delay", "weather_delay",
]


class MissingColumnsError(ValueError):
    """A table lacks columns a job needs."""


def require_columns(df: DataFrame, all_of: list[str], any_of: list[list[str]] | None = None,
                    what: str = "table") -> None:
    """Fails naming every missing column unless all of ``all_of`` and one group of ``any_of`` exist."""
    present = {c.upper() for c in df.columns}
    missing = [c for c in all_of if c.upper() not in present]
    problems = []
    if missing:
        problems.append("missing columns: " + ", ".join(missing))
    if any_of and not any(all(c.upper() in present for c in group) for group in any_of):
        problems.append("needs one of: " + " or ".join("+".join(g) for g in any_of))
    if problems:
        raise MissingColumnsError(f"{what} " + "; ".join(problems))


def normalize_headers(df: DataFrame) -> DataFrame:
    """Upper-cased, trimmed column names; on a clash the first column wins."""
    seen, cols = set(), []
    for c in df.columns:
        key = c.strip().upper()
        if key not in seen:
            seen.add(key)
            cols.append(F.col(f"`{c}`").alias(key))
    return df.select(*cols)


def clean_history(raw: DataFrame) -> DataFrame:
    """Canonical history rows: one per input row, with ``fl_date`` and series keys.

    When DATE exists it alone decides the date; parts serve only files without it.
    """
    df = normalize_headers(raw)
    require_columns(df, ["ROW_ID"] + HISTORY_COLUMNS, [["DATE"], DATE_PARTS], what="history")
    if "DATE" in df.columns:
        fl_date = parse_date("DATE", HISTORY_DATE_FORMATS)
    else:
        fl_date = date_from_parts("YEAR", "MONTH", "DAY")
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = {"row_id": F.col("ROW_ID").cast("bigint"), "fl_date": fl_date}
    for name in HISTORY_COLUMNS:
        target = HISTORY_RENAMES.get(name, name.lower())
        c = F.col(name)
        if target in ("airline", "origin", "dest"):
            c = clean_code(c)
        elif isinstance(types[name], (T.DoubleType, T.FloatType)):
            c = nan_to_null(c).cast("double")
        cols[target] = c
    out = df.select(*[v.alias(k) for k, v in cols.items()])
    out = out.withColumn("route", F.concat(F.col("origin"), F.lit("-"), F.col("dest")))
    return out.select(*HISTORY_OUTPUT)


def series_rows(history: DataFrame) -> DataFrame:
    """History rows that belong to a series (route known), with ``y`` = arrival delay."""
    return history.filter(F.col("route").isNotNull()).withColumn("y", F.col("arr_delay"))
