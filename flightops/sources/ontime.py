"""Raw on-time records: latest delivery per record, typed, cleaned, with bad dates set aside.

Deliveries can repeat unchanged or come again under the same RECORD_ID with a later
LOADED_AT and corrected values; the latest delivery is the truth. A record whose
FL_DATE is present but impossible, or names another day than YEAR/MONTH/DAY_OF_MONTH,
is quarantined with its reason instead of being loaded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import ONTIME_DATE_FORMATS, date_from_parts, parse_date
from ..functions.text import blank_to_null, clean_code, nan_to_null, trim_cell

# Raw names that change; every other raw column is lower-cased.
ONTIME_RENAMES = {
    "MKT_UNIQUE_CARRIER": "airline",
    "OP_UNIQUE_CARRIER": "operating_airline",
    "MKT_CARRIER_FL_NUM": "flight_number",
    "TAIL_NUM": "tail_number",
    "ORIGIN_STATE_ABR": "origin_state",
    "DEST_STATE_ABR": "dest_state",
    "DEP_TIME_BLK": "dep_block",
    "ARR_TIME_BLK": "arr_block",
}

# Columns of the clean flight table, in order.
FLIGHT_COLUMNS = [
    "record_id", "fl_date", "airline", "operating_airline", "flight_number", "tail_number",
    "origin", "origin_state", "origin_airport_id", "dest", "dest_state", "dest_airport_id",
    "crs_dep_time", "dep_time", "dep_delay", "dep_del15", "dep_block", "taxi_out", "wheels_off",
    "wheels_on", "taxi_in", "crs_arr_time", "arr_time", "arr_delay", "arr_del15", "arr_block",
    "cancelled", "cancellation_code", "diverted", "crs_elapsed_time", "actual_elapsed_time",
    "air_time", "distance", "distance_group", "carrier_delay", "weather_delay", "nas_delay",
    "security_delay", "late_aircraft_delay", "loaded_at",
]

# Raw columns that decide which delivery counts and whether its date holds.
VERSION_AND_DATE = ("RECORD_ID", "LOADED_AT", "FL_DATE", "YEAR", "MONTH", "DAY_OF_MONTH")

CODE_COLUMNS = ("airline", "operating_airline", "origin", "dest", "origin_state", "dest_state")


def latest_deliveries(raw: DataFrame, key: str = "RECORD_ID", version: str = "LOADED_AT") -> DataFrame:
    """One row per key: the delivery with the greatest version; exact copies count once.

    An aggregate keyed by record id with ``max_by``. Rows with text are aggregated in sorted order, so they are
    dealt out by key first and sorted once, in parts that fit in memory; few repeat, so little could be dropped
    before the shuffle. Every column of ``raw`` is carried along, so select first.
    """
    cols = raw.columns
    return (raw.repartition(key).groupBy(key)
            .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(version)).alias("_latest"))
            .select("_latest.*"))


def _clean_value(name: str, dtype: T.DataType) -> Column:
    c = F.col(name)
    target = ONTIME_RENAMES.get(name, name.lower())
    if target == "tail_number":
        return clean_code(c).alias(target)
    if target in CODE_COLUMNS:
        return F.upper(trim_cell(c)).alias(target)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return nan_to_null(c).cast("double").alias(target)
    return c.alias(target)


def classify_records(latest: DataFrame) -> DataFrame:
    """Adds ``fl_date`` and ``reject_reason`` (null for accepted records)."""
    parsed = parse_date("FL_DATE", ONTIME_DATE_FORMATS)
    parts = date_from_parts("YEAR", "MONTH", "DAY_OF_MONTH")
    has_text = blank_to_null("FL_DATE").isNotNull()
    reason = (F.when(has_text & parsed.isNull(), F.lit("impossible_date"))
              .when(has_text & ~parsed.eqNullSafe(parts), F.lit("date_mismatch")))
    return latest.withColumns({"_fl_date": F.when(has_text, parsed).otherwise(parts),
                               "_reject_reason": reason})


def clean_records(classified: DataFrame) -> DataFrame:
    """Typed, renamed, cleaned columns of the flight table (reject flags kept aside)."""
    types = {f.name: f.dataType for f in classified.schema.fields}
    raw_cols = [c for c in types if not c.startswith("_")]
    cleaned = [_clean_value(c, types[c]) for c in raw_cols
               if c not in ("YEAR", "QUARTER", "MONTH", "DAY_OF_MONTH", "DAY_OF_WEEK", "FL_DATE")]
    return classified.select(F.col("_fl_date").alias("fl_date"), *cleaned,
                             F.col("_reject_reason").alias("reject_reason"))


def cleaned_ontime(raw: DataFrame, columns: list[str] = FLIGHT_COLUMNS) -> DataFrame:
    """Every latest delivery, cleaned, with ``reject_reason`` (null for accepted records).

    Only the raw columns behind ``columns``, the version and the date are read and shuffled.
    """
    needed = [c for c in raw.columns if c in VERSION_AND_DATE or ONTIME_RENAMES.get(c, c.lower()) in columns]
    latest = latest_deliveries(raw.select(*needed))
    return clean_records(classify_records(latest)).select(*columns, "reject_reason")


def clean_ontime(raw: DataFrame, columns: list[str] = FLIGHT_COLUMNS) -> DataFrame:
    """The accepted flight table of a raw on-time batch, or just ``columns`` of it."""
    return cleaned_ontime(raw, columns).filter(F.col("reject_reason").isNull()).select(*columns)
