"""Jobs over raw on-time records and the clean flight table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import audits, features, flights
from ..session import result_folder, run_folder
from ..sources.ontime import FLIGHT_COLUMNS, clean_ontime, cleaned_ontime
from ..sources.sinks import write_parquet
from ..sources.tables import read_table


def load_flights(spark: SparkSession, folder: str, columns: list[str] = FLIGHT_COLUMNS) -> DataFrame:
    """The clean flight table of a folder's raw on-time records, or just ``columns`` of it."""
    return clean_ontime(read_table(spark, folder, "flight_legs"), columns)


def ingest_ontime_records(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load raw deliveries into the clean flight table; quarantine records with contradictory dates.

    One pass over the raw batch: deduplicated, cleaned records are written once,
    partitioned by status (``accepted`` or ``quarantined``) and by year and month of
    ``fl_date``; rebalancing by these keeps files few and splits large months. Quarantined rows keep their ``reject_reason``. The accepted table is
    returned as read back, its partition chosen by pruning.
    """
    cleaned = cleaned_ontime(read_table(spark, folder, "flight_legs"))
    out = out or result_folder(spark, "ontime", folder)
    status = F.when(F.col("reject_reason").isNull(), "accepted").otherwise("quarantined")
    parts = {"status": status, "fl_year": F.year("fl_date"), "fl_month": F.month("fl_date")}
    rows = cleaned.withColumns(parts).hint("rebalance", "status", "fl_year", "fl_month")
    write_parquet(rows, f"{out}/records", ["status", "fl_year", "fl_month"])
    return spark.read.parquet(f"{out}/records").filter(F.col("status") == "accepted").select(*FLIGHT_COLUMNS)


def completed_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Operated, non-diverted flights without arrival-only columns."""
    return flights.completed_flights(
        load_flights(spark, folder, [*flights.COMPLETED_COLUMNS, "cancelled", "diverted"])).select(*flights.COMPLETED_COLUMNS)


def batch_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Exact counts of a raw batch."""
    return flights.batch_summary(read_table(spark, folder, "flight_legs"))


def approx_batch_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based counts of a raw batch."""
    return flights.batch_summary(read_table(spark, folder, "flight_legs"), approximate=True)


def departure_risk_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard grades for every flight record."""
    return flights.departure_risk_grades(load_flights(
        spark, folder, ["record_id", "dep_delay", "arr_delay", "weather_delay", "security_delay"]))


def predicted_arrival_times(spark: SparkSession, folder: str) -> DataFrame:
    """Projected arrival clock time for every flight record."""
    return flights.predicted_arrival_times(load_flights(
        spark, folder, ["record_id", "crs_arr_time", "dep_delay", "weather_delay", "security_delay"]))


def first_flight_per_tail(spark: SparkSession, folder: str) -> DataFrame:
    """First flight and route of every aircraft."""
    return flights.first_flight_per_tail(load_flights(
        spark, folder, ["record_id", "tail_number", "fl_date", "origin", "dest"]))


def impute_median(spark: SparkSession, folder: str) -> DataFrame:
    """Flight measurements with nulls replaced by the batch medians."""
    f = load_flights(spark, folder, ["record_id", *features.MEASUREMENT_COLUMNS])
    return features.impute_median(f, features.MEASUREMENT_COLUMNS).select(
        "record_id", *features.MEASUREMENT_COLUMNS)


def align_scoring_features(spark: SparkSession, folder: str) -> DataFrame:
    """The cause models' 48-column feature matrix of every flight record."""
    return features.align_scoring_features(load_flights(spark, folder, features.FEATURE_INPUTS))


def carrier_block_delay_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often each carrier is late in each departure block: the baseline for grading delays."""
    return flights.carrier_block_delay_rates(
        load_flights(spark, folder, ["record_id", "airline", "dep_block", "dep_delay", "arr_delay"]))


def monthly_delay_causes(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly delay report by cause, airline and arrival airport, with subtotals."""
    return flights.monthly_delay_causes(load_flights(
        spark, folder, ["record_id", "fl_date", "airline", "dest", "arr_delay", "cancelled", "diverted",
                        *[f"{c}_delay" for c in flights.CAUSES]]))


def delay_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Where each aircraft's late departures of a day began."""
    return flights.delay_chains(load_flights(
        spark, folder, ["record_id", "tail_number", "fl_date", "crs_dep_time", "dep_delay", "arr_delay", "cancelled"]))


def turnaround_buffer_savings(spark: SparkSession, folder: str) -> DataFrame:
    """What longer turnarounds would have saved each airline, to choose schedule buffers."""
    return flights.turnaround_buffer_savings(load_flights(
        spark, folder, ["record_id", "airline", "tail_number", "fl_date", "crs_dep_time", "arr_delay", "late_aircraft_delay", "cancelled"]))


def audit_ontime_records(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """How many records of each month contradict themselves, by rule, before models are trained on them.

    Every record's rules are written once; the failing records, with the rules they break, lie in ``failed=true``.
    """
    checked = audits.checked_records(load_flights(spark, folder, audits.AUDIT_COLUMNS))
    path = out or run_folder(spark, "ontime_audit")
    write_parquet(checked, path, ["failed"])
    return audits.rule_counts(spark.read.schema(checked.schema).parquet(path))
