"""Streaming jobs: the batch operators applied as tables grow, resumable after a stop.

Each job drains what is available now (``availableNow``) and returns its result table;
run again, it picks up only files that arrived since, from its saved progress. The
progress and output live under the shared output folder, keyed by job and source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import dashboard, predictions
from ..streaming import upserts
from ..streaming.appends import drain_appends
from ..streaming.sources import stream_location, stream_table
from ..streaming.upload_counts import drain_counts

CARD_COLUMNS = ["line_id", "upload_id", "predicted_arrival", "severity", "departure_risk", "fuel_risk", "high_count"]
UPSERT_COLUMNS = ["record_id", "fl_date", "airline", "flight_number", "tail_number", "origin", "dest", "dep_delay",
                  "arr_delay", "arr_del15", "cancelled", "diverted", "loaded_at"]


def stream_cause_risk_labels(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                             location: str | None = None) -> DataFrame:
    """Cause risk labels appended once per prediction row as prediction files land."""
    source = stream_table(spark, folder, "cause_predictions", max_files_per_trigger)
    loc = location or stream_location(spark, "cause_risk_labels", folder)
    return drain_appends(spark, predictions.cause_risk_labels(source), loc)


def stream_dashboard_cards(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                           location: str | None = None) -> DataFrame:
    """Dashboard cards appended once per upload line as upload files land."""
    source = stream_table(spark, folder, "upload_rows", max_files_per_trigger)
    loc = location or stream_location(spark, "dashboard_cards", folder)
    return drain_appends(spark, dashboard.flight_cards(source).select(*CARD_COLUMNS), loc)


def stream_upload_summary(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                          location: str | None = None) -> DataFrame:
    """Per-upload flight, carrier and destination counts kept current as upload lines stream in."""
    source = stream_table(spark, folder, "upload_rows", max_files_per_trigger)
    loc = location or stream_location(spark, "upload_summary", folder)
    return drain_counts(spark, source, loc).select("upload_id", "flights", "carriers", "destinations")


def stream_ontime_upserts(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                          location: str | None = None, compact_every: int = upserts.COMPACT_EVERY) -> DataFrame:
    """The flight table merged from streaming deliveries by record id, latest delivery winning."""
    source = stream_table(spark, folder, "flight_legs", max_files_per_trigger)
    loc = location or stream_location(spark, "ontime_upserts", folder)
    upserts.start_upserts(source, loc, compact_every).awaitTermination()
    stored = upserts.current_table(spark, f"{loc}/table", upserts.stored_schema_of(source), [*UPSERT_COLUMNS, "reject_reason"])
    return stored.filter("reject_reason is null").select(*UPSERT_COLUMNS)
