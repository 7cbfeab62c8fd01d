"""Reference SQL (DuckDB dialect) for the streaming jobs: once drained, each equals its batch job."""

from .flights_sql import INGEST_ONTIME_RECORDS_SQL
from .reports_sql import CAUSE_RISK_LABELS_SQL
from .uploads_sql import DASHBOARD_FLIGHT_CARDS_SQL, DASHBOARD_UPLOAD_SUMMARY_SQL

STREAM_CAUSE_RISK_LABELS_SQL = CAUSE_RISK_LABELS_SQL

STREAM_DASHBOARD_CARDS_SQL = f"""
SELECT line_id, upload_id, predicted_arrival, severity, departure_risk, fuel_risk, high_count
FROM ({DASHBOARD_FLIGHT_CARDS_SQL})
"""

STREAM_UPLOAD_SUMMARY_SQL = DASHBOARD_UPLOAD_SUMMARY_SQL

STREAM_ONTIME_UPSERTS_SQL = f"""
SELECT record_id, fl_date, airline, flight_number, tail_number, origin, dest, dep_delay, arr_delay, arr_del15,
  cancelled, diverted, loaded_at
FROM ({INGEST_ONTIME_RECORDS_SQL})
"""

REFERENCE = {
    "stream_cause_risk_labels": STREAM_CAUSE_RISK_LABELS_SQL,
    "stream_dashboard_cards": STREAM_DASHBOARD_CARDS_SQL,
    "stream_upload_summary": STREAM_UPLOAD_SUMMARY_SQL,
    "stream_ontime_upserts": STREAM_ONTIME_UPSERTS_SQL,
}
