"""Every job with reference SQL returns the same rows as DuckDB on the mid-size tables."""

from __future__ import annotations

import pytest

from flightops.plans import (flights, flights_sql, history, history_sql, reports, reports_sql,
                             streams, streams_sql, uploads, uploads_sql)

from .oracle import assert_matches

CASES = [
    (reports.cause_risk_labels, reports_sql.CAUSE_RISK_LABELS_SQL),
    (reports.join_risks, reports_sql.JOIN_RISKS_SQL),
    (reports.flight_report, reports_sql.FLIGHT_REPORT_SQL),
    (reports.operations_advice, reports_sql.OPERATIONS_ADVICE_SQL),
    (reports.flight_status, reports_sql.FLIGHT_STATUS_SQL),
    (reports.allocate_buffers, reports_sql.ALLOCATE_BUFFERS_SQL),
    (uploads.resolve_upload_aliases, uploads_sql.RESOLVE_UPLOAD_ALIASES_SQL),
    (uploads.dashboard_upload_summary, uploads_sql.DASHBOARD_UPLOAD_SUMMARY_SQL),
    (uploads.aircraft_catalog, uploads_sql.AIRCRAFT_CATALOG_SQL),
    (uploads.route_catalog, uploads_sql.ROUTE_CATALOG_SQL),
    (uploads.dashboard_flight_cards, uploads_sql.DASHBOARD_FLIGHT_CARDS_SQL),
    (uploads.delay_outlook, uploads_sql.DELAY_OUTLOOK_SQL),
    (uploads.upload_risk_overview, uploads_sql.UPLOAD_RISK_OVERVIEW_SQL),
    (flights.ingest_ontime_records, flights_sql.INGEST_ONTIME_RECORDS_SQL),
    (flights.completed_flights, flights_sql.COMPLETED_FLIGHTS_SQL),
    (flights.batch_summary, flights_sql.BATCH_SUMMARY_SQL),
    (flights.departure_risk_grades, flights_sql.DEPARTURE_RISK_GRADES_SQL),
    (flights.predicted_arrival_times, flights_sql.PREDICTED_ARRIVAL_TIMES_SQL),
    (flights.first_flight_per_tail, flights_sql.FIRST_FLIGHT_PER_TAIL_SQL),
    (flights.impute_median, flights_sql.IMPUTE_MEDIAN_SQL),
    (flights.align_scoring_features, flights_sql.ALIGN_SCORING_FEATURES_SQL),
]
CASES += [(getattr(history, name), sql) for name, sql in history_sql.REFERENCE.items()]
CASES += [(getattr(streams, name), sql) for name, sql in streams_sql.REFERENCE.items()]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, mid_folder, job, sql):
    assert_matches(job(spark, mid_folder), mid_folder, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_on_odd_rows(spark, odd_folder, job, sql):
    """The small table copy with nulls, repeated rows and repeated keys."""
    assert_matches(job(spark, odd_folder), odd_folder, sql)
