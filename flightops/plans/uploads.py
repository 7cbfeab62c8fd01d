"""Jobs over dashboard uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import dashboard
from ..sources.tables import read_table
from ..sources.uploads import resolved_uploads


def _uploads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "upload_rows")


def resolve_upload_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Aircraft, origin, destination and carrier of every upload line."""
    return resolved_uploads(_uploads(spark, folder))


def dashboard_upload_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Flights, distinct carriers and destinations per upload."""
    return dashboard.upload_summary(_uploads(spark, folder))


def aircraft_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted distinct aircraft per upload."""
    return dashboard.aircraft_catalog(_uploads(spark, folder))


def route_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted distinct routes per upload."""
    return dashboard.route_catalog(_uploads(spark, folder))


def dashboard_flight_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Risk cards of every upload line."""
    return dashboard.flight_cards(_uploads(spark, folder))


def delay_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """Outlook lines per upload line."""
    return dashboard.delay_outlook(_uploads(spark, folder))


def upload_risk_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Cards rolled up per upload."""
    return dashboard.upload_risk_overview(dashboard.flight_cards(_uploads(spark, folder)))


def first_flight_per_route(spark: SparkSession, folder: str) -> DataFrame:
    """First flight and aircraft of every uploaded route."""
    return dashboard.first_flight_per_route(_uploads(spark, folder))
