"""Rules that tie the values of an on-time record together, and which records break them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import blank_to_null
from .flights import CAUSES

CAUSE_COLUMNS = [f"{c}_delay" for c in CAUSES]


def _day_minutes(hhmm: str) -> Column:
    """Minutes since midnight of a clock time such as 1430; 2400 is past the day's end."""
    return F.floor(F.col(hhmm) / 100) * 60 + F.pmod(F.col(hhmm), F.lit(100))


def _flags(indicator: str, delay: str) -> tuple[list[str], Column]:
    return [indicator, delay], (F.col(indicator) == 1) == (F.col(delay) >= 15)


def _clock(actual: str, planned: str, delay: str) -> tuple[list[str], Column]:
    apart = _day_minutes(planned) + F.col(delay) - _day_minutes(actual)
    return [actual, planned, delay], F.pmod(apart, F.lit(1440)) == 0


def record_rules() -> dict[str, tuple[list[str], Column]]:
    """Each rule's columns, all of which a record must have to be checked, and what must hold."""
    has_code = blank_to_null("cancellation_code").isNotNull()
    return {
        "dep_indicator": _flags("dep_del15", "dep_delay"),
        "arr_indicator": _flags("arr_del15", "arr_delay"),
        "dep_clock": _clock("dep_time", "crs_dep_time", "dep_delay"),
        "arr_clock": _clock("arr_time", "crs_arr_time", "arr_delay"),
        "elapsed": (["actual_elapsed_time", "taxi_out", "air_time", "taxi_in"],
                    F.col("actual_elapsed_time") == F.col("taxi_out") + F.col("air_time") + F.col("taxi_in")),
        "cause_sum": ([*CAUSE_COLUMNS, "arr_delay"], sum(map(F.col, CAUSE_COLUMNS[1:]), F.col(CAUSE_COLUMNS[0])) == F.col("arr_delay")),
        "cancellation": ([], has_code == F.coalesce(F.col("cancelled") == 1, F.lit(False))),
    }


AUDIT_COLUMNS = ["record_id", "fl_date", "cancelled", "cancellation_code", "dep_del15", "dep_delay", "arr_del15", "arr_delay",
                 "dep_time", "crs_dep_time", "arr_time", "crs_arr_time", "actual_elapsed_time", "taxi_out", "air_time", "taxi_in",
                 *CAUSE_COLUMNS]


def checked_records(flights: DataFrame) -> DataFrame:
    """Per record its month, the rules ``checked``, those ``broken``, and whether any is (``failed``)."""
    def names(wanted) -> Column:
        return F.array_compact(F.array(*[F.when(wanted(needs, holds), F.lit(rule)) for rule, (needs, holds) in record_rules().items()]))

    def known(needs: list[str]) -> Column:
        return F.forall(F.array(*[F.col(c).isNotNull() for c in needs]), lambda x: x) if needs else F.lit(True)

    return flights.select(
        "record_id", F.trunc("fl_date", "month").cast("date").alias("month"),
        names(lambda needs, _: known(needs)).alias("checked"),
        names(lambda needs, holds: known(needs) & ~holds).alias("broken")).withColumn("failed", F.size("broken") > 0)


def rule_counts(checked: DataFrame) -> DataFrame:
    """Records checked and failed per month and rule."""
    each = checked.select("month", F.explode("checked").alias("rule"), "broken")
    return each.groupBy("month", "rule").agg(
        F.count("*").alias("checked"), F.count_if(F.array_contains("broken", F.col("rule"))).alias("failed"))
