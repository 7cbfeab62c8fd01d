"""Series statistics over flight history: daily means, winsorizing, thresholds, medians, searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.bands import clamp
from .medians import median_values
from .series import SERIES_KEYS

# Delay factors in message order: (output name, history column).
FACTORS = [("weather_delay", "weather_delay"), ("nas_delay", "nas_delay"),
           ("security_delay", "security_delay"), ("carrier_delay", "carrier_delay"),
           ("late_aircraft_delay", "late_aircraft_delay"), ("dep_delay", "dep_delay")]


def daily_mean_delay(rows: DataFrame, y: str = "y", keys=SERIES_KEYS) -> DataFrame:
    """Mean non-null y and flight count per series and dated day."""
    return (rows.filter(F.col("fl_date").isNotNull()).groupBy(*keys, "fl_date")
            .agg(F.avg(y).alias("mean_delay"), F.count(F.lit(1)).alias("flights")))


def winsorize(daily: DataFrame, lo: float = 0.01, hi: float = 0.99, value: str = "mean_delay",
              keys=SERIES_KEYS) -> DataFrame:
    """Clamp each series' values to its interpolated ``lo``/``hi`` quantiles, reported as floor and cap.

    The exact percentile buffers value counts per series; a daily series holds one
    value per day, so the buffer is bounded by the days of history.
    """
    d = daily.filter(F.col(value).isNotNull())
    bounds = d.groupBy(*keys).agg(F.percentile(value, lo).alias("floor"), F.percentile(value, hi).alias("cap"))
    out = d.join(bounds, keys)
    return out.withColumn("y", clamp(value, F.col("floor"), F.col("cap")))


def global_lower_threshold(history: DataFrame, k: float = 3.0, y: str = "arr_delay") -> DataFrame:
    """One row: mean - k * sample deviation of all non-null y (mean 0, deviation 1 without data)."""
    return history.agg((F.coalesce(F.avg(y), F.lit(0.0)) - F.lit(k) * F.coalesce(F.stddev_samp(y), F.lit(1.0)))
                       .alias("lower"))


def delay_thresholds(filled: DataFrame, history: DataFrame, k: float = 3.0, keys=SERIES_KEYS) -> DataFrame:
    """Per series upper = mean + sample std of forward-filled y; history-wide lower threshold."""
    upper = filled.groupBy(*keys).agg((F.avg("y_filled") + F.stddev_samp("y_filled")).alias("upper"))
    return upper.crossJoin(F.broadcast(global_lower_threshold(history, k)))  # one row by construction


def factor_medians(history: DataFrame, approximate: bool = False, accuracy: int = 10000) -> DataFrame:
    """(factor, median) over all history rows.

    ``approximate`` uses a quantile sketch whose rank error is at most rows / ``accuracy``.
    """
    if approximate:
        wide = history.agg(*[F.percentile_approx(src, 0.5, accuracy).cast("double").alias(name) for name, src in FACTORS])
    else:
        wide = median_values(history.select(*[F.col(src).alias(name) for name, src in FACTORS]), [name for name, _ in FACTORS])
    pairs = ", ".join(f"'{name}', `{name}`" for name, _ in FACTORS)
    return wide.selectExpr(f"stack({len(FACTORS)}, {pairs}) as (factor, median)")


def route_airlines(history: DataFrame) -> DataFrame:
    """Sorted distinct airlines per route (a set bounded by the airlines), the first as default."""
    out = (history.filter(F.col("route").isNotNull()).groupBy("route")
           .agg(F.sort_array(F.collect_set("airline")).alias("airlines")))
    return out.withColumn("default_airline", F.try_element_at("airlines", F.lit(1)))


def route_search(history: DataFrame, text: str = "", n: int = 50) -> DataFrame:
    """Routes containing the trimmed, upper-cased text; the first ``n`` routes when nothing hits.

    Only distinct routes are searched, and the top ``n`` is a bounded ordered take.
    """
    needle = (text or "").strip().upper()
    routes = history.select("route").filter(F.col("route").isNotNull()).distinct()
    if needle:
        routes = routes.withColumn("_hit", F.col("route").contains(needle))
    else:
        routes = routes.withColumn("_hit", F.lit(False))
    hits = routes.agg(F.count_if("_hit").alias("_hits"))
    cand = routes.crossJoin(F.broadcast(hits))  # one row by construction
    cand = cand.filter(F.col("_hit") | (F.col("_hits") == 0))
    top = cand.orderBy("route").limit(n)
    resolved = (F.col("route") == F.lit(needle)) | ((F.col("_hits") == 1) & F.col("_hit"))
    return top.select("route", F.row_number().over(Window.orderBy("route")).cast("int").alias("rank"),
                      resolved.alias("resolved"))
