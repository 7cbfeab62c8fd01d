"""Per-series window features over flight history, without one task per series.

A series is ``(airline, route)``; its order is ``fl_date`` ascending (nulls last), then
``row_id``. Offsets and frames count rows (flights), not days.

A plain ``Window.partitionBy(airline, route)`` sends a whole series to one task, and a
hot route can hold a third of all rows. Instead:

1. ``with_positions`` range-partitions rows by (series, order) - the sampler splits a
   hot series over many partitions - and numbers each series 1..n from per-partition
   counts, a table of at most partitions + series rows.
2. ``with_blocks`` cuts each series into blocks of ``block_rows`` positions and copies
   the last ``halo`` rows of each block into the next one, so every bounded lookback
   (lags up to 14, frames up to 30) is exact inside ``partitionBy(series, block)``.
3. Unbounded carries (forward fill) take their value from the previous blocks through a
   per-block summary table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import calendar_columns
from ..session import default_partitions
from .joins import join_null_safe

SERIES_KEYS = ["airline", "route"]
LAGS = (1, 2, 3, 7, 14)
DIFFS = (1, 7)
HALO = 30
# Horizons shorter than this always forecast recursively.
SEASONAL_MIN_HORIZON = 15
DEFAULT_BLOCK_ROWS = 1_000_000


def order_columns() -> list[Column]:
    return [F.col("fl_date").asc_nulls_last(), F.col("row_id").asc()]


def block_rows_setting(df: DataFrame, block_rows: int | None) -> int:
    if block_rows:
        return int(block_rows)
    return int(df.sparkSession.conf.get("spark.flightops.series.blockRows", str(DEFAULT_BLOCK_ROWS)))


def with_positions(rows: DataFrame, keys: list[str] = SERIES_KEYS, partitions: int | None = None) -> DataFrame:
    """Adds ``position`` (1-based place in series order) and ``series_rows`` (series length).

    Range partitioning orders rows globally by (keys, fl_date, row_id); inside a
    partition a monotonically increasing id then counts rows in that order. The tagged
    rows are checkpointed to the shared folder so the ids are fixed and survive executor
    loss; pass only the columns that are needed, since all of them are written.
    """
    spark = rows.sparkSession
    n = partitions or default_partitions(spark)
    order = [F.col(k).asc_nulls_last() for k in keys] + order_columns()
    tagged = (rows.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumns({"_pid": F.spark_partition_id(), "_seq": F.monotonically_increasing_id()}))
    tagged = tagged.checkpoint(eager=True)
    stats = tagged.groupBy("_pid", *keys).agg(F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first"))
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    stats = stats.withColumns({"_offset": F.coalesce(F.sum("_n").over(before), F.lit(0)),
                               "series_rows": F.sum("_n").over(whole)})
    stats = stats.select("_pid", *keys, "_offset", "_first", "series_rows")
    out = join_null_safe(tagged, stats, ["_pid", *keys])
    out = out.withColumn("position", (F.col("_offset") + F.col("_seq") - F.col("_first") + 1))
    return out.drop("_pid", "_seq", "_offset", "_first")


def with_blocks(positioned: DataFrame, block_rows: int, halo: int = HALO) -> DataFrame:
    """Adds ``_block`` and ``_halo``: rows of each block plus copies of the previous block's tail."""
    if block_rows < halo:
        raise ValueError(f"block_rows ({block_rows}) must be at least the halo ({halo})")
    idx = F.col("position") - 1
    block = F.floor(idx / block_rows).cast("long")
    own = positioned.withColumns({"_block": block, "_halo": F.lit(False)})
    tail = (positioned.filter(F.pmod(idx, F.lit(block_rows)) >= block_rows - halo)
            .withColumns({"_block": block + 1, "_halo": F.lit(True)}))
    return own.unionByName(tail)


def block_window(keys: list[str] = SERIES_KEYS) -> Window:
    return Window.partitionBy(*keys, "_block").orderBy("position")


def _rolling(y: Column, w: Window, n: int, kind: str) -> Column:
    frame = w.rowsBetween(-n, -1)
    full = F.count(y).over(frame) == n
    agg = F.avg(y) if kind == "mean" else F.stddev_samp(y)
    return F.when(full, agg.over(frame))


def window_features(positioned: DataFrame, y: str = "y", keys: list[str] = SERIES_KEYS,
                    block_rows: int | None = None, lags=LAGS, diffs=DIFFS) -> DataFrame:
    """Lags, diffs, rolling statistics and forward fill of ``y`` for every series row.

    * ``lag_k``: ``y`` k rows earlier, missing as 0.
    * ``diff_k``: ``y - y[k rows earlier]``, 0 when either is missing.
    * ``rolling_mean_7``, ``rolling_mean_30``, ``rolling_std_7``: over the n rows before
      this one; null unless all n exist and are non-null.
    * ``y_filled``: ``y``, else the latest earlier non-null ``y``, else 0.
    """
    b = block_rows_setting(positioned, block_rows)
    blocked = with_blocks(positioned, b)
    w = block_window(keys)
    yc = F.col(y)
    cols = {f"lag_{k}": F.coalesce(F.lag(yc, k).over(w), F.lit(0.0)) for k in lags}
    cols.update({f"diff_{k}": F.coalesce(yc - F.lag(yc, k).over(w), F.lit(0.0)) for k in diffs})
    cols.update({
        "rolling_mean_7": _rolling(yc, w, 7, "mean"),
        "rolling_mean_30": _rolling(yc, w, 30, "mean"),
        "rolling_std_7": _rolling(yc, w, 7, "std"),
        "_last_seen": F.last(yc, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)),
    })
    feats = blocked.withColumns(cols).filter(~F.col("_halo"))
    # Carry for forward fill: latest non-null y of the earlier blocks of the series, from a
    # table of one row per block.
    per_block = (positioned.withColumn("_block", F.floor((F.col("position") - 1) / b).cast("long"))
                 .groupBy(*keys, "_block")
                 .agg(F.max_by(yc, F.when(yc.isNotNull(), F.col("position"))).alias("_block_last")))
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.select(*keys, "_block",
                             F.last("_block_last", ignorenulls=True).over(earlier).alias("_carry"))
    feats = join_null_safe(feats, carry, [*keys, "_block"], "left")
    filled = F.coalesce(yc, F.col("_last_seen"), F.col("_carry"), F.lit(0.0))
    return feats.withColumn("y_filled", filled).drop("_last_seen", "_carry", "_block", "_halo")


def series_stats(rows: DataFrame, y: str = "y", keys: list[str] = SERIES_KEYS) -> DataFrame:
    """Per series: rows, distinct dated days, mean and sample deviation of non-null y (partial aggregation)."""
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("fl_date").alias("days"),
        F.avg(y).alias("mean_delay"),
        F.stddev_samp(y).alias("std_delay"))


def history_days(rows: DataFrame, keys: list[str] = SERIES_KEYS) -> DataFrame:
    """Distinct non-null dates per series."""
    return rows.groupBy(*keys).agg(F.count_distinct("fl_date").alias("days"))


def choose_method(days: DataFrame, n_days: int = 7, min_days: int = 30) -> DataFrame:
    """'recursive' when the horizon is under 15 days or history under ``min_days``, else 'seasonal'."""
    method = F.when((F.lit(n_days) < SEASONAL_MIN_HORIZON) | (F.col("days") < min_days), "recursive").otherwise(
        "seasonal")
    return days.withColumn("method", method)


def latest_row_order() -> Column:
    """Sort key whose maximum is a series' last row (null dates last, then greatest row id)."""
    return F.struct(F.col("fl_date").isNull(), F.coalesce("fl_date", F.lit("0001-01-01").cast("date")),
                    F.col("row_id"))


def latest_per_series(rows: DataFrame, keys: list[str] = SERIES_KEYS) -> DataFrame:
    """Each series' last row in series order, by ``max_by`` (partial aggregation absorbs hot series)."""
    cols = [c for c in rows.columns if c not in keys]
    return (rows.groupBy(*keys).agg(F.max_by(F.struct(*cols), latest_row_order()).alias("_r"))
            .select(*keys, "_r.*"))


def chronological_split(positioned: DataFrame, frac: float = 0.8) -> DataFrame:
    """'train' for the first floor(frac * n) rows of each series, 'test' for the rest."""
    cut = F.floor(F.lit(frac) * F.col("series_rows"))
    return positioned.withColumn("split", F.when(F.col("position") <= cut, "train").otherwise("test"))


def dense_codes(values: DataFrame, col: str, code: str) -> DataFrame:
    """0-based rank of each distinct non-null value in sorted order.

    The window has no partition key, but it only sees distinct values (airlines or
    routes), whose number does not grow with the rows.
    """
    d = values.select(col).filter(F.col(col).isNotNull()).distinct()
    return d.withColumn(code, (F.row_number().over(Window.orderBy(col)) - 1).cast("int"))


def series_codes(history: DataFrame) -> DataFrame:
    """Codes for every distinct (airline, route) pair: sorted ranks, -1 for null."""
    pairs = history.select("airline", "route").distinct()
    a = dense_codes(history, "airline", "airline_code")
    r = dense_codes(history, "route", "route_code")
    out = pairs.join(a, "airline", "left").join(r, "route", "left")
    return out.select("airline", "route",
                      F.coalesce("airline_code", F.lit(-1)).alias("airline_code"),
                      F.coalesce("route_code", F.lit(-1)).alias("route_code"))


def forecast_calendar(rows: DataFrame, n_days: int = 7, keys: list[str] = SERIES_KEYS) -> DataFrame:
    """The ``n_days`` days after each series' last non-null date, with calendar features."""
    last = rows.filter(F.col("fl_date").isNotNull()).groupBy(*keys).agg(F.max("fl_date").alias("_last"))
    steps = last.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(n_days))))
    steps = steps.withColumn("date_std", F.date_add("_last", F.col("step")))
    cal = calendar_columns("date_std")
    return steps.select(*keys, F.col("step").cast("int"), "date_std", *[v.alias(k) for k, v in cal.items()])
