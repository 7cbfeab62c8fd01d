"""Jobs over flight history: series features, statistics and the forecast's inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import calendar_columns
from ..models.recursive import forecast_linear, seed_values
from ..models.series_model import STATIC
from ..operators import history_stats as hs
from ..operators import series as sr
from ..operators.joins import join_null_safe
from ..session import run_folder
from ..sources.history import clean_history, series_rows
from ..sources.tables import read_table

KEYS = sr.SERIES_KEYS
# What the window features need of each row, and what the feature matrix adds.
SERIES_INPUTS = ["row_id", *KEYS, "fl_date", "y"]
MATRIX_INPUTS = [*SERIES_INPUTS, *STATIC]


def load_history(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical history rows of a folder's route_history table."""
    return clean_history(read_table(spark, folder, "route_history"))


def load_series(spark: SparkSession, folder: str) -> DataFrame:
    """History rows that belong to a series, with ``y``."""
    return series_rows(load_history(spark, folder))


def positioned_features(spark: SparkSession, folder: str) -> DataFrame:
    """Series rows with positions and all window features."""
    return sr.window_features(sr.with_positions(load_series(spark, folder).select(*SERIES_INPUTS)))


def ingest_route_history(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Check, date and key the history; write it clustered by series and date; return it as read back.

    Range partitioning on (series, date) clusters the files and splits a hot series
    over several files instead of one.
    """
    history = load_history(spark, folder)
    path = out or run_folder(spark, "route_history")
    clustered = history.repartitionByRange(F.col("airline").asc_nulls_last(), F.col("route").asc_nulls_last(),
                                           F.col("fl_date").asc_nulls_last())
    clustered.sortWithinPartitions("airline", "route", "fl_date", "row_id").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*history.columns)


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    """Weekday, ISO week, month and weekend flag of every history row."""
    h = load_history(spark, folder)
    return h.select("row_id", "fl_date", *[v.alias(k) for k, v in calendar_columns("fl_date").items()])


def route_search(spark: SparkSession, folder: str, text: str = "", n: int = 50) -> DataFrame:
    """Routes matching a search text, or the first routes."""
    return hs.route_search(load_history(spark, folder), text, n)


def route_airlines(spark: SparkSession, folder: str) -> DataFrame:
    """Airlines flying each route."""
    return hs.route_airlines(load_history(spark, folder))


def series_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted codes for airlines and routes."""
    return sr.series_codes(load_history(spark, folder))


def lag_features(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival delays 1, 2, 3, 7 and 14 rows back."""
    return positioned_features(spark, folder).select("row_id", *KEYS, *[f"lag_{k}" for k in sr.LAGS])


def diff_features(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival delay changes from 1 and 7 rows back."""
    return positioned_features(spark, folder).select("row_id", *KEYS, "diff_1", "diff_7")


def rolling_features(spark: SparkSession, folder: str) -> DataFrame:
    """Means of the previous 7 and 30 delays and deviation of the previous 7."""
    return positioned_features(spark, folder).select("row_id", *KEYS, "rolling_mean_7", "rolling_mean_30",
                                                     "rolling_std_7")


def forward_fill_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Missing arrival delays filled with the series' last known value, else 0."""
    return positioned_features(spark, folder).select("row_id", *KEYS, "y_filled")


def chronological_split(spark: SparkSession, folder: str, frac: float = 0.8) -> DataFrame:
    """First 80% of each series' rows train, the rest test."""
    p = sr.chronological_split(sr.with_positions(load_series(spark, folder).select(*SERIES_INPUTS)), frac)
    return p.select("row_id", *KEYS, F.col("position").cast("int").alias("position"), "split")


LATEST_COLUMNS = ["row_id", "airline", "route", "fl_date", "arr_delay", "dep_delay", "weather_delay",
                  "nas_delay", "security_delay", "carrier_delay", "late_aircraft_delay", "crs_dep_time",
                  "crs_arr_time", "distance"]


def latest_per_series(spark: SparkSession, folder: str) -> DataFrame:
    """Each series' last history row."""
    return sr.latest_per_series(load_series(spark, folder).select(*LATEST_COLUMNS)).select(*LATEST_COLUMNS)


def scheduled_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows a forecast starts from: null-delay rows, else the series' last row, with series codes."""
    history = load_history(spark, folder)
    rows = series_rows(history)
    open_rows = rows.filter(F.col("y").isNull()).select("row_id", *KEYS, "fl_date",
                                                         F.lit(False).alias("fallback"))
    with_open = open_rows.select(*KEYS).distinct()
    latest = sr.latest_per_series(rows.select("row_id", *KEYS, "fl_date")).join(with_open, KEYS, "left_anti")
    fallback = latest.select("row_id", *KEYS, "fl_date", F.lit(True).alias("fallback"))
    chosen = open_rows.unionByName(fallback)
    codes = sr.series_codes(history)
    out = join_null_safe(chosen, codes, KEYS, "left")
    return out.select("row_id", *KEYS, "fl_date", "fallback",
                      F.coalesce("airline_code", F.lit(0)).alias("airline_code"),
                      F.coalesce("route_code", F.lit(0)).alias("route_code"))


def pad_short_series(spark: SparkSession, folder: str, min_rows: int = 15) -> DataFrame:
    """Series under ``min_rows`` rows get copies of their first row prepended; null y becomes 0 there."""
    p = sr.with_positions(load_series(spark, folder).select(*SERIES_INPUTS))
    short = F.col("series_rows") < min_rows
    pad = F.lit(min_rows) - F.col("series_rows")
    kept = p.select(*KEYS, F.when(short, F.col("position") + pad).otherwise(F.col("position")).alias("position"),
                    F.col("row_id").alias("source_row_id"),
                    F.when(short, F.coalesce("y", F.lit(0.0))).otherwise(F.col("y")).alias("y"))
    copies = (p.filter(short & (F.col("position") == 1))
              .select(*KEYS, F.explode(F.sequence(F.lit(1), pad)).alias("position"),
                      F.col("row_id").alias("source_row_id"), F.coalesce("y", F.lit(0.0)).alias("y")))
    return kept.unionByName(copies).withColumn("position", F.col("position").cast("int"))


MATRIX_FEATURES = ["weather_delay", "nas_delay", "security_delay", "carrier_delay", "late_aircraft_delay",
                   "crs_dep_time", "crs_arr_time", "distance", "dep_delay", "weekday", "week_of_year",
                   "month", "is_weekend", "airline_code", "route_code", "diff_1", "diff_7", "lag_1",
                   "lag_2", "lag_3", "lag_7", "lag_14", "rolling_mean_7", "rolling_mean_30", "rolling_std_7"]
ROLLING = ["rolling_mean_7", "rolling_mean_30", "rolling_std_7"]


def feature_matrix(history: DataFrame, feats: DataFrame, rolling_means: DataFrame | None = None,
                   extra: tuple[str, ...] = ()) -> DataFrame:
    """The 25 series features in order, nulls filled: rolling by the series mean (else 0), others by 0.

    ``rolling_means`` (per series) defaults to means over ``feats`` itself.
    """
    cal = calendar_columns("fl_date")
    f = feats.withColumns({k: v for k, v in cal.items()})
    f = f.withColumn("is_weekend", F.col("is_weekend").cast("int"))
    codes = sr.series_codes(history)
    f = join_null_safe(f, codes, KEYS, "left")
    if rolling_means is None:
        rolling_means = f.groupBy(*KEYS).agg(*[F.avg(c).alias(f"_mean_{c}") for c in ROLLING])
    f = join_null_safe(f, rolling_means, KEYS, "left")
    cols = []
    for c in MATRIX_FEATURES:
        x = F.col(c).cast("double")
        if c in ROLLING:
            x = F.coalesce(x, F.col(f"_mean_{c}"), F.lit(0.0))
        else:
            x = F.coalesce(x, F.lit(0.0))
        cols.append(x.alias(c))
    return f.select("row_id", *KEYS, *extra, *cols, F.col("y").cast("double").alias("y"))


def series_feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The series model's 25 features and target for every history row."""
    history = load_history(spark, folder)
    feats = sr.window_features(sr.with_positions(series_rows(history).select(*MATRIX_INPUTS)))
    return feature_matrix(history, feats)


def forecast_calendar(spark: SparkSession, folder: str, n_days: int = 7) -> DataFrame:
    """Days to forecast per series with calendar features."""
    return sr.forecast_calendar(load_series(spark, folder), n_days)


def recursive_forecast(spark: SparkSession, folder: str, n_days: int = 7) -> DataFrame:
    """Recursive forecast of every series with the fixed linear model (exact, model-free check)."""
    seeds = seed_values(positioned_features(spark, folder))
    return forecast_linear(seeds, n_days)


def history_days(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct dated days per series."""
    return sr.history_days(load_series(spark, folder))


def choose_forecast_method(spark: SparkSession, folder: str, n_days: int = 7, min_days: int = 30) -> DataFrame:
    """Recursive or seasonal per series."""
    return sr.choose_method(sr.history_days(load_series(spark, folder)), n_days, min_days)


def daily_mean_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Mean arrival delay per series and day."""
    return hs.daily_mean_delay(load_series(spark, folder))


def winsorize_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily means clamped to their 1% and 99% quantiles."""
    w = hs.winsorize(hs.daily_mean_delay(load_series(spark, folder)))
    return w.select(*KEYS, "fl_date", "y", "floor", "cap")


def delay_thresholds(spark: SparkSession, folder: str, k: float = 3.0) -> DataFrame:
    """Upper threshold per series and the history-wide lower threshold."""
    history = load_history(spark, folder)
    filled = sr.window_features(sr.with_positions(series_rows(history).select(*SERIES_INPUTS)))
    return hs.delay_thresholds(filled, history, k)


def factor_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median of each delay factor."""
    return hs.factor_medians(load_history(spark, folder))


def approx_factor_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch median of each delay factor."""
    return hs.factor_medians(load_history(spark, folder), approximate=True)


def series_delay_profile(spark: SparkSession, folder: str, n_days: int = 30, min_days: int = 30) -> DataFrame:
    """One-pass profile of every series: size, days, delay statistics, thresholds and method."""
    history = load_history(spark, folder)
    rows = series_rows(history)
    stats = sr.series_stats(rows)
    thresholds = hs.delay_thresholds(sr.window_features(sr.with_positions(rows.select(*SERIES_INPUTS))), history)
    out = join_null_safe(stats, thresholds, KEYS)
    out = sr.choose_method(out, n_days, min_days)
    return out.select(*KEYS, "rows", "days", "mean_delay", "std_delay", "upper", "lower", "method")
