"""Dashboard calculations over uploaded text flight files: cards, outlooks, summaries, catalogues."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.bands import clamp, departure_band, disruption_band, fuel_band, severity_band
from ..functions.clock import hhmm_text, shifted_clock
from ..functions.text import blank_to_null, parse_decimal, parse_truncated, truncate_int
from ..sources.uploads import as_text_table, resolve_aliases


def parsed_values(uploads: DataFrame) -> DataFrame:
    """line_id, upload_id and the numeric cells the cards use, truncated toward zero."""
    t = as_text_table(uploads)
    fuel_text = F.regexp_replace(blank_to_null("FUEL_PERCENT"), "%", "")
    return t.select(
        F.col("LINE_ID").alias("line_id"), F.col("UPLOAD_ID").alias("upload_id"),
        parse_truncated("DEP_DELAY").alias("dep"), parse_truncated("ARR_DELAY").alias("arr"),
        parse_truncated("WEATHER_DELAY").alias("wx"), parse_truncated("SECURITY_DELAY").alias("sec"),
        parse_truncated("CRS_ARR_TIME").alias("crs_arr"),
        truncate_int(parse_decimal(fuel_text)).alias("fuel_raw"))


def fuel_percent():
    """(fuel percent, is proxy): the stated percent clamped to 0..100, else 100 - departure delay in 5..100."""
    proxy = F.col("fuel_raw").isNull()
    fuel = F.when(proxy, clamp(F.lit(100) - F.coalesce("dep", F.lit(0)), 5, 100)).otherwise(clamp("fuel_raw", 0, 100))
    return fuel.cast("int"), proxy


def _count_equal(arr, value: str):
    return F.size(F.filter(arr, lambda r: r == F.lit(value))).cast("int")


def flight_cards(uploads: DataFrame) -> DataFrame:
    """Per upload line: predicted arrival, severity and gauge, departure/disruption/fuel risk, tally."""
    v = parsed_values(uploads)
    zero = F.lit(0)
    delay = F.coalesce("wx", zero) + F.coalesce("dep", zero) + F.coalesce("sec", zero)
    v = v.withColumn("delay", delay.cast("int"))
    fuel, proxy = fuel_percent()
    v = v.withColumns({
        "scheduled_arrival": hhmm_text(F.coalesce("crs_arr", zero)),
        "predicted_arrival": shifted_clock("crs_arr", F.col("delay")),
        "severity": severity_band("delay"),
        "gauge": clamp(F.col("delay") / F.lit(120.0), 0.0, 1.0),
        "departure_risk": departure_band(F.coalesce("dep", "arr", zero)),
        "weather_risk": disruption_band("wx"),
        "security_risk": disruption_band("sec"),
        "fuel_percent": fuel,
        "fuel_is_proxy": proxy,
    })
    v = v.withColumn("fuel_risk", fuel_band("fuel_percent"))
    tally = F.array("weather_risk", "departure_risk", "fuel_risk")
    counts = {f"{g}_count": _count_equal(tally, g) for g in ("high", "medium", "low")}
    v = v.withColumns(counts)
    return v.select("line_id", "upload_id", "scheduled_arrival", "predicted_arrival", "delay", "severity",
                    "gauge", "departure_risk", "weather_risk", "security_risk", "fuel_percent",
                    "fuel_is_proxy", "fuel_risk", "high_count", "medium_count", "low_count")


def _outlook(value, high_from: int, shown_from_exclusive: int | None = None, shown_from: int | None = None):
    x = F.col(value)
    shown = (x > shown_from_exclusive) if shown_from_exclusive is not None else (x >= shown_from)
    return F.when(x >= high_from, "60+").when(shown, x.cast("string")).otherwise("none")


def delay_outlook(uploads: DataFrame) -> DataFrame:
    """Expected extra delay per cause as the outlook lines state it."""
    v = parsed_values(uploads)
    fuel = fuel_percent()[0]
    return v.select(
        "line_id",
        _outlook("wx", 60, shown_from_exclusive=0).alias("weather_outlook"),
        _outlook("sec", 60, shown_from_exclusive=0).alias("security_outlook"),
        _outlook("dep", 60, shown_from=15).alias("departure_outlook"),
        F.when(fuel < 25, "45+").when(fuel < 40, "30-45").otherwise("none").alias("fuel_outlook"))


def upload_risk_overview(cards: DataFrame) -> DataFrame:
    """Per upload: flights and how many carry high departure, fuel and delay risk."""
    def n(cond):
        return F.count_if(cond).cast("bigint")
    return cards.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("flights"),
        n(F.col("departure_risk") == "high").alias("high_departure"),
        n(F.col("fuel_risk") == "high").alias("high_fuel"),
        n(F.col("severity") == "high").alias("high_severity"),
        n(F.col("fuel_is_proxy")).alias("proxy_fuel"),
        F.avg("gauge").alias("mean_gauge"))


def upload_summary(uploads: DataFrame) -> DataFrame:
    """Per upload: flights, distinct carriers and destinations after per-row alias resolution."""
    r = resolve_aliases(as_text_table(uploads))
    return r.groupBy(F.col("UPLOAD_ID").alias("upload_id")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_distinct("carrier").alias("carriers"),
        F.count_distinct("destination").alias("destinations"))


def _numbered(df: DataFrame, value: str) -> DataFrame:
    w = Window.partitionBy("upload_id").orderBy(value)
    return df.withColumn("position", F.row_number().over(w).cast("int"))


def aircraft_catalog(uploads: DataFrame) -> DataFrame:
    """Distinct aircraft per upload, numbered in text order (the window sees distinct values only)."""
    r = resolve_aliases(as_text_table(uploads))
    d = (r.select(F.col("UPLOAD_ID").alias("upload_id"), "aircraft")
         .filter(F.col("aircraft").isNotNull()).distinct())
    return _numbered(d, "aircraft").select("upload_id", "aircraft", "position")


def route_catalog(uploads: DataFrame, sep: str = " → ") -> DataFrame:
    """Distinct ``origin → destination`` routes per upload, numbered in text order."""
    r = resolve_aliases(as_text_table(uploads))
    d = (r.filter(F.col("origin").isNotNull() & F.col("destination").isNotNull())
         .select(F.col("UPLOAD_ID").alias("upload_id"),
                 F.concat("origin", F.lit(sep), "destination").alias("route"))
         .distinct())
    return _numbered(d, "route").select("upload_id", "route", "position")


def first_flight_per_route(uploads: DataFrame, sep: str = " → ") -> DataFrame:
    """Each upload's first line per route, and so its aircraft (null if that line names none)."""
    r = resolve_aliases(as_text_table(uploads)).filter("origin is not null and destination is not null")
    first = r.groupBy(F.col("UPLOAD_ID").alias("upload_id"), "origin", "destination").agg(
        F.min("LINE_ID").alias("line_id"), F.min_by("aircraft", "LINE_ID").alias("aircraft"))
    return first.select("upload_id", "origin", "destination", F.concat("origin", F.lit(sep), "destination").alias("route"),
                        "line_id", "aircraft")
