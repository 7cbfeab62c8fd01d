"""Operations advice, flight status and schedule buffers for predicted flights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import trim_cell
from ..sources.history import require_columns
from .catalogue import ON_TIME_CODE, OPERATIONS_BLOCKS, codes

# Which flag fires each operations block.
_BLOCK_FLAG = {"delayed": "delayed", "early": "early", "risk": "risk", "weather": "weather",
               "crew": "crew_timeout", "fuel": "fuel"}
FLAGS = ("risk", "weather", "crew_timeout", "fuel")


def delay_flags(df: DataFrame, delay: str = "predicted_delay") -> DataFrame:
    """delayed (> 0) and early (< 0), a missing delay counting as 0; missing flags as false."""
    d = F.coalesce(F.col(delay), F.lit(0.0))
    present = [f for f in FLAGS if f in df.columns]
    out = df.withColumns({"delayed": d > 0, "early": d < 0})
    out = out.withColumns({f"_{f}": F.coalesce(F.col(f), F.lit(False)) for f in present})
    return out.withColumns({f"_{f}": F.lit(False) for f in FLAGS if f not in present})


def advice_codes() -> Column:
    """Concatenation of the blocks that fire, in block order; the on-time code when none does."""
    def flag(block: str) -> Column:
        name = _BLOCK_FLAG[block]
        return F.col(name) if name in ("delayed", "early") else F.col(f"_{name}")

    empty = F.array().cast("array<string>")
    parts = [F.when(flag(b), F.array(*[F.lit(c) for c in codes(b, n)])).otherwise(empty)
             for b, n in OPERATIONS_BLOCKS]
    joined = F.concat(*parts)
    return F.when(F.size(joined) == 0, F.array(F.lit(ON_TIME_CODE))).otherwise(joined)


def operations_advice(df: DataFrame) -> DataFrame:
    """Per input row: delayed/early flags, the advice codes and their count."""
    require_columns(df, ["flight_id", "predicted_delay"], what="advice input")
    flagged = delay_flags(df.withColumn("flight_id", trim_cell("flight_id")))
    out = flagged.withColumn("advice", advice_codes())
    return out.select("flight_id", "date_of_flight", "scheduled_arrival", "predicted_delay",
                      "delayed", "early", "advice", F.size("advice").cast("int").alias("n_lines"))


def flight_status(df: DataFrame) -> DataFrame:
    """Delayed / Early / On Time, High Risk / Normal, and the overall status by priority."""
    d = F.coalesce(F.col("predicted_delay"), F.lit(0.0))
    risk = F.coalesce(F.col("risk"), F.lit(False))
    delay_status = F.when(d > 0, "Delayed").when(d < 0, "Early").otherwise("On Time")
    risk_status = F.when(risk, "High Risk").otherwise("Normal")
    status = (F.when(d > 0, "Delayed").when(risk, "High Risk").when(d < 0, "Early").otherwise("On Time"))
    return df.select("flight_id", "date_of_flight", delay_status.alias("delay_status"),
                     risk_status.alias("risk_status"), status.alias("status"))


def allocate_buffers(df: DataFrame, trigger: float = 15.0, minimum: float = 5.0, cap: float = 180.0,
                     key: str = "flight_id", delay: str = "predicted_delay") -> DataFrame:
    """Least total integer buffer per flight id within [0, cap], at least ``minimum`` where triggered.

    Buffers of different flights are independent, so the optimum is separable: each
    flight gets ``minimum`` if any of its rows predicts more than ``trigger`` minutes,
    else 0. The per-flight decision is an aggregate (partial aggregation absorbs a hot
    flight id) joined back to the rows.
    """
    if minimum > cap:
        raise ValueError(f"no feasible buffer: minimum {minimum} exceeds cap {cap}")
    rows = df.withColumn(key, trim_cell(key))
    need = float(max(0, -(-minimum // 1)))  # smallest integer >= minimum
    per_flight = (rows.groupBy(key)
                  .agg(F.max(F.when(F.col(delay) > trigger, F.lit(need)).otherwise(F.lit(0.0)))
                       .alias("buffer_minutes")))
    return (rows.join(per_flight, key, "left")
            .select(key, "date_of_flight", delay, "buffer_minutes"))


def clock_hour(text: str) -> Column:
    """Hour of ``HH:mm`` or of ``hhmm`` without leading zeros; null if it is no time of day."""
    t = trim_cell(text)
    digits = F.when(t.rlike(r"^[0-9]{1,2}:[0-9]{2}$"), F.replace(t, F.lit(":"), F.lit(""))).when(
        t.rlike(r"^[0-9]{1,4}$"), t).cast("int")
    return F.when((digits < 2400) & (digits % 100 < 60), F.floor(digits / 100).cast("int"))


def operations_workload(df: DataFrame) -> DataFrame:
    """Per day, scheduled arrival hour and advice block: rows that call for it, and their distinct flights."""
    require_columns(df, ["flight_id", "predicted_delay"], what="advice input")
    df = df.withColumns({c: F.lit(None).cast(kind) for c, kind in (("date_of_flight", "date"), ("scheduled_arrival", "string"))
                         if c not in df.columns})
    names = {"delayed": "delayed", "early": "early", **{f: f"_{f}" for f in FLAGS}}
    fired = F.array_compact(F.array(*[F.when(F.col(c), F.lit(n)) for n, c in names.items()]))
    block = F.explode(F.when(F.size(fired) == 0, F.array(F.lit("on_time"))).otherwise(fired))
    return (delay_flags(df).select("date_of_flight", clock_hour("scheduled_arrival").alias("hour"),
                                   trim_cell("flight_id").alias("flight_id"), block.alias("block"))
            .groupBy("date_of_flight", "hour", "block")
            .agg(F.count("*").alias("rows"), F.count_distinct("flight_id").alias("flights")))
