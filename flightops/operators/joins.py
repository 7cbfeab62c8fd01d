"""Joins on keys that may be null, and with lists of ids."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# At most 8 MB of ids are sent to every executor; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000


def small(ids: DataFrame) -> DataFrame:
    """Broadcast ``ids`` if they are few, so that the rows they are joined with stay where they are."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null keys match each other; the key columns appear once."""
    renamed = right.select(*[F.col(c).alias(f"__r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys])
    return left.join(renamed, cond, how).drop(*[f"__r_{k}" for k in keys])
