"""Local clock times stored as ``hhmm`` integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTES_PER_DAY = 1440


def hhmm_minutes(c) -> Column:
    """Minutes after midnight of an ``hhmm`` value (2400 counts as 24 hours)."""
    t = F.col(c) if isinstance(c, str) else c
    return F.floor(t / 100).cast("int") * 60 + F.pmod(t, F.lit(100))


def hhmm_text(c) -> Column:
    """``hhmm`` integer as ``HH:mm``; hour 24 stays 24."""
    t = F.col(c) if isinstance(c, str) else c
    return F.format_string("%02d:%02d", F.floor(t / 100).cast("int"), F.pmod(t, F.lit(100)))


def minutes_text(m) -> Column:
    """Minutes after midnight as ``HH:mm`` after wrapping into one day."""
    wrapped = F.pmod(m, F.lit(MINUTES_PER_DAY))
    return F.format_string("%02d:%02d", F.floor(wrapped / 60).cast("int"), F.pmod(wrapped, F.lit(60)))


def shifted_clock(schedule, delay_minutes) -> Column:
    """Scheduled ``hhmm`` plus a delay in minutes, wrapped at midnight, as ``HH:mm``.

    A missing schedule reads as midnight.
    """
    t = F.coalesce(F.col(schedule) if isinstance(schedule, str) else schedule, F.lit(0))
    return minutes_text(hhmm_minutes(t) + delay_minutes)
