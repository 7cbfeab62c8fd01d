"""Dates from the several spellings the flight files use, and calendar features."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import blank_to_null

# Spellings of FL_DATE in raw on-time files: export format, dictionary format, ISO.
ONTIME_DATE_FORMATS = ("M/d/yyyy h:mm:ss a", "yyyyMMdd", "yyyy-MM-dd")
# Spellings of DATE in history files.
HISTORY_DATE_FORMATS = ("yyyy-MM-dd", "MM/dd/yyyy")


def parse_date(c, formats) -> Column:
    """First format that parses; impossible dates (Feb 30) and junk give null."""
    text = blank_to_null(c)
    parsed = [F.try_to_timestamp(text, F.lit(f)) for f in formats]
    return (parsed[0] if len(parsed) == 1 else F.coalesce(*parsed)).cast("date")


def date_from_parts(year, month, day) -> Column:
    """Date from integer parts; impossible combinations give null."""
    y, m, d = (F.col(x) if isinstance(x, str) else x for x in (year, month, day))
    return F.try_make_timestamp_ntz(y, m, d, F.lit(0), F.lit(0), F.lit(0)).cast("date")


def weekday(c) -> Column:
    """Monday 0 to Sunday 6."""
    return F.weekday(c)


def calendar_columns(date_col: str = "fl_date") -> dict[str, Column]:
    """weekday (Monday 0), ISO week, month and weekend flag of a date column."""
    d = F.col(date_col)
    return {
        "weekday": F.weekday(d),
        "week_of_year": F.weekofyear(d),
        "month": F.month(d),
        "is_weekend": F.weekday(d) >= 5,
    }


def cyclical(value, period: float) -> tuple[Column, Column]:
    """Sine and cosine of ``2 pi value / period``."""
    x = F.col(value) if isinstance(value, str) else value
    angle = x * F.lit(2.0 * math.pi / period)
    return F.sin(angle), F.cos(angle)
