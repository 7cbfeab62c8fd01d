"""Risk bands. The bands look alike but differ at their edges, so each is its own function.

Thresholds are parameters; the defaults are the values the flight tools use.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cause_band(c, low_below: float = 15.0, medium_upto: float = 60.0) -> Column:
    """Cause prediction grade on the absolute value: LOW < 15 <= MEDIUM <= 60 < HIGH; null and NaN have no grade."""
    a = F.abs(_col(c))
    return (F.when(a.isNull() | F.isnan(a), F.lit(None).cast("string"))
            .when(a < low_below, "LOW").when(a <= medium_upto, "MEDIUM").otherwise("HIGH"))


def departure_band(c, high_from: int = 60, medium_from: int = 15) -> Column:
    """Dashboard departure grade: >= 60 high, >= 15 medium, else low."""
    x = _col(c)
    return F.when(x >= high_from, "high").when(x >= medium_from, "medium").otherwise("low")


def disruption_band(c, high_from: int = 60) -> Column:
    """Dashboard weather/security grade: >= 60 high, > 0 medium, else low (missing is 0)."""
    x = F.coalesce(_col(c), F.lit(0))
    return F.when(x >= high_from, "high").when(x > 0, "medium").otherwise("low")


def fuel_band(c, high_below: int = 25, medium_below: int = 40) -> Column:
    """Fuel grade: < 25 high, < 40 medium, else low."""
    x = _col(c)
    return F.when(x < high_below, "high").when(x < medium_below, "medium").otherwise("low")


def severity_band(c, high_from: int = 60, medium_from: int = 15) -> Column:
    """Delay severity: >= 60 high, >= 15 medium, else low."""
    return departure_band(c, high_from, medium_from)


def clamp(c, lo, hi) -> Column:
    """Clamp that keeps null as null (``least(greatest(NULL, lo), hi)`` would give ``lo``)."""
    x = _col(c)
    return F.when(x.isNotNull(), F.least(F.greatest(x, F.lit(lo)), F.lit(hi)))
