"""Text cleaning and lenient number parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a cell.
EDGE_SPACE = " \t\r\n"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_cell(c) -> Column:
    """Trim spaces, tabs and line breaks from both ends (``trim`` keeps ``\\r``)."""
    return F.btrim(_col(c), F.lit(EDGE_SPACE))


def blank_to_null(c) -> Column:
    """Trimmed text, with the empty string read as missing."""
    t = trim_cell(c)
    return F.when(t != "", t)


def clean_code(c) -> Column:
    """Trimmed, upper-cased code; empty is missing."""
    return F.upper(blank_to_null(c))


def nan_to_null(c) -> Column:
    """NaN (which compares greater than every number in Spark) read as missing."""
    x = _col(c)
    return F.when(~F.isnan(x), x)


def parse_decimal(c) -> Column:
    """Text to double; blank, unparsable, NaN or infinite text is missing."""
    x = blank_to_null(c).try_cast("double")
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def truncate_int(c) -> Column:
    """Double truncated toward zero, as an int; missing stays missing."""
    return _col(c).try_cast("int")


def parse_truncated(c) -> Column:
    """Lenient decimal text truncated toward zero (``'36.00'`` gives 36)."""
    return truncate_int(parse_decimal(c))


def first_present(columns: list[str], available: list[str]) -> Column:
    """Per row, the first non-missing trimmed value among alias columns present in the table."""
    present = [c for c in columns if c in available]
    if not present:
        return F.lit(None).cast("string")
    if len(present) == 1:
        return blank_to_null(present[0])
    return F.coalesce(*[blank_to_null(c) for c in present])
