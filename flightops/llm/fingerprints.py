"""Document fingerprints from closed syncmers, in Spark's own functions.

A run of ``K`` words is an anchor when the smallest of its inner runs of ``S`` words (by hash) lies at
its start or end. That depends on nothing outside the run, so a passage has the same anchors wherever
it stands, and two texts can be matched by the anchors' positions. A fingerprint keeps the smallest
anchor hashes of the whole text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE = r"[\x20\x09-\x0D]+"
# An anchor spans four words; its inner runs are two words long.
K, S = 4, 2
KEPT = 64
DIGITS = 8


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def anchors(text: Column | str) -> Column:
    """Array of (position, hash): the anchors of ``text`` with the number of the word they start at.

    A text in which no run of ``K`` words qualifies has one anchor, all its words; without words, the text itself.
    """
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    words = F.transform(F.filter(F.split(text, WHITE), lambda w: w != ""), lambda w: F.xxhash64(w))

    def of_words(word: Column) -> Column:
        inner = F.zip_with(word, F.slice(word, S, F.size(word)), lambda a, b: F.xxhash64(a, b))
        whole = F.array(_anchor(F.lit(0), F.xxhash64(word, F.when(F.size(word) == 0, text))))
        return _let(_let(inner, of_inner), lambda found: F.when(F.size(found) == 0, whole).otherwise(found))

    def of_inner(inner: Column) -> Column:
        last = K - S
        return F.filter(F.transform(inner, lambda first, i: F.when(
            (i < F.size(inner) - last - 1) & (F.least(first, F.get(inner, i + last)) <= F.get(inner, i + 1)),
            _anchor(i, F.xxhash64(first, F.get(inner, i + last))))), lambda a: a.isNotNull())

    return _let(words, of_words)


def _anchor(position: Column, value: Column) -> Column:
    return F.struct(position.cast("int").alias("position"), value.alias("hash"))


def fingerprint(text: Column | str) -> Column:
    """Hex string of the ``KEPT`` smallest 32-bit anchor hashes, ascending; equal texts have equal fingerprints.

    Null counts as empty. Every anchor of the text takes part.
    """
    small = F.transform(anchors(text), lambda a: a["hash"].bitwiseAND(F.lit(0xFFFFFFFF)))
    return F.concat_ws("", F.transform(F.slice(F.array_sort(F.array_distinct(small)), 1, KEPT),
                                       lambda h: F.lpad(F.hex(h), DIGITS, "0")))


def likeness(a: Column | str, b: Column | str) -> Column:
    """Estimated share of common anchors (Jaccard similarity, 0 to 1) of two fingerprints."""
    def parts(name: Column | str) -> Column:
        return F.regexp_extract_all(F.col(name) if isinstance(name, str) else name, F.lit("[0-9A-F]{8}"), F.lit(0))

    def compare(x: Column, y: Column) -> Column:
        return _let(F.slice(F.array_sort(F.array_union(x, y)), 1, KEPT), lambda least: F.size(
            F.array_intersect(F.array_intersect(least, x), y)) / F.size(least))

    return _let(parts(a), lambda x: _let(parts(b), lambda y: compare(x, y)))
