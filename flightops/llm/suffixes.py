"""Remove byte strings that an earlier document already holds, by sorting suffixes.

Only suffixes near shared anchors can match: in every string of the match length, the run of bytes with
the smallest hash is its anchor, so equal strings have equal anchors. Shards first learn which anchors
occur elsewhere, then send the text around them. A part sorts all suffixes of that text by the prefix
hash of their first bytes, which brings equal ones together at a constant cost per comparison; equal
hashes are checked byte by byte.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightops.llm.shards import KEYS_SCHEMA, Shards, is_shared, rows_by, run_starts
from flightops.llm.texts import BASE, BYTE_VALUES, INVERSE, Runs, covered, text_bytes
from flightops.session import table_path

MATCH_BYTES = 50
ANCHOR_BYTES = 24
MARGIN = MATCH_BYTES - ANCHOR_BYTES
CONTEXT = MATCH_BYTES + MARGIN
SUFFIX = np.dtype([("doc", "<i8"), ("row", "<i4"), ("at", "<i4"), ("low", "u1"), ("high", "u1"), ("text", "u1", (CONTEXT,))])
SPAN = np.dtype([("row", "<i4"), ("start", "<i4"), ("end", "<i4")])
CHECKED_AT_ONCE = 1 << 17
KEPT_SCHEMA = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"


def slide(values: np.ndarray, width: int, choose: np.ufunc) -> np.ndarray:
    """``choose`` over each ``width`` values, by the first; the last ones see what there is."""
    span, values = 1, values.copy()
    while span < width:
        step = min(span, width - span)
        values[:-step] = choose(values[:-step], values[step:])
        span += step
    return values


class Anchors:
    """The anchors of a shard's texts."""

    def __init__(self, table: pa.Table):
        self.data, self.offsets = text_bytes(table["text"])
        size = len(self.data)
        self.row = np.repeat(np.arange(len(table)), np.diff(self.offsets))
        left = self.offsets[self.row + 1] - np.arange(size)
        hashes = np.full(size, np.iinfo(np.uint64).max)
        found = Runs(BYTE_VALUES[self.data]).every(ANCHOR_BYTES)
        hashes[:len(found)] = found
        hashes[left < ANCHOR_BYTES] = np.iinfo(np.uint64).max
        least = np.where(left >= MATCH_BYTES, slide(hashes, MARGIN + 1, np.minimum), np.uint64(0))
        most = slide(np.append(np.zeros(MARGIN, np.uint64), least), MARGIN + 1, np.maximum)[:size]
        self.places = np.flatnonzero((hashes == most) & (left >= ANCHOR_BYTES))
        self.hashes = hashes[self.places]

    def suffixes(self, doc_ids: np.ndarray) -> np.ndarray:
        """The text around each anchor: every string of the match length that holds the anchor."""
        places = self.places
        row = self.row[places]
        around = np.concatenate([np.zeros(MARGIN, np.uint8), self.data, np.zeros(MATCH_BYTES, np.uint8)])
        out = np.zeros(len(places), SUFFIX)
        out["doc"], out["row"], out["at"] = doc_ids[row], row, places - self.offsets[row]
        out["low"] = MARGIN - np.minimum(MARGIN, places - self.offsets[row])
        out["high"] = MARGIN + np.minimum(MATCH_BYTES, self.offsets[row + 1] - places)
        out["text"] = np.lib.stride_tricks.sliding_window_view(around, CONTEXT)[places]
        return out

    def repeats(self, suffixes: np.ndarray) -> np.ndarray:
        """Which of them an earlier document of the shard has in full. They need no comparison elsewhere."""
        starts, ends = (self.places + suffixes[side].astype(np.int64) - MARGIN for side in ("low", "high"))
        hashes = Runs(BYTE_VALUES[self.data]).between(starts, ends) + suffixes["low"] + suffixes["high"].astype(np.uint64) * np.uint64(BASE)
        column = np.arange(CONTEXT)
        inside = (suffixes["low"][:, None] <= column) & (column < suffixes["high"][:, None])
        order = np.argsort(suffixes["doc"], kind="stable")
        result = np.zeros(len(order), bool)
        result[order] = held_before(hashes[order], suffixes["doc"][order], np.where(inside, suffixes["text"], 0)[order])
        return result


def spans_of(suffixes: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Ranges of bytes in their texts, from offsets ``low`` to ``high`` in what was sent around the anchors."""
    spans = np.zeros(len(suffixes), SPAN)
    spans["row"], start = suffixes["row"], suffixes["at"].astype(np.int64) - MARGIN
    spans["start"], spans["end"] = start + low, start + high
    return spans


def held_before(hashes: np.ndarray, docs: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Which rows, in order of their document, have the hash and the text of one in an earlier document."""
    order = np.argsort(hashes, kind="stable")
    starts = run_starts(hashes[order])
    first = np.repeat(order[starts], np.diff(np.append(starts, len(order))))
    held = docs[first] < docs[order]
    one, other = order[held], first[held]
    for i in range(0, len(one), CHECKED_AT_ONCE):
        part = slice(i, i + CHECKED_AT_ONCE)
        one[part] = np.where((text[one[part]] == text[other[part]]).all(axis=1), one[part], -1)
    result = np.zeros(len(docs), bool)
    result[one[one >= 0]] = True
    return result


def earlier_spans(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For suffixes in order of their document: those partly held by an earlier document, and the spans held.

    Equal strings have their anchor at the same place, so suffixes are sorted once for each distance from it.
    """
    text, docs = np.asfortranarray(suffixes["text"]), suffixes["doc"]
    powers = Runs.powers(BASE, MATCH_BYTES)
    hashes = np.zeros(len(text), np.uint64)
    for i, power in enumerate(powers):
        hashes += BYTE_VALUES[text[:, i]] * power
    low, high = np.full(len(text), CONTEXT), np.zeros(len(text), np.int64)
    for shift in range(MARGIN + 1):
        if shift:
            hashes = (hashes - BYTE_VALUES[text[:, shift - 1]]) * np.uint64(INVERSE) + BYTE_VALUES[text[:, shift + MATCH_BYTES - 1]] * powers[-1]
        whole = np.flatnonzero((suffixes["low"] <= shift) & (shift + MATCH_BYTES <= suffixes["high"]))
        held = whole[held_before(hashes[whole], docs[whole], suffixes["text"][whole, shift:shift + MATCH_BYTES])]
        # Strings around one anchor overlap, so the first and the last one held bound all that is held.
        low[held], high[held] = np.minimum(low[held], shift), shift + MATCH_BYTES
    found = np.flatnonzero(high)
    return found, spans_of(suffixes[found], low[found], high[found])


def without_earlier_strings(docs: DataFrame) -> DataFrame:
    """Remove each byte covered by a string of ``MATCH_BYTES`` bytes that also starts in a document of smaller id.

    ``docs`` has ``doc_id`` and ``text``; the result ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (longest removed
    runs) and ``kept``, the other bytes (binary, as a cut can split a character). Strings are compared as they
    stand in the input and don't cross documents. Null counts as empty. Rows of one ``doc_id`` don't affect
    each other.
    """
    shards = Shards(docs.select(docs["doc_id"].cast("long"), "text"))
    parts, text_parts = shards.parts, shards.count

    def send(table: pa.Table, hits: pa.Table) -> pa.Table:
        anchors = Anchors(table)
        suffixes = anchors.suffixes(table["doc_id"].to_numpy())
        chosen = is_shared(anchors.hashes, hits, parts) & ~anchors.repeats(suffixes)
        suffixes = suffixes[chosen]
        # Texts take more room than keys, so they go to more parts.
        part = (anchors.hashes[chosen] % np.uint64(text_parts)).astype(np.int32)
        order = np.argsort(part, kind="stable")
        shard = table["shard"][0].as_py() if len(table) else 0
        return rows_by(part[order], np.full(len(order), shard, np.int32), suffixes[order])

    def compare(table: pa.Table) -> pa.Table:
        arrays = [np.frombuffer(rows, SUFFIX) for rows in table["keys"].to_pylist()]
        shard = np.repeat(table["shard"].to_numpy(), [len(a) for a in arrays])
        suffixes = np.concatenate(arrays)
        order = np.argsort(suffixes["doc"], kind="stable")
        found, spans = earlier_spans(suffixes[order])
        shard = shard[order][found]
        order = np.argsort(shard, kind="stable")
        return rows_by(np.full(len(order), table["part"][0].as_py(), np.int32), shard[order], spans[order])

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        anchors = Anchors(table)
        data, offsets = anchors.data, anchors.offsets
        own = anchors.suffixes(table["doc_id"].to_numpy())
        own = own[anchors.repeats(own)]
        spans = np.concatenate([spans_of(own, own["low"], own["high"]), *[np.frombuffer(s, SPAN) for s in answers["keys"].to_pylist()]])
        starts = offsets[spans["row"]]
        gone = covered(starts + spans["start"], starts + spans["end"], len(data))
        begins = gone & ~np.append(False, gone[:-1])[:len(gone)]
        inner = offsets[:-1][np.diff(offsets) > 0]
        begins[inner] = gone[inner]
        removed, runs = (np.diff(np.append(0, np.cumsum(mask))[offsets]).astype(np.int64) for mask in (gone, begins))
        kept = data[~gone].tobytes()
        ends = np.append(0, np.cumsum(~gone))[offsets]
        return pa.table({"doc_id": table["doc_id"], "n_bytes": np.diff(offsets), "n_removed": removed, "n_spans": runs,
                         "kept": pa.array([kept[a:b] for a, b in zip(ends, ends[1:])], pa.binary())})

    hits = shards.answer(shards.ask(lambda table: (Anchors(table).hashes,)))
    spans = shards.use(hits, send, KEYS_SCHEMA).groupBy("part").applyInArrow(compare, KEYS_SCHEMA)
    return shards.use(spans, remove, KEPT_SCHEMA)


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes of each document earlier documents already hold in strings of 50 bytes, and what stays."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    return without_earlier_strings(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
