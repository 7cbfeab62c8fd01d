"""Find keys that several documents share, without moving a row per key.

Documents are dealt into shards of bounded text size. Each shard sends its keys, packed, to parts by key;
a part answers each shard which of its keys also occur elsewhere. A frequent key is sent once per shard,
however many documents hold it.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SHARD_BYTES = 2 << 20
SHARDS_PER_PART = 4
KEYS_SCHEMA = "part int, shard int, keys binary"
KEYS_ARROW = pa.schema([("part", pa.int32()), ("shard", pa.int32()), ("keys", pa.binary())])
MANY, ANCHOR = np.uint64(1), np.uint64(2)
PLAIN = ~np.uint64(3)


class Shards:
    """``docs`` (``doc_id``, ``text``, maybe more) dealt into shards by hash."""

    def __init__(self, docs: DataFrame):
        size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        self.count = size // SHARD_BYTES + 1
        self.parts = self.count // SHARDS_PER_PART + 1
        self.docs = docs.withColumn("shard", F.pmod(F.xxhash64("doc_id", "text"), F.lit(self.count)).cast("int"))

    def ask(self, keys: Callable[[pa.Table], tuple], exact: bool = False) -> DataFrame:
        """Send each shard's keys; ``keys(table)`` gives them as an array and, if only some can be anchors, which."""
        parts = self.parts

        def send(table: pa.Table) -> pa.Table:
            return packed_keys(table["shard"][0].as_py(), *keys(in_order(table)), parts=parts, exact=exact)

        return self.docs.groupBy("shard").applyInArrow(send, KEYS_SCHEMA)

    def answer(self, questions: DataFrame, exact: bool = False) -> DataFrame:
        """The keys that occur more than once, at least once as an anchor; each shard hears of its own."""
        return questions.groupBy("part").applyInArrow(lambda table: shared_keys(table, exact), KEYS_SCHEMA)

    def use(self, answers: DataFrame, work: Callable[[pa.Table, pa.Table], pa.Table], schema: StructType | str) -> DataFrame:
        """``work(documents, answers)`` for each shard."""
        return self.docs.groupBy("shard").cogroup(answers.groupBy("shard")).applyInArrow(
            lambda docs, own: work(in_order(docs), own), schema)


def in_order(table: pa.Table) -> pa.Table:
    """Rows in an order that doesn't depend on how they arrived."""
    return table.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def slots(keys: np.ndarray, parts: int, exact: bool) -> np.ndarray:
    """Part in the upper half, the key's low bits below; an exact key stays whole. The last two bits are free."""
    if exact:
        return keys & PLAIN
    return ((keys >> np.uint64(32)) % np.uint64(parts) << np.uint64(32)) | (keys & np.uint64(0xFFFFFFFC))


def packed_keys(shard: int, keys: np.ndarray, anchors: np.ndarray | None = None, *, parts: int, exact: bool) -> pa.Table:
    own = slots(keys, parts, exact)
    if anchors is None:
        own |= ANCHOR
    else:
        own[anchors] |= ANCHOR
    own.sort()
    starts = run_starts(own & PLAIN)
    if len(own):
        counts = np.diff(np.append(starts, len(own)))
        own = np.maximum.reduceat(own, starts) | np.where(counts > 1, MANY, np.uint64(0))
    part = ((own >> np.uint64(32)) % np.uint64(parts) if exact else own >> np.uint64(32)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    return rows_by(part[order], np.full(len(own), shard, np.int32), own[order].astype(np.uint64 if exact else np.uint32))


def run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.array([], np.int64)


def rows_by(part: np.ndarray, shard: np.ndarray, keys: np.ndarray) -> pa.Table:
    """A row for each run of equal part and shard."""
    starts = run_starts(part.astype(np.int64) << 32 | shard)
    ends = np.append(starts[1:], len(keys))
    return pa.Table.from_arrays([pa.array(part[starts], pa.int32()), pa.array(shard[starts], pa.int32()), pa.array(
        [keys[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())], schema=KEYS_ARROW)


def unpacked(table: pa.Table, exact: bool) -> tuple[np.ndarray, np.ndarray]:
    """All keys of the rows, and each one's row."""
    arrays = [np.frombuffer(keys, np.uint64 if exact else np.uint32) for keys in table["keys"].to_pylist()]
    rows = np.repeat(np.arange(len(arrays)), [len(a) for a in arrays])
    return np.concatenate([np.array([], np.uint64), *arrays]).astype(np.uint64), rows


def shared_keys(table: pa.Table, exact: bool) -> pa.Table:
    keys, rows = unpacked(table, exact)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = run_starts(keys & PLAIN)
    counts = np.diff(np.append(starts, len(keys)))
    flags = np.bitwise_or.reduceat(keys, starts) if len(keys) else keys
    shared = np.repeat(((counts > 1) | (flags & MANY > 0)) & (flags & ANCHOR > 0), counts)
    back = np.sort(order[shared])
    keys = unpacked(table, exact)[0][back] & PLAIN
    shard = table["shard"].to_numpy()[rows[back]]
    by_shard = np.argsort(shard, kind="stable")
    return rows_by(np.full(len(back), table["part"][0].as_py(), np.int32), shard[by_shard],
                   keys[by_shard].astype(np.uint64 if exact else np.uint32))


def is_shared(keys: np.ndarray, answers: pa.Table, parts: int, exact: bool = False) -> np.ndarray:
    """Which of a shard's keys the answers name."""
    known, rows = unpacked(answers, exact)
    if not exact:
        known |= answers["part"].to_numpy().astype(np.uint64)[rows] << np.uint64(32)
    if not len(known):
        return np.zeros(len(keys), bool)
    known.sort()
    own = slots(keys, parts, exact)
    return known[np.minimum(np.searchsorted(known, own), len(known) - 1)] == own
