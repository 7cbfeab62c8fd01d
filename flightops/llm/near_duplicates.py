"""Group documents whose word n-grams mostly agree (Jaccard similarity), by vertical partitioning.

All n-grams have one global order, that of their hashes. Cut into more fragments than two similar
sets can have differences, the sets agree on whole fragments, so documents that share no fragment are
never compared. They agree on several, so each set leaves out its most common ones: those of passages that
many otherwise different texts hold. The others are compared in blocks: the order is cut into fragments again, each gives the
partial overlaps of all pairs of a block at once, and their sum decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightops.llm.links import components
from flightops.llm.shards import Shards, is_shared, run_starts
from flightops.llm.texts import Words, mixed, text_bytes
from flightops.operators.joins import small
from flightops.session import shared_folder, table_path

NGRAM_WORDS = 5
SIMILARITY = 80
SPARE_FRAGMENTS = 3
# More fragments in proportion to the possible differences, so that common ones can be left out.
SPARE_SHARE = 0.5
SMALL_SET = 64
BLOCK_SETS = 512
FRAGMENT_NGRAMS = 4096
TEXTS_AT_ONCE = 1024
# Documents that agree in these have the same n-grams.
SAME_SET = ["n_shingles", "set_hash"]
# Sets the keys of single n-grams apart from those of fragments.
ONE_MEMBER = np.uint64(2**32 - 1)


def ngram_sets(table: pa.Table, ngram: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct n-gram hashes, ascending, and where each text's start; case of A-Z is ignored.

    A text with fewer words has one n-gram, all its words; one without words has none.
    """
    words = Words(*text_bytes(table["text"]), lower=True)
    hashes, whole = words.windows(ngram)
    row = np.repeat(np.arange(len(table)), words.counts)[whole]
    short = np.flatnonzero((words.counts > 0) & (words.counts < ngram))
    sequences = mixed(words.runs.between(words.first[short], words.first[short + 1]) + words.counts[short].astype(np.uint64))
    hashes, row = np.append(hashes[whole], sequences), np.append(row, short)
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    return hashes[new], np.searchsorted(row[new], np.arange(len(table) + 1))


def set_hashes(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One hash for each set of n-grams."""
    return np.diff(np.append(np.uint64(0), np.cumsum(mixed(hashes)))[offsets]).view(np.int64)


def fragment_keys(hashes: np.ndarray, offsets: np.ndarray, similarity: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all whole fragments of each set, and the set of each key."""
    return keys_by_kind(hashes, offsets, similarity)[:2]


def keys_by_kind(hashes: np.ndarray, offsets: np.ndarray, similarity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Keys of all whole fragments of each set; each key's set and kind; by kind and set how many keys it can do without.

    Two similar sets that fill ``f`` fragments and may have ``d`` differences agree on ``f - d`` filled ones or
    more. So without the ``f - d - 1`` that come first in any order common to all sets, both still have one in common.

    Sets of similar size use the same number of fragments: that of their own size class and of the next
    smaller one. Sizes within ``similarity`` percent of each other are in the same or neighbouring classes.

    Empty fragments give no key, so the differences of two similar sets may touch every fragment that holds
    anything. Both sets then fill no more fragments than they may have differences. Such a set, up to
    ``SMALL_SET`` members, also gives its first members as keys, as many as must hold one that both have.
    In larger sets the differences would have to fall in that many fragments, one in each, by chance: under
    one in 10^8.
    """
    sizes = np.diff(offsets)
    share = similarity / 100
    own = np.floor(np.log(np.maximum(sizes, 1)) / -log(share) + 1e-9).astype(np.int64)
    keys, rows, kinds, spare = [], [], [], np.zeros((3, len(sizes)), np.int64)
    for turn, size_class in enumerate((own, own - 1)):
        used = (sizes > 0) & (size_class >= 0)
        # Of sets with a and b members and similarity s, at most (a + b) (1 - s) / (1 + s) are in one only.
        largest = share ** -(size_class + 1.0)
        apart = np.floor(largest * (1 + 1 / share) * (1 - share) / (1 + share) + 1e-6).astype(np.int64)
        count = np.repeat(np.where(used, np.where(apart > 0, apart + (SPARE_SHARE * apart).astype(np.int64) + 1 + SPARE_FRAGMENTS, 1), 0), sizes)
        kind = np.repeat(size_class, sizes)
        row = np.repeat(np.arange(len(sizes)), sizes)
        member, value, count, kind, row = (x[count > 0] for x in (hashes, hashes, count, kind, row))
        fragment = ((member >> np.uint64(32)) * count.astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        starts = run_starts(row << 32 | fragment)
        if len(starts):
            label = mixed((kind[starts].astype(np.uint64) << np.uint64(32)) + fragment[starts].astype(np.uint64))
            keys.append(mixed(np.add.reduceat(mixed(value), starts) + label))
            rows.append(row[starts])
            kinds.append(np.full(len(starts), turn))
            filled = np.bincount(row[starts], minlength=len(sizes))
            spare[turn] = np.where(used, np.maximum(filled - apart - 1, 0), 0)
            first = np.where(used & (filled <= apart) & (sizes <= SMALL_SET), sizes + similarity * -sizes // 100 + 1, 0)
            early = np.flatnonzero(np.arange(len(hashes)) - np.repeat(offsets[:-1], sizes) < np.repeat(first, sizes))
            owner = np.repeat(np.arange(len(sizes)), sizes)[early]
            keys.append(mixed(mixed(hashes[early]) + (size_class[owner].astype(np.uint64) << np.uint64(32)) + ONE_MEMBER))
            rows.append(owner)
            kinds.append(np.full(len(owner), 2))
    none = np.array([], np.int64)
    return np.concatenate([none.view(np.uint64), *keys]), np.concatenate([none, *rows]), np.concatenate([none, *kinds]), spare


def linked(sets: list[np.ndarray], similarity: int, blocks: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that connect what the similar pairs among ``sets`` connect; with ``blocks``, only pairs across the two blocks."""
    sizes = np.array([len(s) for s in sets])
    owner, members = np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets)
    order = np.argsort(members, kind="stable")
    owner, members = owner[order], members[order]
    starts = run_starts(members)
    number = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(members))))
    overlap = np.zeros((len(sets), len(sets)), np.float64)
    for low in range(0, len(starts), FRAGMENT_NGRAMS):
        a, b = np.searchsorted(number, [low, low + FRAGMENT_NGRAMS])
        fragment = np.zeros((len(sets), min(FRAGMENT_NGRAMS, len(starts) - low)), np.float32)
        fragment[owner[a:b], number[a:b] - low] = 1
        overlap += fragment @ fragment.T
    similar = 100 * overlap >= similarity * (sizes[:, None] + sizes - overlap)
    if blocks is not None:
        similar &= blocks[:, None] != blocks
    found, left = [], np.ones(len(sets), bool)
    while left.any():
        reached = [int(left.argmax())]
        left[reached] = False
        for node in reached:
            new = np.flatnonzero(similar[node] & left)
            left[new] = False
            found += [(node, int(other)) for other in new]
            reached += new.tolist()
    return found


def near_duplicate_groups(docs: DataFrame, ngram: int = NGRAM_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """The group of each document: ``doc_id``, ``n_shingles`` (distinct n-grams) and ``component_id``.

    Documents link when their n-gram sets have a Jaccard similarity of ``similarity`` percent or more; groups are
    what links connect, named by their smallest ``doc_id``. Texts without words link with nothing. Equal sets
    are compared once.
    """
    shared_folder(docs.sparkSession)
    shards = Shards(docs.select(docs["doc_id"].cast("long"), "text"))
    parts = shards.parts

    def keys(table: pa.Table) -> tuple[np.ndarray]:
        return fragment_keys(*ngram_sets(table, ngram), similarity)[:1]

    def candidates(table: pa.Table, answers: pa.Table) -> pa.Table:
        hashes, offsets = ngram_sets(table, ngram)
        found, rows, kinds, spare = keys_by_kind(hashes, offsets, similarity)
        shared = is_shared(found, answers, parts)
        place = 3 * rows[shared] + kinds[shared]
        order = np.argsort(place, kind="stable")
        found, cuts = found[shared][order].view(np.int64), np.searchsorted(place[order], np.arange(3 * len(table) + 1))
        ends = cuts[::3]
        held = [a < b for a, b in zip(ends, ends[1:])]
        return pa.table({
            "doc_id": table["doc_id"], "n_shingles": np.diff(offsets).astype(np.int64), "set_hash": set_hashes(hashes, offsets),
            "keys": pa.array([[found[a:b] for a, b in zip(cuts[3 * i:], cuts[3 * i + 1:3 * i + 4])] if h else None for i, h in enumerate(held)],
                             pa.list_(pa.list_(pa.int64()))),
            "spare": pa.array([s if h else None for s, h in zip(spare.T, held)], pa.list_(pa.int64()))})

    documents = shards.use(shards.answer(shards.ask(keys)), candidates,
                           "doc_id long, n_shingles long, set_hash long, keys array<array<long>>, spare array<long>").checkpoint()
    sets = documents.where("keys is not null").groupBy(SAME_SET).agg(
        F.min("doc_id").alias("node"), F.first(F.struct("keys", "spare")).alias("held")).select(*SAME_SET, "node", "held.*")
    near = neighbourhoods(sets)
    links = components(similar_sets(near, members(docs, sets, near, ngram), similarity))
    groups = sets.join(links, "node", "left").select(*SAME_SET, F.coalesce("component", "node").alias("component_id"))
    return (documents.select("doc_id", *SAME_SET).join(groups, SAME_SET, "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def telling_keys(sets: DataFrame) -> DataFrame:
    """``node`` and ``key`` without the most common keys of each set: of each kind of keys, as many as are ``spare``."""
    held = (sets.select("node", "spare", F.posexplode("keys").alias("kind", "own"))
            .select("node", "kind", F.col("spare")[F.col("kind")].alias("spare"), F.explode("own").alias("key")))
    # Counting nodes needs the same columns as the join below, so that Spark shuffles the sets once for both.
    common = held.groupBy("key").agg(F.count("node").alias("n")).where("n > 1")
    place = F.row_number().over(Window.partitionBy("node", "kind").orderBy(F.desc("n"), "key"))
    return held.join(common, "key").withColumn("place", place).where("place > spare").select("node", "key")


def neighbourhoods(sets: DataFrame) -> DataFrame:
    """``node`` and ``component`` of the ``sets`` that keys connect, without each set's most common ones."""
    held = telling_keys(sets).checkpoint()
    first = held.groupBy("key").agg(F.min("node").alias("b"), F.count("*").alias("n")).where("n > 1")
    return components(held.join(first, "key").select(F.col("node").alias("a"), "b")).checkpoint()


def members(docs: DataFrame, sets: DataFrame, near: DataFrame, ngram: int) -> DataFrame:
    """``node`` and ``shingles``, the n-gram hashes, of the ``sets`` in ``near``.

    Most sets have no neighbours, so the hashes are not kept for all but made again from the texts of these.
    """
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), TEXTS_AT_ONCE):
                table = pa.Table.from_batches([batch.slice(low, TEXTS_AT_ONCE)])
                hashes, offsets = ngram_sets(table, ngram)
                yield from pa.table({
                    "node": table["node"], "n_shingles": np.diff(offsets).astype(np.int64), "set_hash": set_hashes(hashes, offsets),
                    "shingles": pa.array([hashes[a:b].tobytes() for a, b in zip(offsets, offsets[1:])], pa.binary())}).to_batches()

    texts = docs.select(docs["doc_id"].cast("long").alias("node"), "text").join(small(near.select("node")), "node", "left_semi")
    found = texts.mapInArrow(hashed, "node long, n_shingles long, set_hash long, shingles binary")
    # An id may come with several texts; each set is named by one of its ids.
    own = ["node", *SAME_SET]
    return found.join(sets.join(near, "node", "left_semi").select(own), own, "left_semi").dropDuplicates(own).select("node", "shingles")


def similar_sets(near: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all similar ``sets`` (``node``, ``shingles``) of the same component in ``near``.

    A component is compared in blocks of bounded size, each pair of blocks in its own group.
    """
    blocks = near.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.least(other, "own").alias("i"), F.greatest(other, "own").alias("j")))
    tasks = (near.join(blocks, "component").withColumn("own", own).withColumn("pair", F.explode(pairs))
             .join(sets.select("node", "shingles"), "node").select("component", "pair.i", "pair.j", "own", "node", "shingles"))

    def compare(table: pa.Table) -> pa.Table:
        nodes, own = table["node"].to_numpy(), table["own"].to_numpy()
        across = own if table["i"][0].as_py() != table["j"][0].as_py() else None
        found = linked([np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()], similarity, across)
        ends = np.array(found, np.int64).reshape(-1, 2)
        return pa.table({"a": nodes[ends[:, 0]], "b": nodes[ends[:, 1]]})

    return tasks.groupBy("component", "i", "j").applyInArrow(compare, "a long, b long")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that agree in nine tenths of their three-word runs."""
    return near_duplicate_groups(spark.read.parquet(table_path(folder, "documents")), ngram=3, similarity=90)
