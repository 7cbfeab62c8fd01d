"""Compare how sources of one language use words: which sources differ most, and by which terms.

Most words are too rare to count. A first pass adds up documents per slot of a table of fixed size, where
words share slots by hash; a word in a slot with too few documents is too rare itself and is left out of
the second pass.

Each task keeps its documents' bytes in one buffer and sorts pointers to the word starts, eight bytes of
the words at a time: only words still equal are compared further. Equal words then lie in runs, whose
lengths and numbers of documents are sent on, so a word costs one row per task and source, however often
it occurs. Sums over tasks give the counts, and all further arithmetic is exact.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightops.llm.texts import BYTE_VALUES, LOWER, Runs, mixed, text_bytes
from flightops.session import table_path

MIN_DOCUMENTS = 30
TOP_TERMS = 50
SHARD_BYTES = 4 << 20
SLOT_BITS, PART_SLOTS = 24, 1 << 16
TERMS_PER_BLOCK = 2000
SCALE, SMOOTHING = 1_000_000_000, 5
# Terms are runs of ASCII letters and of bytes outside ASCII.
IN_TERM = np.array([b >= 0x80 or chr(b).isalpha() for b in range(256)])
COUNT_SCHEMA = "lang string, source string, term string, documents long, count long"
COUNT_ARROW = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("documents", pa.int64()),
                         ("count", pa.int64())])


def term_starts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where terms start and end. A term never reaches over the end of its text."""
    inside = np.append(IN_TERM[data], False)
    edge = np.zeros(len(inside), bool)
    edge[offsets] = True
    before = np.append(False, inside[:-1])
    starts = np.flatnonzero(inside & (~before | edge))
    ends = np.flatnonzero(before & (~inside | edge))
    return starts, ends


def sorted_pointers(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the words by group and bytes, and where in it each run of equal ones starts.

    Equal words keep their order. Bytes behind a word's end count as zero, which no term contains.
    """
    order = np.argsort(group, kind="stable")
    new = np.append(True, group[order][1:] != group[order][:-1])[:len(order)]
    open_places = np.arange(len(order))
    padded = np.append(data, np.zeros(8, np.uint8))
    words = np.lib.stride_tricks.sliding_window_view(padded, 8)
    depth = 0
    while len(open_places):
        own = order[open_places]
        left = np.clip(ends[own] - starts[own] - depth, 0, 8)
        keys = np.ascontiguousarray(words[np.minimum(starts[own] + depth, len(data))]).view(">u8").ravel().astype(np.uint64)
        keys &= ~np.uint64(0) << (np.uint64(8) * (8 - np.maximum(left, 1)).astype(np.uint64))
        keys[left == 0] = 0
        run = np.cumsum(new[open_places])
        place = np.lexsort((keys, run))
        order[open_places] = own[place]
        keys, run, left = keys[place], run[place], left[place]
        new[open_places] |= np.append(True, (keys[1:] != keys[:-1]) | (run[1:] != run[:-1]))
        # Words that fill all eight bytes may go on.
        open_places = open_places[left == 8]
        depth += 8
    return order, np.flatnonzero(new)


class SortedTerms:
    """The terms of some documents: one pointer for each different term of a group, its documents and occurrences."""

    def __init__(self, table: pa.Table, columns: list[str]):
        names: dict[tuple, int] = {}
        group = np.array([names.setdefault(key, len(names)) for key in zip(*[table[c].to_pylist() for c in columns])], np.int64)
        self.names, (data, offsets) = list(names), text_bytes(table["text"])
        self.data = LOWER[data]
        starts, ends = term_starts(self.data, offsets)
        document = np.searchsorted(offsets, starts, side="right") - 1
        order, first = sorted_pointers(self.data, starts, ends, group[document])
        documents = document[order]
        new_document = np.append(True, documents[1:] != documents[:-1])[:len(order)]
        new_document[first] = True
        self.counts = np.diff(np.append(first, len(order)))
        self.documents = np.add.reduceat(new_document, first, dtype=np.int64) if len(first) else self.counts
        lead = order[first]
        self.starts, self.ends, self.group = starts[lead], ends[lead], group[document[lead]]

    def slots(self) -> np.ndarray:
        """Each term's slot by its language (the group's first name) and bytes."""
        langs = np.array([zlib.crc32(name[0].encode()) for name in self.names], np.uint64)
        hashes = Runs(BYTE_VALUES[self.data]).between(self.starts, self.ends)
        return (mixed(hashes ^ langs[self.group]) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)

    def keep(self, chosen: np.ndarray) -> None:
        for name in ("counts", "documents", "starts", "ends", "group"):
            setattr(self, name, getattr(self, name)[chosen])

    def texts(self) -> pa.Array:
        sizes = self.ends - self.starts
        ends = np.append(0, np.cumsum(sizes))
        places = np.repeat(self.starts - ends[:-1], sizes) + np.arange(ends[-1])
        return pa.Array.from_buffers(pa.string(), len(sizes), [None, pa.array(ends, pa.int32()).buffers()[1],
                                                               pa.py_buffer(self.data[places])])


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The batches' documents in tables of bounded text size (or one document)."""
    for batch in batches:
        sizes = np.cumsum(np.asarray(pa.compute.binary_length(batch.column("text"))), dtype=np.int64)
        cuts = np.searchsorted(sizes, np.arange(SHARD_BYTES, sizes[-1] if len(sizes) else 0, SHARD_BYTES), side="right")
        for start, end in zip([0, *cuts], [*cuts, len(batch)]):
            if start < end:
                yield pa.Table.from_batches([batch.slice(start, end - start)])


def common_slots(docs: DataFrame, min_documents: int) -> np.ndarray:
    """Which slots hold at least ``min_documents``; 2 MB as bits, whatever the input."""
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in slices(batches):
            terms = SortedTerms(table, ["lang"])
            slots = terms.slots()
            order = np.argsort(slots, kind="stable")
            part, low = np.divmod(slots[order], PART_SLOTS)
            edges = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1), len(part)] if len(part) else [0]
            low, documents = low.astype(np.uint16), terms.documents[order].astype(np.uint32)
            yield pa.RecordBatch.from_arrays([
                pa.array(part[edges[:-1]], pa.int32()), pa.array([low[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary()),
                pa.array([documents[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary())], ["part", "slots", "documents"])

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(PART_SLOTS)
        for slots, documents in zip(table["slots"], table["documents"]):
            total += np.bincount(np.frombuffer(slots.as_py(), np.uint16), np.frombuffer(documents.as_py(), np.uint32), PART_SLOTS)
        return pa.table({"part": table["part"][:1], "bits": pa.array([np.packbits(total >= min_documents).tobytes()], pa.binary())})

    found = (docs.mapInArrow(spread, "part int, slots binary, documents binary").groupBy("part")
             .applyInArrow(add, "part int, bits binary").collect())
    common = np.zeros((1 << SLOT_BITS) // PART_SLOTS * (PART_SLOTS // 8), np.uint8).reshape(-1, PART_SLOTS // 8)
    for row in found:
        common[row.part] = np.frombuffer(row.bits, np.uint8)
    return common.ravel()


def term_counts(docs: DataFrame, min_documents: int) -> DataFrame:
    """``documents`` and ``count`` of each term by ``lang`` and ``source``, without some of the terms in too few documents.

    The empty term stands for the pair of language and source itself.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])
    common = common_slots(docs, min_documents)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in slices(batches):
            terms = SortedTerms(table, ["lang", "source"])
            slots = terms.slots()
            terms.keep(common[slots >> 3] >> (7 - (slots & 7)).astype(np.uint8) & 1 == 1)
            owner, none = pa.array(terms.group), np.zeros(len(terms.names), np.int64)
            names = [pa.array([name[i] for name in terms.names], pa.string()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([
                *[pa.concat_arrays([n.take(owner), n]) for n in names],
                pa.concat_arrays([terms.texts(), pa.array([""] * len(none), pa.string())]),
                pa.array(np.append(terms.documents, none)), pa.array(np.append(terms.counts, none))], schema=COUNT_ARROW)

    return (docs.mapInArrow(count, COUNT_SCHEMA).groupBy("lang", "source", "term")
            .agg(F.sum("documents").alias("documents"), F.sum("count").alias("count")))


def share(count: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share of all occurrences, in billionths, at least 1."""
    exact = F.lit(SCALE).cast("decimal(10,0)") * (count + SMOOTHING).cast("decimal(19,0)")
    return F.expr("1") + F.call_function("div", exact, (total + SMOOTHING * terms).cast("decimal(19,0)"))


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """How far sources of a language lie apart, and which terms each one prefers.

    ``docs`` has ``text``, ``lang`` and ``source``, null read as empty; other columns are ignored. A language
    keeps the terms found in at least ``min_documents`` of its documents. Returns ``lang``, ``source``,
    ``part``, ``item``, ``value`` and ``rank`` (from 1, greatest value first, then by item):

    * ``pair``: ``item`` is another source; the sum of the differences between their shares of each kept term.
    * ``term``: ``item`` is a kept term with a greater share here than in the language; the difference. Only ``top``.
    """
    # Written once, as the steps below read it several times.
    counts = term_counts(docs, min_documents).checkpoint()
    kept = (counts.filter("term != ''").groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.sum("count").alias("all"))
            .filter(F.col("documents") >= min_documents).drop("documents"))
    used = counts.join(kept, ["lang", "term"])
    terms = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("all").alias("lang_total"))
    totals = used.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = (counts.filter("term = ''").select("lang", "source").join(totals, ["lang", "source"], "left")
              .join(terms, "lang", "left").na.fill(0))
    rows = used.join(groups, ["lang", "source"]).withColumns({
        "p": share(F.col("count"), F.col("total"), F.col("terms")), "q": share(F.col("all"), F.col("lang_total"), F.col("terms"))})
    own = rows.filter(F.col("p") > F.col("q")).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                                      (F.col("p") - F.col("q")).alias("value"))
    parts = pair_sums(rows, groups).unionByName(own)
    ranks = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = parts.withColumn("rank", F.row_number().over(ranks))
    return ranked.filter((F.col("part") == "pair") | (F.col("rank") <= top))


def pair_sums(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Sum over all kept terms of the difference between two sources' shares, for both orders of each pair.

    Terms are dealt into blocks of bounded size, each summed by itself. A source that lacks a term has the
    smoothed share of none.
    """
    blocks = F.floor(F.col("terms") / TERMS_PER_BLOCK) + 1
    dealt = rows.select("lang", F.pmod(F.xxhash64("term"), blocks).alias("block"), "source", F.xxhash64("term").alias("h"),
                        "term", "p")
    absent = groups.withColumn("p", F.when(F.col("terms") > 0, share(F.lit(0), F.col("total"), F.greatest("terms", F.lit(1))))
                               .otherwise(F.lit(0)))
    # Every block hears of all sources of its language.
    everyone = absent.select("lang", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("block"), "source",
                             F.lit(None).cast("string").alias("term"), "p")

    def add(table: pa.Table) -> pa.Table:
        lang, block = table["lang"][0], table["block"][0]
        term = table["term"].combine_chunks()
        none = np.asarray(term.is_null())
        values = table["p"].to_numpy()
        names, place = np.unique(np.array(table["source"].to_pylist(), object), return_inverse=True)
        codes = np.asarray(term.dictionary_encode().indices.fill_null(-1)) if len(term) else np.array([], np.int64)
        grid = np.zeros((len(names), codes.max(initial=-1) + 1), np.int64)
        grid[place[none]] = values[none][:, None]
        grid[place[~none], codes[~none]] = values[~none]
        found = []
        for i, name in enumerate(names):
            sums = np.abs(grid - grid[i]).sum(axis=1)
            found += [(name, other, int(value)) for j, (other, value) in enumerate(zip(names, sums)) if j != i]
        columns = list(zip(*found)) or [(), (), ()]
        return pa.table({"lang": pa.array([lang.as_py()] * len(found), pa.string()), "source": pa.array(columns[0], pa.string()),
                         "item": pa.array(columns[1], pa.string()), "value": pa.array(columns[2], pa.int64())})

    return (dealt.drop("h").unionByName(everyone).groupBy("lang", "block")
            .applyInArrow(add, "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
            .select("lang", "source", F.lit("pair").alias("part"), "item", "value"))


def document_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Distances between the sources of each language in the corpus, and the terms each source prefers."""
    return source_divergence(spark.read.parquet(table_path(folder, "documents")))
