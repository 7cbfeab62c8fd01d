"""Remove passages that occur more than once, found by fixed blocks and extended to whole repeats.

Every text is cut into non-overlapping blocks of half a window: the index. Every run of as many words,
at any place, probes it. A repeat of a full window always holds a whole block of either occurrence, so
windows without a hit can't repeat. Around the hits all windows are compared, which extends each hit to
the longest repeat it belongs to.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from flightops.llm.shards import KEYS_SCHEMA, Shards, is_shared, packed_keys
from flightops.llm.texts import Words, covered, text_bytes
from flightops.session import table_path

WINDOW_WORDS = 35
KEPT = [StructField("n_words", LongType()), StructField("n_removed", LongType()), StructField("kept", StringType())]


def kept_words(data: np.ndarray, words: Words, keep: np.ndarray) -> list[bytes]:
    """Each text's kept words joined by one space."""
    starts, ends = words.starts[keep], words.ends[keep]
    before = np.append(0, np.cumsum(keep))[words.first]
    glue = np.ones(len(starts), bool)
    glue[before[:-1][np.diff(before) > 0]] = False
    # A word that follows another has white space before it, which becomes the space between them.
    text = data.copy()
    text[starts[glue] - 1] = 0x20
    chosen = covered(starts - glue, ends, len(data))
    sizes = np.append(0, np.cumsum(ends - starts + glue))[before]
    joined = text[chosen].tobytes()
    return [joined[a:b] for a, b in zip(sizes, sizes[1:])]


def without_repeats(docs: DataFrame, window: int = WINDOW_WORDS, keep_text: bool = False) -> DataFrame:
    """Remove each word that a repeated run of ``window`` words covers, its first occurrence included.

    ``docs`` has ``doc_id`` and ``text``. The result has ``row`` (all columns but the text), ``n_words``, ``n_removed``
    and ``kept``, the other words joined by one space; with ``keep_text`` also ``text`` as it was. Runs are compared as they stand in the input, within and across texts.
    Null and empty texts give no words. Of repeated rows each counts as a document.
    """
    block = (window + 1) // 2
    shards = Shards(docs.select("doc_id", "text", F.struct(*[docs[c] for c in docs.columns if c != "text"]).alias("row")))
    parts = shards.parts

    def blocks(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        words = Words(*text_bytes(table["text"]))
        hashes, whole = words.windows(block)
        place = np.arange(len(hashes)) - np.repeat(words.first[:-1], words.counts)
        return hashes[whole], place[whole] % block == 0

    def extend(table: pa.Table, hits: pa.Table) -> pa.Table:
        words = Words(*text_bytes(table["text"]))
        hashes, whole = words.windows(block)
        hit = np.append(0, np.cumsum(whole & is_shared(hashes, hits, parts)))
        windows, whole = words.windows(window)
        at = np.arange(len(windows))
        near = whole & (hit[np.minimum(at + window - block + 1, len(at))] > hit[:-1])
        return packed_keys(table["shard"][0].as_py() if len(table) else 0, windows[near], parts=parts, exact=True)

    def remove(table: pa.Table, repeats: pa.Table) -> pa.Table:
        data, offsets = text_bytes(table["text"])
        words = Words(data, offsets)
        windows, whole = words.windows(window)
        starts = np.flatnonzero(whole & is_shared(windows, repeats, parts, exact=True))
        keep = ~covered(starts, starts + window, len(windows))
        kept = np.diff(np.append(0, np.cumsum(keep))[words.first])
        result = {"row": table["row"], "n_words": words.counts.astype(np.int64), "n_removed": (words.counts - kept).astype(np.int64),
                  "kept": pa.array(kept_words(data, words, keep), pa.binary()).cast(pa.string())}
        return pa.table(result | ({"text": table["text"]} if keep_text else {}))

    hits = shards.answer(shards.ask(blocks))
    repeats = shards.answer(shards.use(hits, extend, KEYS_SCHEMA), exact=True)
    schema = [StructField("row", shards.docs.schema["row"].dataType), *KEPT, *[StructField("text", StringType())] * keep_text]
    return shards.use(repeats, remove, StructType(schema))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages of 35 or more words that occur elsewhere, and what stays."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    return without_repeats(docs).select("row.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
