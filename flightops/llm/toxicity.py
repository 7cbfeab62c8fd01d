"""Tell toxic from ordinary texts by how well each kind's dictionary compresses them.

Two zstandard dictionaries are trained, one on windows of ordinary texts, one on windows of toxic ones. Every
window of a text is compressed with the ordinary one alone and with both; the bytes that the toxic one
saves show toxic wording. A logistic curve, fitted on texts the dictionaries haven't seen, turns the
counts of saved bytes into a score.
"""

from __future__ import annotations

from collections import Counter
from functools import cached_property
from math import log

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightops.llm.texts import portions
from flightops.session import table_path

# Fitting takes this many labelled texts, and from each at most so many evenly spread windows by its label.
SAMPLE_DOCUMENTS = 9000
SAMPLE_WINDOWS = (24, 150)
WINDOW_BYTES, WINDOW_STEP, SAMPLE_STEP = 64, 48, (64, 32)
DICTIONARY_BYTES = (96 << 10, 32 << 10)
MOST_SAVED = 12
FLAGGED = 0.3


def _lower(text: str | None) -> bytes:
    return (text or "").lower().encode()


def sample_windows(text: str | None, toxic: int) -> list[bytes]:
    data, step = _lower(text), SAMPLE_STEP[toxic]
    starts = range(0, max(1, len(data) - WINDOW_BYTES + step), step)
    return [data[i:i + WINDOW_BYTES] for i in starts[::-(-len(starts) // SAMPLE_WINDOWS[toxic])]]


def dictionary(samples: list[bytes], size: int) -> bytes:
    """A trained dictionary; of samples too few to train on, the text itself."""
    text = b"".join(samples)
    if len(samples) < 50 or len(text) < 2 * size:
        return text[-size:]
    return zstandard.train_dictionary(size, samples).as_bytes()


class ToxicityModel:
    """Scores texts; small enough to be sent along with tasks."""

    def __init__(self, ordinary: bytes, toxic: bytes):
        self.ordinary, self.toxic = ordinary, toxic
        self.mean, self.scale, self.weights = np.zeros(1), np.ones(1), np.zeros(1)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "compressors"}

    @cached_property
    def compressors(self) -> list[zstandard.ZstdCompressor]:
        settings = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_LAZY, min_match=4, window_log=17, hash_log=16, chain_log=16, search_log=5,
            target_length=32, write_content_size=False, write_checksum=False, write_dict_id=False)
        found = []
        for text in (self.ordinary, self.toxic + self.ordinary):
            data = zstandard.ZstdCompressionDict(text.rjust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            data.precompute_compress(compression_params=settings)
            found.append(zstandard.ZstdCompressor(dict_data=data, compression_params=settings))
        return found

    def features(self, text: str | None) -> np.ndarray:
        """How many windows save how many bytes, as counts and as shares, and the number of windows."""
        data = _lower(text)
        plain, both = (c.compress for c in self.compressors)
        saved = Counter()
        starts = range(0, max(1, len(data) - WINDOW_BYTES + WINDOW_STEP), WINDOW_STEP)
        for i in starts:
            window = data[i:i + WINDOW_BYTES]
            saved[len(plain(window)) - len(both(window))] += 1
        counts = np.zeros(MOST_SAVED)
        for size, n in saved.items():
            if size > 0:
                counts[min(size, MOST_SAVED) - 1] += n
        return np.concatenate([np.log1p(counts), counts / len(starts), [log(len(starts))]])

    def calibrate(self, features: np.ndarray, labels: np.ndarray) -> None:
        """Fit the logistic curve (with a small ridge penalty) by Newton steps."""
        self.mean, self.scale = features.mean(axis=0), features.std(axis=0) + 1e-9
        rows = np.column_stack([np.ones(len(features)), (features - self.mean) / self.scale])
        self.weights = np.zeros(rows.shape[1])
        for _ in range(15):
            chance = 1 / (1 + np.exp(-rows @ self.weights))
            slope = rows.T @ (chance - labels) + self.weights
            self.weights -= np.linalg.solve((rows * (chance * (1 - chance))[:, None]).T @ rows + np.eye(len(slope)), slope)

    def score(self, texts: list[str | None]) -> np.ndarray:
        if len(self.weights) == 1 or not texts:
            return np.full(len(texts), self.mean[0])
        rows = (np.array([self.features(text) for text in texts]) - self.mean) / self.scale
        return 1 / (1 + np.exp(-(self.weights[0] + rows @ self.weights[1:])))


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> ToxicityModel:
    """Fit on ``docs`` (``doc_id``, ``text``) that ``labels`` (``doc_id``, ``toxic`` 0 or 1) marks.

    At most ``sample`` different texts are taken, by hash, so copies can't crowd out others. Only ids and hashes
    move to choose them. Two thirds give windows to the dictionaries; of the others only features reach the
    driver, to calibrate the score. If only one label occurs, every text scores its share.
    """
    hashed = docs.select("doc_id", F.xxhash64("text").alias("hash"))
    known = hashed.join(labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic")), "doc_id")
    chosen = known.groupBy("hash", "toxic").agg(F.min("doc_id").alias("doc_id")).orderBy("hash", "toxic").limit(sample).collect()
    rows = docs.sparkSession.createDataFrame(chosen, known.select("hash", "toxic", "doc_id").schema)
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("hash")).join(
        F.broadcast(rows), ["doc_id", "hash"]).dropDuplicates(["hash", "toxic"])
    # By hash, so a text with both labels is on one side only.
    spared = F.pmod("hash", F.lit(3)) == 0

    @F.arrow_udf("array<binary>")
    def windows(text: pa.Array, toxic: pa.Array) -> pa.Array:
        return pa.array(map(sample_windows, text.to_pylist(), toxic.to_pylist()), pa.list_(pa.binary()))

    samples: list[list[bytes]] = [[], []]
    for row in texts.where(~spared).select("hash", "toxic", windows("text", "toxic").alias("windows")).orderBy("hash").collect():
        samples[row.toxic] += map(bytes, row.windows)
    labelled = [row.toxic for row in chosen]
    model = ToxicityModel(b"", b"")
    model.mean = np.array([np.mean(labelled) if labelled else 0.0])
    if not all(samples) or len({row.toxic for row in chosen if row.hash % 3 == 0}) < 2:
        return model
    ordinary = samples[0][::len(samples[0]) // 45_000 + 1]
    fitted = ToxicityModel(dictionary(ordinary, DICTIONARY_BYTES[0]), dictionary(samples[1], DICTIONARY_BYTES[1]))

    @F.arrow_udf("array<double>")
    def features(text: pa.Array) -> pa.Array:
        return pa.array([fitted.features(t) for t in text.to_pylist()], pa.list_(pa.float64()))

    found = texts.where(spared).select("hash", "toxic", features("text").alias("features")).orderBy("hash", "toxic").collect()
    fitted.calibrate(np.array([row.features for row in found]), np.array([row.toxic for row in found], float))
    return fitted


def toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """Score from 0 to 1 of the whole text, higher if more likely toxic; null counts as empty."""
    @F.arrow_udf("double")
    def scored(batch: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *[model.score(part.to_pylist()) for part in portions([batch])]]), pa.float64())

    return scored(text)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled ones; the others can test it."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = spark.read.parquet(table_path(folder, "labels")).select("doc_id", "toxic")
    model = fit_toxicity(docs.where(~held_out), labels)
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity("text", model).alias("score"))
            .withColumn("predicted", (F.col("score") >= FLAGGED).cast("int")))
