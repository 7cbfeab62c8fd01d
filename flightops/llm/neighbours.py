"""Approximate nearest neighbours by cosine: a hierarchical small-world graph per shard of the vectors.

A shard's graph is a few flat arrays: on each level, every vector's neighbours by number. Fewer vectors
reach each higher level. A search starts on the sparse top level and walks down, keeping the best
vectors found. Each query visits every shard, and the shards' results are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightops.session import shared_folder, table_path

SHARD_VECTORS = 8192
QUERY_BLOCK = 512
DEGREE = 16
CANDIDATES = 48
BEAM = 96
EXPANDED = 4
AT_ONCE = 1024


def nearest_in(vectors: np.ndarray, count: int) -> np.ndarray:
    """Numbers of each vector's ``count`` most similar others, nearest first."""
    found = np.empty((len(vectors), count), np.int32)
    for low in range(0, len(vectors), AT_ONCE):
        near = vectors[low:low + AT_ONCE] @ vectors.T
        near[np.arange(len(near)), np.arange(low, low + len(near))] = -np.inf
        best = np.argpartition(-near, count - 1, axis=1)[:, :count]
        order = np.argsort(-np.take_along_axis(near, best, axis=1), axis=1, kind="stable")
        found[low:low + AT_ONCE] = np.take_along_axis(best, order, axis=1)
    return found


def level_links(vectors: np.ndarray) -> np.ndarray:
    """Neighbour numbers of one level, -1 where there are fewer: diverse near ones, and those that chose the vector."""
    n = len(vectors)
    links = np.full((n, 2 * DEGREE), -1, np.int32)
    if n < 2:
        return links
    near = nearest_in(vectors, min(CANDIDATES, n - 1))
    used = np.zeros(n, np.int64)
    for low in range(0, n, AT_ONCE):
        own = near[low:low + AT_ONCE]
        among = np.einsum("qid,qjd->qij", vectors[own], vectors[own])
        to_node = np.einsum("qid,qd->qi", vectors[own], vectors[low:low + AT_ONCE])
        kept = np.zeros(own.shape, bool)
        for i in range(own.shape[1]):
            # A candidate nearer to a kept neighbour than to the vector is reached through that neighbour.
            closer = (kept & (among[:, i] > to_node[:, i, None])).any(axis=1)
            kept[:, i] = ~closer & (kept.sum(axis=1) < DEGREE)
        row, column = np.nonzero(kept)
        place = np.cumsum(kept, axis=1)[row, column] - 1
        links[low + row, place] = own[row, column]
        used[low:low + AT_ONCE] = kept.sum(axis=1)
    source, place = np.nonzero(links >= 0)
    target = links[source, place]
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    slot = used[target] + np.arange(len(target)) - np.searchsorted(target, target)
    fits = slot < links.shape[1]
    links[target[fits], slot[fits]] = source[fits]
    return links


def build_graph(vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """From the top: each level's vectors by number, ascending, and their links as places in the level."""
    height = np.floor(-np.log(np.random.default_rng(3).random(len(vectors))) / np.log(DEGREE)).astype(int)
    levels = [np.flatnonzero(height >= level) for level in range(height.max(initial=0) + 1)]
    return [(own.astype(np.int32), level_links(vectors[own])) for own in levels[::-1]]


def search_graph(vectors: np.ndarray, graph: list[tuple[np.ndarray, np.ndarray]], queries: np.ndarray, count: int) -> np.ndarray:
    """Numbers of about the ``count`` most similar vectors to each query, nearest first, -1 where there are fewer."""
    rows = np.arange(len(queries))[:, None]
    best = np.full((len(queries), BEAM), -1, np.int64)
    top = graph[0][0]
    best[:, 0] = top[np.argmax(queries @ vectors[top].T, axis=1)]
    for own, links in graph:
        places = np.where(best >= 0, np.searchsorted(own, np.maximum(best, 0)), -1)
        level = vectors[own]
        near = np.where(places >= 0, np.einsum("qbd,qd->qb", level[places], queries), -np.inf)
        seen = np.zeros((len(queries), len(own) + 1), bool)
        seen[rows, places] = True
        seen[:, -1] = True
        open_ = places >= 0
        while open_.any():
            pick = np.argsort(np.where(open_, -near, np.inf), axis=1, kind="stable")[:, :EXPANDED]
            chosen = np.where(np.take_along_axis(open_, pick, axis=1), np.take_along_axis(places, pick, axis=1), -1)
            open_[rows, pick] = False
            new = np.where(chosen[:, :, None] >= 0, links[chosen], -1).reshape(len(queries), -1)
            new = np.sort(new, axis=1)
            new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
            new[seen[rows, new]] = -1
            seen[rows, new] = True
            found = np.where(new >= 0, np.einsum("qbd,qd->qb", level[new], queries), -np.inf)
            places, near = np.concatenate([places, new], axis=1), np.concatenate([near, found], axis=1)
            open_ = np.concatenate([open_, new >= 0], axis=1)
            order = np.argsort(-near, axis=1, kind="stable")[:, :BEAM]
            places, near, open_ = (np.take_along_axis(x, order, axis=1) for x in (places, near, open_))
        best = np.where(places >= 0, own[places], -1)
    return best[:, :count]


def unit(vectors: np.ndarray) -> np.ndarray:
    wide = vectors.astype(np.float64)
    wide /= np.abs(wide).max(axis=1, keepdims=True)
    return (wide / np.sqrt((wide * wide).sum(axis=1, keepdims=True))).astype(np.float32)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, count: int) -> DataFrame:
    """The ``count`` nearest ``vectors`` found for each of the ``queries``, both with ``vec_id`` and ``embedding``.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the exact cosine in double precision; ties go to the
    smaller ``vec_id``. A query doesn't find its own id. Vectors that are null or zero or hold null or
    non-finite components take no part, and only vectors of equal length are compared. Equal vectors enter
    the graph once, with the smallest ids, which are all that can be among the nearest.
    """
    shared_folder(vectors.sparkSession)

    def usable(table: DataFrame) -> DataFrame:
        finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
        return (table.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
                .select("vec_id", F.col("embedding").cast("array<float>").alias("embedding"), F.size("embedding").alias("dim")).distinct())

    same = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = (usable(vectors).withColumn("n", F.row_number().over(same)).where(F.col("n") <= count + 1)
                .groupBy("dim", "embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")).checkpoint())
    asked = usable(queries).checkpoint()
    shards = distinct.count() // SHARD_VECTORS + 1
    blocks = asked.count() // QUERY_BLOCK + 1

    def build(table: pa.Table) -> pa.Table:
        dim = table["dim"][0].as_py()
        own = table["embedding"].combine_chunks().flatten().to_numpy().reshape(-1, dim)
        graph = build_graph(unit(own))
        return pa.table({"dim": pa.array([dim], pa.int32()), "shard": table["shard"][:1], "vectors": pa.array([own.tobytes()], pa.binary()),
                         "ids": pa.array([table["ids"].to_pylist()], pa.list_(pa.list_(pa.int64()))),
                         "levels": pa.array([[a.tobytes() for a, _ in graph]], pa.list_(pa.binary())),
                         "links": pa.array([[b.tobytes() for _, b in graph]], pa.list_(pa.binary()))})

    def search(table: pa.Table) -> pa.Table:
        row = table.to_pylist()[0]
        own = np.frombuffer(row["vectors"], np.float32).reshape(-1, row["dim"])
        graph = [(np.frombuffer(a, np.int32), np.frombuffer(b, np.int32).reshape(-1, 2 * DEGREE)) for a, b in zip(row["levels"], row["links"])]
        asked = np.array([q["embedding"] for q in row["queries"]], np.float32)
        found = search_graph(unit(own), graph, unit(asked), count + 1)
        wide, result = own.astype(np.float64), []
        for query, near, vector in zip(row["queries"], found, asked.astype(np.float64)):
            near = near[near >= 0]
            scores = (wide[near] * vector).sum(axis=1) / np.sqrt((wide[near] ** 2).sum(axis=1) * (vector ** 2).sum())
            pairs = [(-s, i) for s, n in zip(scores.tolist(), near) for i in row["ids"][n] if i != query["vec_id"]]
            result += [(query["vec_id"], i, -s) for s, i in sorted(pairs)[:count]]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*result) if result else [[]] * 3, (pa.int64(), pa.int64(), pa.float64()))],
                        names=["query_id", "vec_id", "score"])

    graphs = distinct.withColumn("shard", F.pmod(F.xxhash64("embedding"), F.lit(shards)).cast("int")).groupBy("dim", "shard").applyInArrow(
        build, "dim int, shard int, vectors binary, ids array<array<long>>, levels array<binary>, links array<binary>")
    packs = (asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).groupBy("dim", "block")
             .agg(F.collect_list(F.struct("vec_id", "embedding")).alias("queries"))
             .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1).cast("int")))))
    # Every shard gets all queries, far more than Spark expects when it decides to broadcast them; so both sides are shuffled.
    found = (graphs.join(packs.hint("shuffle_merge"), ["dim", "shard"]).groupBy("dim", "shard", "block").applyInArrow(search, "query_id long, vec_id long, score double")
             .groupBy("query_id", "vec_id").agg(F.max("score").alias("score")))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors to every fiftieth one."""
    vectors = spark.read.parquet(table_path(folder, "embeddings")).select("vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), 5)
