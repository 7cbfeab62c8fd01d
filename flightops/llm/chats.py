"""Turn logged chat turns into training texts, keeping only conversations that no longer one contains.

A chat service often logs the same conversation again after every turn. Each log is then a prefix of
the next. Rolling hashes over the turns find these snapshots: a conversation whose whole hash equals
the hash of some longer one's beginning is dropped by an anti-join, before any text is put together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightops.session import table_path

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def turn_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """One row per turn: ``conv_id``, its ``position`` from 1, two hashes of all turns up to it, and whether it is the last.

    Only hashes are moved, not texts. A turn that was logged twice counts once.
    """
    hashed = (turns.where(F.col("conv_id").isNotNull())
              .select("conv_id", "turn", turn_hash(1).alias("h1"), turn_hash(2).alias("h2")).distinct())
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "h1", "h2")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (hashed.withColumn("position", F.row_number().over(order))
            .withColumn("last", F.lead("h1").over(order).isNull())
            .select("conv_id", "position", "last",
                    F.bit_xor(F.xxhash64("position", "h1")).over(so_far).alias("p1"),
                    F.bit_xor(F.xxhash64("position", "h2")).over(so_far).alias("p2")))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` of the conversations that are no prefix of another; of equal ones the smallest id stays."""
    prefixes = turn_prefixes(turns)
    key = ["position", "p1", "p2"]
    whole = prefixes.where("last").groupBy(key).agg(F.min("conv_id").alias("conv_id"))
    begun = prefixes.where(~F.col("last")).select(key).distinct()
    return whole.join(begun, key, "left_anti").select("conv_id")


def render_chats(turns: DataFrame, start: str = TURN_START, end: str = TURN_END) -> DataFrame:
    """One training text per maximal conversation: ``conv_id``, ``n_turns``, ``text``.

    A turn is written as ``start``, its role, a line break, its text and ``end``. Marks that occur inside
    a turn are broken by a space, so they can't be taken for real ones. A missing role reads ``user``, a
    missing text is empty, turns without a number come last, rows without a conversation id are left out.
    """
    def plain(text: Column) -> Column:
        for mark in (start, end):
            text = F.replace(text, F.lit(mark), F.lit(f"{mark[0]} {mark[1:]}"))
        return text

    line = F.concat(F.lit(start), plain(F.coalesce("role", F.lit("user"))), F.lit("\n"),
                    plain(F.coalesce("text", F.lit(""))), F.lit(end), F.lit("\n"))
    entry = F.struct(F.col("turn").isNull().alias("unnumbered"), "turn", turn_hash(1).alias("h1"), turn_hash(2).alias("h2"),
                     line.alias("line"))
    return (turns.join(maximal_conversations(turns), "conv_id", "left_semi")
            .groupBy("conv_id").agg(F.sort_array(F.collect_set(entry)).alias("turns"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.concat_ws("", "turns.line").alias("text")))


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The chat log as training texts, without snapshots of conversations that went on."""
    return render_chats(spark.read.parquet(table_path(folder, "conversations")))
