"""Mix sources to target weights by entropy balancing, in Spark's own functions.

Among all ways to repeat or thin documents that meet every target, entropy balancing takes the one
closest to the corpus as it is. Its document rates are ``min(cap, exp(sum of multipliers))`` with one
multiplier per constrained value (a source, say). Newton steps on the convex dual find them: each step
is an aggregation over groups of documents with the same constraints. The rates are then rounded to
whole copies, largest documents first, so that what rounding leaves over is made up by small ones.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightops.session import shared_folder, table_path

WORD = r"[^\x20\x09-\x0D]+"
MAX_COPIES = 2
STEPS = 30
FAR = 40.0
TOLERANCE = 1e-7
SALTS = 64


def word_count(text: Column | str) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[int], share: float, cap: float = MAX_COPIES) -> DataFrame:
    """Target size per source: ``source``, ``source_size``, ``target``.

    The sources in order (null last) take the ``weights`` in turn and share ``share`` times the whole size.
    No target exceeds ``cap`` times its source; the excess goes to the others by weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (number % len(weights) + 1).cast("int")))
    weighed = weighed.withColumn("most", F.col("source_size") * F.lit(float(cap)))
    # Sources reach their limit in the order of limit per weight. Before each one, the rest of the whole is
    # shared among those not yet at their limit; the level rises until the first stays below its limit.
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    until = order.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    level = ((F.sum("source_size").over(whole) * share - F.coalesce(F.sum("most").over(until), F.lit(0.0)))
             / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(until), F.lit(0))))
    return (weighed.withColumn("level", level)
            .select("source", "source_size", F.least("most", F.col("weight") * F.max("level").over(whole)).alias("target")))


def balanced_rates(groups: DataFrame, constraints: dict[str, DataFrame], cap: float = MAX_COPIES) -> DataFrame:
    """Add ``rate`` to ``groups`` (constrained columns and ``size``) so that size times rate sums to each target.

    ``constraints`` maps a column to its targets, a DataFrame of that column (no nulls) and ``target``.
    """
    shared_folder(groups.sparkSession)
    rate = F.least(F.lit(float(cap)), F.exp(sum((F.col(f"m_{c}") for c in constraints), F.lit(0.0))))
    multipliers = {c: f"m_{c}" for c in constraints}
    state = groups.select("*", *[F.lit(log(cap) / len(constraints)).alias(m) for m in multipliers.values()], F.lit(0.0).alias("off")).checkpoint()
    targets = {c: t.select(c, "target").checkpoint() for c, t in constraints.items()}
    for _ in range(STEPS):
        furthest = 0.0
        for column, multiplier in multipliers.items():
            # The slope of an exponential rate is the rate. From the cap downwards, Newton steps never overshoot.
            sums = state.groupBy(column).agg(F.sum("size").alias("all"), F.sum(F.col("size") * rate).alias("now"))
            step = sums.join(targets[column], column).where("all > 0").select(
                column, F.when(F.col("target") <= 0, FAR).otherwise(1 - F.col("target") / F.col("now")).alias("step"),
                F.abs((F.col("now") - F.col("target")) / F.col("all")).alias("gap"))
            state = (state.join(step, column, "left").withColumn("off", F.coalesce("gap", F.lit(0.0)))
                     .withColumn(multiplier, F.col(multiplier) - F.coalesce("step", F.lit(0.0))).select(state.columns).checkpoint())
            furthest = max(furthest, state.agg(F.max("off")).first()[0] or 0.0)
        if furthest < TOLERANCE:
            break
    return state.withColumn("rate", rate).drop("off", *multipliers.values())


def whole_copies(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``copies`` to ``docs`` (``doc_id``, ``group``, ``size``) so that each group's words come near its rate.

    ``rates`` has ``group`` and ``rate``. Documents of one group and size are interchangeable: first each size
    gets a number of extra copies, then documents are drawn by hash. Salts keep a common size from meeting
    in one task.
    """
    salted = docs.withColumn("salt", F.pmod(F.xxhash64("doc_id", "size"), F.lit(SALTS)))
    counts = salted.groupBy("group", "size", "salt").agg(F.count("*").alias("n"))
    sizes = (counts.groupBy("group", "size").agg(F.sum("n").alias("n")).groupBy("group")
             .agg(F.sort_array(F.collect_list(F.struct("size", "n")), asc=False).alias("sizes")))
    base = F.floor(F.col("rate") + 1e-6)

    def extra(done: Column, item: Column) -> Column:
        due = done["due"] + F.greatest(F.col("rate") - F.col("base"), F.lit(0.0)) * item["size"] * item["n"]
        more = F.greatest(F.lit(0), F.least(item["n"], F.round(due / F.greatest(item["size"], F.lit(1))).cast("long")))
        return F.struct((due - more * item["size"]).alias("due"), more.alias("more"), item["size"].alias("size"))

    start = F.struct(F.lit(0.0).alias("due"), F.lit(0).cast("long").alias("more"), F.lit(0).cast("long").alias("size"))
    # The fold carries what is still due; its steps are kept by folding into a growing list of results.
    steps = F.aggregate("sizes", F.struct(start.alias("last"), F.array().cast(
        "array<struct<due:double,more:bigint,size:bigint>>").alias("all")),
        lambda s, item: F.transform(F.array(extra(s["last"], item)), lambda e: F.struct(
            e.alias("last"), F.concat(s["all"], F.array(e)).alias("all")))[0], lambda s: s["all"])
    chosen = (sizes.join(rates.select("group", "rate", base.cast("long").alias("base")), "group")
              .select("group", "base", F.explode(steps).alias("e")).select("group", "base", "e.size", "e.more"))
    so_far = Window.partitionBy("group", "size").orderBy("salt").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    upto = F.sum("n").over(so_far)
    drawn = counts.withColumn("upto", upto).join(chosen, ["group", "size"]).select(
        "group", "size", "salt", "base", F.greatest(F.lit(0), F.least("n", F.col("more") - F.col("upto") + F.col("n"))).alias("more"))
    order = Window.partitionBy("group", "size", "salt").orderBy(F.xxhash64("doc_id"), "doc_id")
    return (salted.withColumn("place", F.row_number().over(order)).join(drawn, ["group", "size", "salt"])
            .withColumn("copies", F.col("base") + (F.col("place") <= F.col("more")).cast("long"))
            .drop("salt", "place", "base", "more"))


def mix_sources(docs: DataFrame, weights: list[int], share: float, cap: int = MAX_COPIES) -> DataFrame:
    """How often each document enters the mix: ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies``.

    ``docs`` has ``doc_id``, ``source`` and ``text``. Sizes are words. Each source's words come near its target
    (see :func:`source_targets`); no document is taken more than ``cap`` times. Null sources form one source;
    a null text has size 0; an empty table gives no rows. The same input gives the same mix.
    """
    shared_folder(docs.sparkSession)
    group = F.when(F.col("source").isNull(), "n").otherwise(F.concat(F.lit("s"), "source"))
    sizes = docs.select("doc_id", "source", group.alias("group"), word_count("text").alias("size")).checkpoint()
    targets = source_targets(sizes, weights, share, cap).withColumn("group", group).checkpoint()
    rates = balanced_rates(targets.select("group", F.col("source_size").alias("size")),
                           {"group": targets.select("group", "target")}, cap)
    return (whole_copies(sizes, rates).join(targets.select("group", "source_size", "target"), "group")
            .select("doc_id", "source", "size", "source_size", "target", "copies"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all sources, weighing 3, 1 and 2 in turn, to one and a half times the corpus."""
    mix = mix_sources(spark.read.parquet(table_path(folder, "documents")), [3, 1, 2], 1.5)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
