"""Connected components of a table of links, by joins and aggregations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightops.session import shared_folder


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours to the smallest one around: each node's larger neighbours, or its smaller ones and itself."""
    if larger:
        around = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = around.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    if larger:
        return around.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return (around.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionByName(least.select("a", F.col("m").alias("b"))).where("a <> b"))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node of ``links`` (``a``, ``b``).

    Alternates two star operations until nothing changes; the number of rounds grows with the logarithm
    of the component sizes, and no step gathers a component in one task.
    """
    shared_folder(links.sparkSession)
    links, before = links.where("a <> b").distinct().checkpoint(), None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return (links.groupBy("a").agg(F.min("b").alias("component")).withColumnRenamed("a", "node")
                    .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
        before = state
        links = _star(_star(links, larger=True), larger=False).distinct().checkpoint()
