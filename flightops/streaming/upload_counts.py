"""Running per-upload flight, carrier and destination counts over a stream of upload lines.

Distinct counts are not incremental, so the state holds one small row per upload and
value seen, with how many lines have it, and no row grows with an upload. The summary
counts those rows. Partial aggregation runs before the shuffle, so an upload holding
most lines still sends few records per task. Every batch rewrites the complete, small
result table, which makes a replayed batch harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.uploads import as_text_table, resolve_aliases

LINE, CARRIER, DESTINATION = "line", "carrier", "destination"


def running_counts(lines: DataFrame) -> DataFrame:
    """Streaming aggregate: lines per upload_id, kind and value; the kind ``line`` has no value."""
    r = resolve_aliases(as_text_table(lines))
    seen = [F.struct(F.lit(kind).alias("kind"), value.alias("value")) for kind, value in (
        (LINE, F.lit(None).cast("string")), (CARRIER, F.col("carrier")), (DESTINATION, F.col("destination")))]
    return (r.select(F.col("UPLOAD_ID").alias("upload_id"), F.inline(F.array(*seen)))
            .filter((F.col("kind") == LINE) | F.col("value").isNotNull())
            .groupBy("upload_id", "kind", "value").agg(F.count("*").alias("lines")))


def summary_of(counts: DataFrame) -> DataFrame:
    return counts.groupBy("upload_id").agg(
        F.sum(F.when(F.col("kind") == LINE, F.col("lines"))).alias("flights"),
        F.count_if(F.col("kind") == CARRIER).alias("carriers"),
        F.count_if(F.col("kind") == DESTINATION).alias("destinations"))


def start_counts(lines: DataFrame, location: str, available_now: bool = True):
    """Start the running-count stream; the current summary is kept at ``location``/summary."""
    target = f"{location}/summary"

    def publish(batch: DataFrame, _batch_id: int) -> None:
        summary_of(batch).write.mode("overwrite").parquet(target)

    writer = (running_counts(lines).writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", f"{location}/checkpoint"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def drain_counts(spark: SparkSession, lines: DataFrame, location: str) -> DataFrame:
    """Process all available lines, stop, and return the current summary."""
    start_counts(lines, location).awaitTermination()
    return spark.read.parquet(f"{location}/summary")
