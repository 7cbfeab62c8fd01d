"""Append-only streams: a row-wise transform written once per input row through a file sink.

The Parquet file sink commits each batch to its own log under the output folder, and
the checkpoint records which source files each batch read, so after a stop the stream
resumes where it was and a replayed batch is never committed twice. Readers of the
output see only committed batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def append_once(rows: DataFrame, location: str, available_now: bool = True,
                processing_time: str | None = None):
    """Start the append stream of ``rows`` into ``location``/output; returns the query."""
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("path", f"{location}/output")
              .option("checkpointLocation", f"{location}/checkpoint"))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def drain_appends(spark: SparkSession, rows: DataFrame, location: str) -> DataFrame:
    """Process everything available now, stop, and return the committed output."""
    append_once(rows, location).awaitTermination()
    return spark.read.schema(rows.schema).parquet(f"{location}/output")
