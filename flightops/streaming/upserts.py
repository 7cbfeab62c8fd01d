"""A flight table kept current from a stream of on-time deliveries, keyed by record id.

Each micro-batch is reduced to its latest delivery per record, typed and classified with
the batch ingest rules, and appended as a delta, so a small batch writes about as many rows
as it holds. A reader takes the latest delivery per record over the last full copy and the
deltas after it:

* every ``COMPACT_EVERY`` batches a full copy is written into one of two slots in turn, so a
  reader never waits for it and at most two copies are kept;
* only committed (``_SUCCESS``) folders count, and a batch replayed after a failure
  overwrites its own delta;
* the delivery with the greatest ``loaded_at`` wins, whatever order or batch it came in;
* the stored row keeps its ``reject_reason``: the flight table shows accepted rows only
  and the quarantine shows the rest, so a later delivery that is rejected also withdraws
  an earlier accepted one, exactly as a batch ingest of all deliveries would.

No watermark is used: a delivery is never too late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import path_exists
from ..sources.ontime import FLIGHT_COLUMNS, classify_records, clean_records, latest_deliveries

STORED_COLUMNS = [*FLIGHT_COLUMNS, "reject_reason"]
# Batches between two full copies; it may change between restarts.
COMPACT_EVERY = 50


def batch_folders(spark: SparkSession, folder: str, name: str) -> dict[int, str]:
    """Paths of the ``<name>=<batch>`` folders in ``folder``, by batch."""
    if not path_exists(spark, folder):
        return {}
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    names = [f.getPath().getName() for f in
             path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)]
    return {int(n.split("=")[1]): f"{folder}/{n}" for n in names if n.startswith(f"{name}=")}


def stored_folders(spark: SparkSession, root: str, before: int | None = None) -> list[str]:
    """The newest full copy and the deltas after it, from batches below ``before`` if given."""
    def older(folders: dict[int, str]) -> dict[int, str]:
        return {b: f for b, f in folders.items() if before is None or b < before}

    copies = {}
    for slot in (0, 1):
        if path_exists(spark, f"{root}/copy-{slot}/_SUCCESS"):
            copies |= older(batch_folders(spark, f"{root}/copy-{slot}", "upto"))
    newest = max(copies, default=-1)
    deltas = {b: f for b, f in older(batch_folders(spark, f"{root}/deltas", "batch")).items()
              if b > newest and path_exists(spark, f"{f}/_SUCCESS")}
    return ([copies[newest]] if copies else []) + [deltas[b] for b in sorted(deltas)]


def current_table(spark: SparkSession, root: str, schema, columns: list[str] = STORED_COLUMNS) -> DataFrame:
    """``columns`` of the stored table: the latest delivery of every record.

    A full copy or a delta holds each record once, so one alone is read as it is.
    """
    folders = stored_folders(spark, root)
    if not folders:
        return spark.createDataFrame([], schema).select(*columns)
    rows = spark.read.schema(schema).parquet(*folders)
    if len(folders) > 1:
        rows = latest_deliveries(rows.select(*{*columns, "record_id", "loaded_at"}), "record_id", "loaded_at")
    return rows.select(*columns)


def merge_batch(deliveries: DataFrame, root: str, batch_id: int, compact_every: int = COMPACT_EVERY) -> None:
    """Append one batch of raw deliveries to the table at ``root`` (idempotent per batch id)."""
    spark = deliveries.sparkSession
    new = clean_records(classify_records(latest_deliveries(deliveries))).select(*STORED_COLUMNS)
    new.write.mode("overwrite").parquet(f"{root}/deltas/batch={batch_id}")
    turn, rest = divmod(batch_id + 1, compact_every)
    if rest == 0:
        # A replayed batch may find its own copy in the slot that it is about to overwrite.
        folders = [*stored_folders(spark, root, before=batch_id), f"{root}/deltas/batch={batch_id}"]
        whole = spark.read.schema(new.schema).parquet(*folders)
        (latest_deliveries(whole, "record_id", "loaded_at").withColumn("upto", F.lit(batch_id))
         .write.mode("overwrite").partitionBy("upto").parquet(f"{root}/copy-{turn % 2}"))


def accepted_flights(stored: DataFrame) -> DataFrame:
    return stored.filter(F.col("reject_reason").isNull()).select(*FLIGHT_COLUMNS)


def quarantined(stored: DataFrame) -> DataFrame:
    return stored.filter(F.col("reject_reason").isNotNull())


def start_upserts(deliveries: DataFrame, location: str, compact_every: int = COMPACT_EVERY,
                  available_now: bool = True):
    """Start merging a delivery stream into ``location``/table; progress in ``location``/checkpoint."""
    root = f"{location}/table"

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch, root, batch_id, compact_every)

    writer = deliveries.writeStream.foreachBatch(merge).option("checkpointLocation", f"{location}/checkpoint")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stored_schema_of(deliveries: DataFrame):
    """Schema of the stored table for a given raw delivery schema."""
    return clean_records(classify_records(deliveries)).select(*STORED_COLUMNS).schema
