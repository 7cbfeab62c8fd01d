"""Session helpers: building a session and locating the shared work folder."""

from __future__ import annotations

import hashlib
import os
import tempfile
import time
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Checkpoint files go once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "flightops", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the jobs assume (UTC clock, AQE on)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    When a local session names none (a laptop or a test), a fresh folder is made and
    registered as the checkpoint folder, so later checkpoints land there too. On a cluster
    the setting is required: executors cannot reach a folder of the driver's machine.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="flightops-")
        spark.conf.set("spark.checkpoint.dir", folder)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def output_folder(spark: SparkSession, *parts: str) -> str:
    """Where a job writes its result files.

    ``spark.flightops.output.dir`` wins when set; otherwise results go under the shared
    folder, so every executor can reach them.
    """
    root = spark.conf.get("spark.flightops.output.dir", None) or (shared_folder(spark) + "/flightops-output")
    return "/".join([root.rstrip("/"), *parts])


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh result folder for one call of a job: ``<output>/<name>/<time>-<random>``.

    A job that writes its result and returns it read back must not overwrite the files
    an earlier call's result still reads, so every call gets its own folder.
    """
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return output_folder(spark, name, f"{stamp}-{uuid.uuid4().hex[:8]}")


def result_folder(spark: SparkSession, name: str, tables: str) -> str:
    """The one place of a job's result for the table folder ``tables``; a rerun replaces what is there."""
    return output_folder(spark, name, hashlib.sha1(tables.rstrip("/").encode()).hexdigest()[:16])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists; storage errors are raised, not taken for an absent path."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


def default_partitions(spark: SparkSession) -> int:
    """Shuffle width used when an operator must choose one itself."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in a table folder (``<folder>/<name>.parquet``)."""
    return os.path.join(folder, f"{name}.parquet")
