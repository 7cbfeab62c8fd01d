"""Streaming reads of table folders and where each stream keeps its progress."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from ..session import output_folder, table_path


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` of ``folder`` as a file stream; new files landing there become new batches.

    The schema is taken once from the files already present. The path is given as a
    glob, so a table stored as one file streams as well as a folder of parts does.
    """
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path[:-1] + f"[{path[-1]}]")


def stream_location(spark: SparkSession, job: str, source: str) -> str:
    """Folder holding a stream's checkpoint and output, one per job and source folder.

    Keyed by the source, so the same job over another folder never resumes from, or
    appends to, the progress of a different input.
    """
    digest = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:16]
    return output_folder(spark, "streams", job, digest)
