"""Reading the Parquet tables of a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import table_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of ``folder`` (a file or a folder of Parquet parts)."""
    return spark.read.parquet(table_path(folder, name))


def with_file_order(df: DataFrame, name: str = "file_order") -> DataFrame:
    """Adds a sortable struct giving each Parquet row its place in file order.

    Rows carry no position of their own; ``(file path, row index)`` orders them as
    stored, which is what "first row in the file" means for a table of several files.
    """
    return df.withColumn(name, F.struct(F.col("_metadata.file_path").alias("file"),
                                        F.col("_metadata.row_index").alias("row")))
