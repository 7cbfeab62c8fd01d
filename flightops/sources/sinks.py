"""Result files: CSV with header, JSON lines, partitioned Parquet, each rerun-safe."""

from __future__ import annotations

from pyspark.sql import DataFrame


# Spaces stay, and null and empty text stay apart.
EXACT_TEXT = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
              "nullValue": "\\N", "escape": '"'}


def write_csv(df: DataFrame, path: str) -> str:
    """CSV with a header, replacing whatever the path held."""
    df.write.mode("overwrite").options(**EXACT_TEXT).csv(path)
    return path


def read_csv(spark, path: str, schema) -> DataFrame:
    """Read back a result CSV with the schema it was written with."""
    return spark.read.options(**EXACT_TEXT, multiLine=True).schema(schema).csv(path)


def write_json_lines(df: DataFrame, path: str) -> str:
    """One JSON object per row, replacing the path."""
    df.write.mode("overwrite").json(path)
    return path


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Parquet, optionally partitioned, replacing whatever the path held."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path
