"""Jobs over cause predictions, risk labels and operations predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import operations, predictions
from ..session import result_folder, shared_folder
from ..sources.sinks import read_csv, write_csv, write_json_lines
from ..sources.tables import read_table


def cause_risk_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Totals and LOW/MEDIUM/HIGH grades of every cause prediction, written as CSV and read back."""
    labels = predictions.cause_risk_labels(read_table(spark, folder, "cause_predictions"))
    path = write_csv(labels, result_folder(spark, "cause_risk_labels", folder))
    return read_csv(spark, path, labels.schema)


def join_risks(spark: SparkSession, folder: str) -> DataFrame:
    """Every cause prediction with the risk labels of its tail (fan-out kept)."""
    return predictions.join_risks(read_table(spark, folder, "cause_predictions"),
                                  read_table(spark, folder, "cause_risks"))


def flight_report(spark: SparkSession, folder: str) -> DataFrame:
    """One nested report per aircraft, exported as JSON lines.

    A rerun replaces the export; reports returned earlier stay readable.
    """
    shared_folder(spark)
    report = predictions.flight_report(read_table(spark, folder, "cause_predictions"),
                                       read_table(spark, folder, "cause_risks")).checkpoint()
    write_json_lines(report, result_folder(spark, "flight_report", folder))
    return report


def operations_advice(spark: SparkSession, folder: str) -> DataFrame:
    """Advice codes for every predicted flight."""
    return operations.operations_advice(read_table(spark, folder, "ops_predictions"))


def flight_status(spark: SparkSession, folder: str) -> DataFrame:
    """Delayed/Early/On Time and risk status of every predicted flight."""
    return operations.flight_status(read_table(spark, folder, "ops_predictions"))


def allocate_buffers(spark: SparkSession, folder: str) -> DataFrame:
    """Least schedule buffers per flight, written as CSV and read back."""
    buffers = operations.allocate_buffers(read_table(spark, folder, "ops_predictions"))
    path = write_csv(buffers, result_folder(spark, "allocate_buffers", folder))
    return read_csv(spark, path, buffers.schema)


def operations_workload(spark: SparkSession, folder: str) -> DataFrame:
    """How much advice of each kind every arrival hour calls for, to staff the teams."""
    return operations.operations_workload(read_table(spark, folder, "ops_predictions"))
