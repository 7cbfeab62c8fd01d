"""Worked examples on small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest

from flightops.functions.bands import cause_band
from flightops.functions.text import trim_cell
from flightops.operators import dashboard, operations, series
from flightops.plans import flights as flight_jobs
from flightops.sources.history import MissingColumnsError
from flightops.sources.sinks import read_csv, write_csv


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_cause_bands_at_their_edges(spark):
    df = spark.createDataFrame([(14.99,), (15.0,), (60.0,), (60.01,), (-60.01,), (float("nan"),), (None,)], "x double")
    assert [r[0] for r in df.select(cause_band("x")).collect()] == ["LOW", "MEDIUM", "MEDIUM", "HIGH", "HIGH", None, None]


def test_cells_are_trimmed_at_their_ends_only(spark):
    # Made-up cells; the last ends in a line separator, which is not stripped, so neither is the space before it.
    cells = {" \t a b\r\n": "a b", "\r\n": "", "": "", None: None, "a \u2028": "a \u2028"}
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    assert {r[0]: r[1] for r in df.select("c", trim_cell("c")).collect()} == cells


def test_workload_hours_and_blocks(spark):
    day = dt.date(2025, 1, 5)
    df = spark.createDataFrame([("A1", day, "9:05", 5.0, True), (" A1", day, "923", 1.0, None), ("B2", day, "5", 0.0, False),
                                ("B2", day, "24:00", None, False)],
                               "flight_id string, date_of_flight date, scheduled_arrival string, predicted_delay double, risk boolean")
    out = operations.operations_workload(df).select("hour", "block", "rows", "flights")
    assert rows(out) == sorted([(9, "delayed", 2, 1), (9, "risk", 1, 1), (0, "on_time", 1, 1), (None, "on_time", 1, 1)], key=str)
    with pytest.raises(MissingColumnsError, match="predicted_delay"):
        operations.operations_workload(df.drop("predicted_delay"))


def test_first_flight_of_a_route_keeps_its_missing_aircraft(spark):
    df = spark.createDataFrame([(3, "u", "N3", "A", "B"), (1, "u", "", "A", "B"), (2, "u", "N2", "a", "B"), (4, "u", "N4", "", "B")],
                               "LINE_ID long, UPLOAD_ID string, TAIL_NUMBER string, ORIGIN string, DEST string")
    out = dashboard.first_flight_per_route(df)
    assert rows(out) == [("u", "A", "B", "A → B", 1, None), ("u", "a", "B", "a → B", 2, "N2")]


def test_rolling_mean_is_the_same_over_several_blocks(spark):
    df = spark.createDataFrame([(i, "AA", "X-Y", dt.date(2025, 1, 1), float(i)) for i in range(1, 101)],
                               "row_id long, airline string, route string, fl_date date, y double")
    placed = series.with_positions(df)
    whole = series.window_features(placed)
    assert whole.filter("row_id = 8").first().rolling_mean_7 == 4.0
    assert rows(series.window_features(placed, block_rows=31)) == rows(whole)


def test_csv_keeps_text_exactly(spark, scratch):
    df = spark.createDataFrame([(" N1 ",), ("",), (None,), ('a,"b"\nc',)], "t string")
    write_csv(df, f"{scratch}/t")
    assert rows(read_csv(spark, f"{scratch}/t", df.schema)) == rows(df)


def test_only_needed_columns_are_read(spark, small_folder):
    plan = flight_jobs.first_flight_per_tail(spark, small_folder)._jdf.queryExecution().executedPlan().toString()
    assert "TAIL_NUM" in plan and "WEATHER_DELAY" not in plan and "TAXI_OUT" not in plan
