"""Streams equal their batch jobs whatever the file order, batch size and restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from flightops.plans import flights, reports, streams, uploads
from flightops.sources.ontime import latest_deliveries
from flightops.sources.tables import read_table
from flightops.streaming import upserts


def same_rows(a, b):
    a = a.select(*b.columns)
    assert a.count() == b.count()
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def split_table(spark, src_folder, name, dst_folder, parts, order):
    """Write table ``name`` as ``parts`` files, rows dealt out in ``order``; returns the file paths."""
    df = read_table(spark, src_folder, name)
    staged = os.path.join(dst_folder, "staged", name)
    df.repartitionByRange(parts, order).write.mode("overwrite").parquet(staged)
    return sorted(os.path.join(staged, f) for f in os.listdir(staged) if f.endswith(".parquet"))


def land(files, folder, name):
    """Move staged files into the streamed table folder (a rename, as a writer would publish them)."""
    target = os.path.join(folder, f"{name}.parquet")
    os.makedirs(target, exist_ok=True)
    for f in files:
        os.rename(f, os.path.join(target, os.path.basename(f)))


@pytest.fixture()
def stream_dirs(tmp_path):
    src = tmp_path / "tables"
    src.mkdir()
    return str(src), str(tmp_path / "stream")


def test_upserts_survive_restart_and_reordering(spark, odd_folder, stream_dirs):
    src, loc = stream_dirs
    # Newest deliveries first, so corrections arrive before what they correct.
    files = split_table(spark, odd_folder, "flight_legs", src, 6, F.col("LOADED_AT").desc())
    land(files[:3], src, "flight_legs")
    first = streams.stream_ontime_upserts(spark, src, max_files_per_trigger=1, location=loc, compact_every=2)
    assert first.count() > 0
    land(files[3:], src, "flight_legs")
    after = streams.stream_ontime_upserts(spark, src, max_files_per_trigger=2, location=loc, compact_every=3)
    expected = flights.ingest_ontime_records(spark, odd_folder).select(*streams.UPSERT_COLUMNS)
    same_rows(after, expected)


def test_replayed_batch_changes_nothing(spark, odd_folder, tmp_path):
    raw = read_table(spark, odd_folder, "flight_legs")
    root = str(tmp_path / "table")
    halves = raw.randomSplit([0.5, 0.5], seed=7)
    upserts.merge_batch(halves[0], root, 0, compact_every=2)
    upserts.merge_batch(halves[1], root, 1, compact_every=2)
    upserts.merge_batch(halves[1], root, 1, compact_every=2)  # replay of the last batch
    upserts.merge_batch(halves[0], root, 2, compact_every=2)  # an old batch delivered again
    stored = upserts.current_table(spark, root, upserts.stored_schema_of(raw))
    assert stored.groupBy("record_id").count().filter("count > 1").isEmpty()
    expected = flights.ingest_ontime_records(spark, odd_folder)
    same_rows(upserts.accepted_flights(stored), expected)


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_deliveries_are_shuffled_and_sorted_once(spark, small_folder, tmp_path):
    raw = read_table(spark, small_folder, "flight_legs")
    plan = plan_of(latest_deliveries(raw))
    assert plan.count("Exchange") == 1 and plan.count("Sort [") == 1
    root = str(tmp_path / "table")
    upserts.merge_batch(raw, root, 0)
    assert "Exchange" not in plan_of(upserts.current_table(spark, root, upserts.stored_schema_of(raw)))
    upserts.merge_batch(raw, root, 1)
    few = upserts.current_table(spark, root, upserts.stored_schema_of(raw), ["record_id", "dest"])
    assert few.columns == ["record_id", "dest"] and "tail_number" not in plan_of(few)


def test_small_batch_writes_only_its_rows(spark, small_folder, tmp_path):
    raw = read_table(spark, small_folder, "flight_legs")
    root = str(tmp_path / "table")
    upserts.merge_batch(raw, root, 0)
    upserts.merge_batch(raw.limit(5), root, 1)
    assert spark.read.parquet(f"{root}/deltas/batch=1").count() <= 5
    assert upserts.current_table(spark, root, upserts.stored_schema_of(raw)).count() == \
        raw.select("RECORD_ID").distinct().count()


def test_rejected_newer_delivery_withdraws_record(spark, small_folder, tmp_path):
    raw = read_table(spark, small_folder, "flight_legs")
    one = raw.filter(F.col("FL_DATE").isNull() & F.col("YEAR").isNotNull()).orderBy("RECORD_ID").limit(1)
    root = str(tmp_path / "table")
    upserts.merge_batch(one, root, 0)
    schema = upserts.stored_schema_of(raw)
    assert upserts.accepted_flights(upserts.current_table(spark, root, schema)).count() == 1
    # Made-up correction: same record, later delivery, a date that contradicts its parts.
    bad = one.withColumn("LOADED_AT", F.col("LOADED_AT") + F.expr("INTERVAL 1 DAY")).withColumn(
        "FL_DATE", F.lit("1999-01-01"))
    upserts.merge_batch(bad, root, 1)
    stored = upserts.current_table(spark, root, schema)
    assert upserts.accepted_flights(stored).isEmpty()
    assert upserts.quarantined(stored).count() == 1


def test_labels_once_per_row_across_restart(spark, odd_folder, stream_dirs):
    src, loc = stream_dirs
    files = split_table(spark, odd_folder, "cause_predictions", src, 4, F.col("ROW_ID").desc())
    land(files[:2], src, "cause_predictions")
    streams.stream_cause_risk_labels(spark, src, max_files_per_trigger=1, location=loc)
    land(files[2:], src, "cause_predictions")
    out = streams.stream_cause_risk_labels(spark, src, max_files_per_trigger=1, location=loc)
    same_rows(out, reports.cause_risk_labels(spark, odd_folder))


def test_cards_once_per_line_across_restart(spark, odd_folder, stream_dirs):
    src, loc = stream_dirs
    files = split_table(spark, odd_folder, "upload_rows", src, 3, F.col("UPLOAD_ID"))
    land(files[:1], src, "upload_rows")
    streams.stream_dashboard_cards(spark, src, location=loc)
    land(files[1:], src, "upload_rows")
    out = streams.stream_dashboard_cards(spark, src, max_files_per_trigger=1, location=loc)
    same_rows(out, uploads.dashboard_flight_cards(spark, odd_folder).select(*streams.CARD_COLUMNS))


def test_upload_summary_exact_across_restart(spark, odd_folder, stream_dirs):
    src, loc = stream_dirs
    # Lines of one upload spread over several files, so its sets must merge across batches.
    files = split_table(spark, odd_folder, "upload_rows", src, 5, F.col("LINE_ID"))
    land(files[:2], src, "upload_rows")
    streams.stream_upload_summary(spark, src, max_files_per_trigger=1, location=loc)
    land(files[2:], src, "upload_rows")
    out = streams.stream_upload_summary(spark, src, max_files_per_trigger=1, location=loc)
    same_rows(out, uploads.dashboard_upload_summary(spark, odd_folder))
