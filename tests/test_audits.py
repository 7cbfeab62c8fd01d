"""Contradictory records and longer turnarounds, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random

from flightops.operators import audits
from flightops.plans import flights as jobs

DAY = dt.date(2025, 3, 9)


def test_each_rule_catches_its_contradiction(spark):
    good = dict(record_id=0, fl_date=DAY, cancelled=0.0, cancellation_code=" ", dep_del15=1.0, dep_delay=20.0, arr_del15=0.0,
                arr_delay=5.0, dep_time=10, crs_dep_time=2350, arr_time=2400, crs_arr_time=2355, actual_elapsed_time=60.0,
                taxi_out=10.0, air_time=45.0, taxi_in=5.0, carrier_delay=5.0, weather_delay=0.0, nas_delay=0.0,
                security_delay=0.0, late_aircraft_delay=0.0)
    changes = [{}, {"dep_del15": 0.0}, {"arr_del15": 1.0}, {"dep_time": 11}, {"arr_time": 1}, {"taxi_in": 6.0},
               {"nas_delay": 1.0}, {"cancellation_code": "B"}, {"cancelled": None, "cancellation_code": None, "dep_delay": None}]
    made = [tuple((good | change | {"record_id": i})[c] for c in audits.AUDIT_COLUMNS) for i, change in enumerate(changes)]
    clocks = {"dep_time", "crs_dep_time", "arr_time", "crs_arr_time"}
    kinds = {"record_id": "long", "fl_date": "date", "cancellation_code": "string"} | dict.fromkeys(clocks, "int")
    checked = audits.checked_records(spark.createDataFrame(made, ", ".join(f"{c} {kinds.get(c, 'double')}" for c in audits.AUDIT_COLUMNS)))
    rules = list(audits.record_rules())
    assert [r.broken for r in checked.orderBy("record_id").collect()] == [[], *[[rule] for rule in rules], []]
    counts = {r.rule: (r.month, r.checked, r.failed) for r in audits.rule_counts(checked).collect()}
    assert counts == {rule: (DAY.replace(day=1), 8 if rule in ("dep_indicator", "dep_clock") else 9, 1) for rule in rules}


def test_failing_records_are_written_apart(spark, odd_folder, scratch):
    report = jobs.audit_ontime_records(spark, odd_folder, scratch + "/audit").collect()
    failing = spark.read.parquet(scratch + "/audit/failed=true")
    assert sum(r.failed for r in report) == failing.selectExpr("sum(size(broken))").first()[0]
    every = {r.month: r.checked for r in report if r.rule == "cancellation"}
    assert sum(every.values()) == jobs.load_flights(spark, odd_folder, ["record_id"]).count()
