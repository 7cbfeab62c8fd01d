"""Compare a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["flight_legs", "route_history", "cause_predictions", "cause_risks", "ops_predictions",
          "upload_rows", "series_forecasts"]


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def norm(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        r = round(f, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(norm(x, digits) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    return v


def canon(rows, digits: int = 6):
    out = [tuple(norm(x, digits) for x in r) for r in rows]
    return sorted(out, key=repr)


def assert_matches(df, folder: str, sql: str, digits: int = 6):
    names, expected = duck_rows(folder, sql)
    assert [c.lower() for c in names] == [c.lower() for c in df.columns], (names, df.columns)
    got = canon(df.collect(), digits)
    exp = canon(expected, digits)
    assert len(got) == len(exp), f"rows: spark {len(got)} vs reference {len(exp)}"
    diffs = [(a, b) for a, b in zip(got, exp) if a != b]
    assert not diffs, f"{len(diffs)} differing rows, first: {diffs[:3]}"
