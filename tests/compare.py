"""Comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = (
    "rt_feed_files",
    "rt_trip_updates",
    "rt_vehicle_positions",
    "tt_stop_times",
    "tt_trips",
    "tt_calendar",
    "tt_stops",
)


def normalize(value, digits: int = 9):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, digits) + 0.0
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            return value.replace(tzinfo=dt.timezone.utc).timestamp()
        return value.timestamp()
    if isinstance(value, dict):
        return tuple((k, normalize(v, digits)) for k, v in value.items())
    if hasattr(value, "asDict"):
        return tuple((k, normalize(v, digits)) for k, v in value.asDict().items())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v, digits) for v in value)
    return value


def spark_rows(df, digits: int = 9):
    return Counter(tuple(normalize(v, digits) for v in row) for row in df.collect())


def duckdb_rows(sql: str, tables_dir: str, digits: int = 9, extra_views: dict | None = None):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, name)}.parquet')")
    for name, path in (extra_views or {}).items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(sql).fetchall()
    con.close()
    return Counter(tuple(normalize(v, digits) for v in row) for row in rows)


def assert_same_rows(df, sql: str, tables_dir: str, digits: int = 9):
    got = spark_rows(df, digits)
    want = duckdb_rows(sql, tables_dir, digits)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}"
    )
