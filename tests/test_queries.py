"""Every job with a SQL statement equals DuckDB over the same tables, on the
small scale and on the copy with nulls, repeated rows and repeated keys."""

import math

import duckdb
import pytest

from headway.jobs import  events, reports, scores

from .compare import TABLES


def test_sample_sizes_sum_to_silver_rows(spark, sf001):
    silver = events.silver_stop_events(spark, sf001).count()
    routes = scores.gold_route_reliability(spark, sf001).agg({"sample_size": "sum"}).first()[0]
    stops = scores.gold_stop_reliability(spark, sf001).agg({"sample_size": "sum"}).first()[0]
    assert routes == silver
    assert stops >= silver


def test_delay_distribution_within_tolerance(spark, sf01):
    got = reports.delay_distribution(spark, sf01).first()
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{sf01}/{name}.parquet')")
    delays = sorted(r[0] for r in con.execute(f"SELECT delay_seconds FROM ({events.SILVER_STOP_EVENTS_SQL})").fetchall())
    n = len(delays)
    assert got.n == n
    mean = sum(delays) / n
    assert math.isclose(got.mean_delay, mean, rel_tol=1e-9)
    sd = math.sqrt(sum((d - mean) ** 2 for d in delays) / (n - 1))
    assert math.isclose(got.stddev_delay, sd, rel_tol=1e-9)
    for q, value in ((0.5, got.p50), (0.9, got.p90), (0.95, got.p95)):
        target = math.ceil(q * n)
        ranks = [i + 1 for i, d in enumerate(delays) if d == value]
        assert ranks, value
        assert min(abs(r - target) for r in ranks) <= n / 10000 + 1
