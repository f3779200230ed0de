"""Jobs producing the route and stop reliability tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headway.jobs.events import SILVER_STOP_EVENTS_SQL, silver_stop_events
from headway.jobs.timetable import TIMETABLE_STOPS_SQL, newest_timetable
from headway.plans.gold import route_reliability, stop_reliability
from headway.settings import DEFAULT_AS_OF


def metrics_sql(key: str) -> str:
    """Published metrics per (key, bucket) over a ``silver`` relation, from exact integer sums."""
    return f"""
g AS (
  SELECT {key}, day_type, hour_bucket, count(*) AS n,
    count(*) FILTER (WHERE delay_seconds <= 300) AS t,
    CAST(sum(delay_seconds) AS HUGEINT) AS s,
    sum(CAST(delay_seconds AS HUGEINT) * delay_seconds) AS q
  FROM silver GROUP BY {key}, day_type, hour_bucket),
v AS (SELECT *, n * q - s * s AS v, CAST(n AS HUGEINT) * (n - 1) AS pairs FROM g),
m AS (
  SELECT {key}, day_type, hour_bucket,
    CASE WHEN n >= 30 THEN floor(least(greatest(
      CASE WHEN 10 * t >= 9 * n THEN 4 WHEN 4 * t >= 3 * n THEN 3 WHEN 5 * t >= 3 * n THEN 2
           WHEN 5 * t >= 2 * n THEN 1 ELSE 0 END
      + CASE WHEN v < 32400 * pairs THEN 0.5 WHEN v < 90000 * pairs THEN 0.25 ELSE 0.0 END, 1.0), 5.0) * 2 + 0.5) / 2
    END AS score_1_to_5,
    CAST((2000 * t + n) // (2 * n) AS DOUBLE) / 10 AS pct_on_time,
    CAST(sign(s) * ((10 * abs(s) + 3 * n) // (6 * n)) AS DOUBLE) / 100 AS avg_delay_minutes,
    CASE WHEN n > 1 THEN floor(sqrt(CAST(v AS DOUBLE) / CAST(n * (n - 1) AS DOUBLE)) / 60 * 100 + 0.5) / 100
    END AS delay_stddev_minutes,
    CAST(n AS BIGINT) AS sample_size,
    TIMESTAMPTZ '2025-11-03 09:00:00+00' AS last_updated
  FROM v)"""


GOLD_ROUTE_RELIABILITY_SQL = f"""
WITH silver AS ({SILVER_STOP_EVENTS_SQL}), {metrics_sql('route_id')}
SELECT route_id, day_type, hour_bucket, CAST(score_1_to_5 AS DOUBLE) AS score_1_to_5, pct_on_time,
  avg_delay_minutes, CAST(delay_stddev_minutes AS DOUBLE) AS delay_stddev_minutes,
  CAST(0.0 AS DOUBLE) AS cancellation_rate, sample_size, last_updated
FROM m
"""

GOLD_STOP_RELIABILITY_SQL = f"""
WITH silver AS ({SILVER_STOP_EVENTS_SQL}), {metrics_sql('stop_id')},
stops AS ({TIMETABLE_STOPS_SQL})
SELECT m.stop_id, stops.stop_name, stops.stop_lat, stops.stop_lon, day_type, hour_bucket,
  CAST(score_1_to_5 AS DOUBLE) AS score_1_to_5, pct_on_time, avg_delay_minutes,
  CAST(delay_stddev_minutes AS DOUBLE) AS delay_stddev_minutes, sample_size, last_updated
FROM m LEFT JOIN stops ON m.stop_id = stops.stop_id
"""


def gold_route_reliability(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Route reliability per day type and hour bucket."""
    return route_reliability(silver_stop_events(spark, tables_dir), as_of)


def gold_stop_reliability(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Stop reliability per day type and hour bucket, with stop names and positions."""
    timetable = newest_timetable(spark, tables_dir)
    return stop_reliability(silver_stop_events(spark, tables_dir, timetable=timetable), timetable.stops(), as_of)
