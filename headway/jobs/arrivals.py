"""Jobs on single arrivals: each counts once, however often it was polled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headway.jobs.events import (
    POLLED_OBSERVATIONS_SQL,
    POLLED_STOP_EVENTS_SQL,
    polled_stop_events,
    polled_trip_updates,
)
from headway.jobs.scores import metrics_sql
from headway.operators import arrivals
from headway.operators.observations import stop_observations
from headway.session import fresh_folder
from headway.sinks.files import write_layer
from headway.sources.layers import read_layer

_ORDER = ", ".join(
    f"{column} DESC NULLS LAST"
    for column in (
        "poll_time",
        "stop_sequence",
        "observed_arrival_unix",
        "delay_seconds",
        "scheduled_arrival_unix",
        "route_id",
        "day_type",
        "hour_bucket",
    )
)

LAST_REPORTS_SQL = f"""
WITH polled AS ({POLLED_STOP_EVENTS_SQL}),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY trip_id, stop_id, service_date ORDER BY {_ORDER}) AS place,
    count(*) OVER (PARTITION BY trip_id, stop_id, service_date) AS report_count
  FROM polled)
SELECT trip_id, stop_id, service_date, route_id, stop_sequence, scheduled_arrival_unix, observed_arrival_unix,
  delay_seconds, day_type, hour_bucket, feed_timestamp, poll_time, report_count
FROM numbered WHERE place = 1
"""

DELAY_BY_SEGMENT_SQL = f"""
WITH arrivals AS ({LAST_REPORTS_SQL}),
runs AS (
  SELECT route_id, stop_id AS from_stop_id, lead(stop_id) OVER trip AS to_stop_id,
    lead(delay_seconds) OVER trip - delay_seconds AS gain
  FROM arrivals WHERE service_date IS NOT NULL AND stop_id IS NOT NULL AND stop_sequence IS NOT NULL
  WINDOW trip AS (PARTITION BY trip_id, service_date ORDER BY stop_sequence, stop_id))
SELECT route_id, from_stop_id, to_stop_id, count(*) AS runs, CAST(sum(gain) AS BIGINT) AS total_gain_seconds,
  sum(gain) / count(*) AS mean_gain_seconds
FROM runs WHERE to_stop_id IS NOT NULL GROUP BY route_id, from_stop_id, to_stop_id
"""

PREDICTION_ACCURACY_SQL = f"""
WITH reports AS (
  SELECT * FROM ({POLLED_OBSERVATIONS_SQL})
  WHERE stop_id IS NOT NULL AND service_date IS NOT NULL AND poll_time IS NOT NULL
    AND delay_seconds > -3600 AND delay_seconds < 10800),
latest AS (SELECT trip_id, stop_id, service_date, max(poll_time) AS last_poll FROM reports GROUP BY ALL),
outcomes AS (
  SELECT r.trip_id, r.stop_id, r.service_date, last_poll, max(delay_seconds) AS outcome
  FROM reports r JOIN latest l ON (r.trip_id, r.stop_id, r.service_date, r.poll_time)
    = (l.trip_id, l.stop_id, l.service_date, l.last_poll)
  GROUP BY ALL),
errors AS (
  SELECT route_id, CAST(5 * ((last_poll - poll_time) // 300) AS INTEGER) AS minutes_ahead, delay_seconds - outcome AS error
  FROM reports JOIN outcomes USING (trip_id, stop_id, service_date) WHERE poll_time < last_poll)
SELECT route_id, minutes_ahead, count(*) AS predictions, avg(error) AS mean_error_seconds,
  avg(abs(error)) AS mean_abs_error_seconds, count(*) FILTER (WHERE abs(error) < 60) AS within_minute
FROM errors GROUP BY route_id, minutes_ahead
"""

EVENT_WEIGHTED_SCORES_SQL = f"""
WITH polls AS (WITH silver AS ({POLLED_STOP_EVENTS_SQL}), {metrics_sql('route_id')} SELECT * FROM m),
events AS (WITH silver AS ({LAST_REPORTS_SQL}), {metrics_sql('route_id')} SELECT * FROM m)
SELECT p.route_id, p.day_type, p.hour_bucket, CAST(p.score_1_to_5 AS DOUBLE) AS poll_score,
  CAST(e.score_1_to_5 AS DOUBLE) AS event_score, CAST(e.score_1_to_5 - p.score_1_to_5 AS DOUBLE) AS score_change,
  p.pct_on_time AS poll_pct_on_time, e.pct_on_time AS event_pct_on_time, p.sample_size AS poll_rows,
  coalesce(e.sample_size, 0) AS event_rows
FROM polls p LEFT JOIN events e ON p.route_id = e.route_id AND p.day_type = e.day_type AND p.hour_bucket = e.hour_bucket
"""

ROUTE_WAIT_TIMES_SQL = f"""
WITH arrivals AS (
  SELECT *, scheduled_arrival_unix + delay_seconds AS actual_time FROM ({LAST_REPORTS_SQL})
  WHERE stop_id IS NOT NULL AND service_date IS NOT NULL AND scheduled_arrival_unix IS NOT NULL),
gaps AS (
  SELECT route_id, day_type, hour_bucket,
    actual_time - lag(actual_time) OVER (PARTITION BY route_id, stop_id, service_date ORDER BY actual_time, trip_id) AS a,
    scheduled_arrival_unix - lag(scheduled_arrival_unix)
      OVER (PARTITION BY route_id, stop_id, service_date ORDER BY scheduled_arrival_unix, trip_id) AS s
  FROM arrivals)
SELECT route_id, day_type, hour_bucket, count(a) AS actual_gaps, count(s) AS scheduled_gaps,
  sum(a * a) / nullif(2 * sum(a), 0) AS actual_wait_seconds, sum(s * s) / nullif(2 * sum(s), 0) AS scheduled_wait_seconds
FROM gaps WHERE a IS NOT NULL OR s IS NOT NULL GROUP BY route_id, day_type, hour_bucket
"""


def last_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One stop event per trip, stop and service date, as last reported."""
    return arrivals.last_reports(polled_stop_events(spark, tables_dir))


def delay_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where routes lose time: the delay gained between neighbouring stops."""
    return arrivals.delay_by_segment(last_reports(spark, tables_dir))


def prediction_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far arrival predictions were off, by how early they were made."""
    return arrivals.prediction_accuracy(stop_observations(polled_trip_updates(spark, tables_dir), ("poll_time",)))


def event_weighted_scores(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Route scores by polls and by arrivals side by side. The stop events are
    stored once, as both sides read them."""
    path = f"{output_root or fresh_folder(spark, 'silver')}/polled_stop_events"
    write_layer(polled_stop_events(spark, tables_dir), path)
    return arrivals.event_weighted_scores(read_layer(spark, path))


def route_wait_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long riders really wait for each route, against the timetable."""
    return arrivals.route_wait_times(last_reports(spark, tables_dir))
