"""Jobs producing stop-level observations and the silver stop-event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headway.jobs.timetable import (
    TIMETABLE_CALENDAR_SQL,
    TIMETABLE_STOP_TIMES_SQL,
    TIMETABLE_TRIPS_SQL,
    newest_timetable,
)
from headway.operators.entities import trip_update_entities, vehicle_entities
from headway.operators.observations import stop_observations as observations_of
from headway.plans.silver import stop_events
from headway.sources.tables import LandedTables

_INT_TEXT = "'[+-]?[0-9]+'"

BRONZE_VEHICLE_POSITIONS_SQL = """
SELECT f.header.timestamp AS feed_timestamp, v.entity.id AS entity_id, v.entity.vehicle AS vehicle,
  v.file_path AS source_file
FROM rt_vehicle_positions v LEFT JOIN rt_feed_files f ON v.file_path = f.file_path
"""

BRONZE_TRIP_UPDATES_SQL = """
SELECT f.header.timestamp AS feed_timestamp, t.entity.id AS entity_id, t.entity.trip_update AS trip_update,
  t.file_path AS source_file
FROM rt_trip_updates t LEFT JOIN rt_feed_files f ON t.file_path = f.file_path
"""


def _observations_sql(more: str = "") -> str:
    """Observations, and further columns of their files."""
    return f"""
WITH b AS (
  SELECT f.header.timestamp AS ts_text, t.entity.trip_update.trip AS trip,
         t.entity.trip_update.stop_time_update AS updates{more}
  FROM rt_trip_updates t LEFT JOIN rt_feed_files f ON t.file_path = f.file_path
  WHERE t.entity.trip_update.trip.route_id IS NOT NULL AND t.entity.trip_update.trip.trip_id IS NOT NULL),
x AS (SELECT ts_text, trip, unnest(updates) AS u{more} FROM b)
SELECT CASE WHEN regexp_full_match(ts_text, {_INT_TEXT}) THEN TRY_CAST(ts_text AS BIGINT) END AS feed_timestamp,
  trip.route_id AS route_id, trip.trip_id AS trip_id, trip.start_date AS service_date,
  u.stop_id AS stop_id, u.stop_sequence AS stop_sequence,
  coalesce(u.arrival.delay, u.departure.delay) AS delay_seconds,
  CASE WHEN regexp_full_match(coalesce(u.arrival.time, u.departure.time), {_INT_TEXT})
       THEN TRY_CAST(coalesce(u.arrival.time, u.departure.time) AS BIGINT) END AS observed_time_unix{more}
FROM x
"""


STOP_OBSERVATIONS_SQL = _observations_sql()
POLLED_OBSERVATIONS_SQL = _observations_sql(", poll_time")

_UTC_HOUR = "(((observed_arrival_unix % 86400) + 86400) % 86400) // 3600"


def _events_sql(observations: str, more: str = "") -> str:
    return f"""
WITH obs AS ({observations}),
st AS ({TIMETABLE_STOP_TIMES_SQL}), tr AS ({TIMETABLE_TRIPS_SQL}), cal AS ({TIMETABLE_CALENDAR_SQL}),
j AS (
  SELECT o.*, st.arrival_seconds, cal.saturday, cal.sunday,
    CASE WHEN regexp_full_match(o.service_date, '[0-9]{{8}}')
         THEN CAST(epoch(try_strptime(o.service_date, '%Y%m%d')) AS BIGINT) END + st.arrival_seconds AS sched
  FROM obs o
  LEFT JOIN st ON o.trip_id = st.trip_id AND o.stop_sequence = st.stop_sequence
  LEFT JOIN tr ON o.trip_id = tr.trip_id
  LEFT JOIN cal ON tr.service_id = cal.service_id
  WHERE o.delay_seconds > -3600 AND o.delay_seconds < 10800),
k AS (SELECT *, coalesce(observed_time_unix, sched + delay_seconds) AS observed_arrival_unix FROM j)
SELECT route_id, trip_id, stop_id, stop_sequence, service_date, sched AS scheduled_arrival_unix,
  observed_arrival_unix, delay_seconds,
  CASE WHEN saturday = 1 THEN 'saturday' WHEN sunday = 1 THEN 'sunday' ELSE 'weekday' END AS day_type,
  CASE WHEN {_UTC_HOUR} >= 7 AND {_UTC_HOUR} < 10 THEN 'am_peak'
       WHEN {_UTC_HOUR} >= 10 AND {_UTC_HOUR} < 16 THEN 'midday'
       WHEN {_UTC_HOUR} >= 16 AND {_UTC_HOUR} < 19 THEN 'pm_peak'
       WHEN {_UTC_HOUR} >= 19 AND {_UTC_HOUR} < 23 THEN 'evening' ELSE 'night' END AS hour_bucket,
  feed_timestamp{more}
FROM k
"""


SILVER_STOP_EVENTS_SQL = _events_sql(STOP_OBSERVATIONS_SQL)
POLLED_STOP_EVENTS_SQL = _events_sql(POLLED_OBSERVATIONS_SQL, ", poll_time")


def bronze_trip_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze trip updates: one row per landed entity, payload untouched."""
    t = LandedTables(spark, tables_dir)
    return trip_update_entities(t.trip_updates, t.feed_files)


def bronze_vehicle_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze vehicle positions: one row per landed entity, payload untouched."""
    t = LandedTables(spark, tables_dir)
    return vehicle_entities(t.vehicle_positions, t.feed_files)


def stop_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One observation per stop-time update of every identified trip update."""
    return observations_of(bronze_trip_updates(spark, tables_dir))


def silver_stop_events(spark: SparkSession, tables_dir: str, tz: str = "UTC", timetable=None) -> DataFrame:
    """The cleaned stop-event table against the newest timetable (or the one given)."""
    timetable = timetable or newest_timetable(spark, tables_dir)
    return stop_events(bronze_trip_updates(spark, tables_dir), timetable, tz)


def polled_trip_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze trip updates with the ``poll_time`` of their files."""
    t = LandedTables(spark, tables_dir)
    return trip_update_entities(t.trip_updates, t.feed_files, ("poll_time",))


def polled_stop_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned stop events with the ``poll_time`` of their files."""
    timetable = newest_timetable(spark, tables_dir)
    return stop_events(polled_trip_updates(spark, tables_dir), timetable, carry=("poll_time",))
