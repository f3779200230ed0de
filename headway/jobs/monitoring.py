"""Jobs that check the feeds: how well they were collected, and whether vehicle
positions bear out the trip updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headway.jobs.events import POLLED_OBSERVATIONS_SQL, polled_trip_updates
from headway.jobs.timetable import TIMETABLE_STOPS_SQL, newest_timetable
from headway.operators import monitoring
from headway.operators.observations import stop_observations
from headway.sources.tables import LandedTables

FEED_HEALTH_SQL = """
WITH rows AS (SELECT file_path, CAST(entity AS VARCHAR) AS entity FROM rt_trip_updates
  UNION ALL SELECT file_path, CAST(entity AS VARCHAR) FROM rt_vehicle_positions),
contents AS (SELECT file_path, count(*) AS entities, list(entity ORDER BY entity) AS content FROM rows GROUP BY file_path),
files AS (
  SELECT feed_type, CAST(make_timestamp(poll_time * 1000000) AS DATE) AS poll_date,
    lead(poll_time) OVER feed - poll_time AS gap, epoch_us(landed_at) > (poll_time + 180) * 1000000 AS late,
    coalesce(entities, 0) AS entities, coalesce(content = lag(content) OVER feed, false) AS stale
  FROM rt_feed_files LEFT JOIN contents USING (file_path)
  WINDOW feed AS (PARTITION BY feed_type ORDER BY poll_time, file_path))
SELECT feed_type, poll_date, count(*) AS files,
  CAST(coalesce(sum(greatest(gap // 180 - 1, 0)) FILTER (WHERE gap IS NOT NULL), 0) AS BIGINT) AS missing_polls,
  max(gap) AS longest_gap_seconds, count(*) FILTER (WHERE late) AS late_files,
  count(*) FILTER (WHERE entities = 0) AS empty_files, count(*) FILTER (WHERE stale) AS stale_files,
  CAST(sum(entities) AS BIGINT) AS entities
FROM files GROUP BY feed_type, poll_date
"""

GHOST_TRIPS_SQL = """
WITH polls AS (SELECT file_path, feed_type, poll_time // 180 AS poll FROM rt_feed_files),
reports AS (
  SELECT DISTINCT entity.trip_update.trip.route_id AS route_id, entity.trip_update.trip.trip_id AS trip_id,
    entity.trip_update.trip.start_date AS service_date, poll
  FROM rt_trip_updates JOIN polls USING (file_path)
  WHERE entity.trip_update.trip.trip_id IS NOT NULL AND entity.trip_update.trip.start_date IS NOT NULL
    AND poll IN (SELECT poll FROM polls WHERE feed_type = 'vehicle_positions')),
seen AS (
  SELECT DISTINCT entity.vehicle.trip.trip_id AS trip_id, poll FROM rt_vehicle_positions JOIN polls USING (file_path)
  WHERE entity.vehicle.position.latitude IS NOT NULL AND entity.vehicle.position.longitude IS NOT NULL),
judged AS (SELECT r.*, s.poll IS NOT NULL AS tracked FROM reports r LEFT JOIN seen s ON r.trip_id = s.trip_id AND r.poll = s.poll)
SELECT route_id, service_date, count(DISTINCT trip_id) AS trips,
  count(DISTINCT trip_id) - count(DISTINCT trip_id) FILTER (WHERE tracked) AS ghost_trips,
  count(*) AS reports, count(*) FILTER (WHERE tracked) AS tracked_reports
FROM judged GROUP BY route_id, service_date
"""

GPS_ARRIVALS_SQL = f"""
WITH reports AS (
  SELECT trip_id, stop_id, service_date, observed_time_unix, poll_time FROM ({POLLED_OBSERVATIONS_SQL})
  WHERE observed_time_unix > 0 AND stop_id IS NOT NULL AND service_date IS NOT NULL AND poll_time IS NOT NULL),
arrivals AS (
  SELECT trip_id, stop_id, service_date, observed_time_unix AS reported_time FROM reports
  QUALIFY row_number() OVER (PARTITION BY trip_id, stop_id, service_date ORDER BY poll_time DESC, observed_time_unix DESC) = 1),
positions AS (
  SELECT entity.vehicle.trip.trip_id AS trip_id, TRY_CAST(entity.vehicle.timestamp AS BIGINT) AS seen,
    entity.vehicle.position.latitude AS lat, entity.vehicle.position.longitude AS lon
  FROM rt_vehicle_positions),
sightings AS (
  SELECT a.*, seen FROM arrivals a JOIN positions p USING (trip_id) JOIN ({TIMETABLE_STOPS_SQL}) s ON a.stop_id = s.stop_id
  WHERE abs(seen - reported_time) <= 900
    AND 2 * 6371000 * asin(sqrt(pow(sin(radians(lat - stop_lat) / 2), 2)
      + cos(radians(lat)) * cos(radians(stop_lat)) * pow(sin(radians(lon - stop_lon) / 2), 2))) <= 200)
SELECT trip_id, stop_id, service_date, reported_time, min(seen) AS first_seen, max(seen) AS last_seen,
  reported_time - greatest(min(seen), least(max(seen), reported_time)) AS error_seconds
FROM sightings GROUP BY trip_id, stop_id, service_date, reported_time
"""


def feed_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each date's collection health per feed: gaps, late, empty and stale files."""
    t = LandedTables(spark, tables_dir)
    return monitoring.feed_health(t.feed_files, monitoring.file_contents(t.trip_updates, t.vehicle_positions))


def ghost_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips that are predicted at stops although no vehicle reports for them."""
    t = LandedTables(spark, tables_dir)
    return monitoring.ghost_trips(t.feed_files, t.trip_updates, t.vehicle_positions)


def gps_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported stop times against the times when vehicles were seen at the stop."""
    observations = stop_observations(polled_trip_updates(spark, tables_dir), ("poll_time",))
    positions = LandedTables(spark, tables_dir).vehicle_positions
    return monitoring.gps_arrivals(observations, positions, newest_timetable(spark, tables_dir).stops())
