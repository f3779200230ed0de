"""Jobs that hold the timetable against reports, and against the one before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headway import schemas
from headway.jobs.timetable import TIMETABLE_CALENDAR_SQL, TIMETABLE_TRIPS_SQL, newest_timetable, typed_stop_times_sql
from headway.operators import coverage
from headway.sources.tables import LandedTables
from headway.sources.timetable import Timetable, newest_snapshot_ids

UNREPORTED_TRIPS_SQL = f"""
WITH trips AS ({TIMETABLE_TRIPS_SQL}), calendar AS ({TIMETABLE_CALENDAR_SQL}),
days AS (SELECT CAST(d AS DATE) AS day, strftime(d, '%Y%m%d') AS service_date
         FROM generate_series(DATE '2025-10-25', DATE '2025-11-02', INTERVAL 1 DAY) AS t(d)),
runs AS (
  SELECT DISTINCT service_id, service_date FROM calendar, days
  WHERE start_date <= service_date AND service_date <= end_date
    AND [monday, tuesday, wednesday, thursday, friday, saturday, sunday][isodow(day)] = 1),
scheduled AS (SELECT DISTINCT route_id, trip_id, service_date FROM trips JOIN runs USING (service_id) WHERE trip_id IS NOT NULL),
reported AS (
  SELECT DISTINCT entity.trip_update.trip.trip_id AS trip_id, entity.trip_update.trip.start_date AS service_date
  FROM rt_trip_updates)
SELECT route_id, s.service_date, count(*) AS scheduled_trips, count(r.trip_id) AS reported_trips,
  (count(*) - count(r.trip_id)) / count(*) AS unreported_rate
FROM scheduled s LEFT JOIN reported r ON s.trip_id = r.trip_id AND s.service_date = r.service_date
GROUP BY route_id, s.service_date
"""

_SNAPSHOTS = """SELECT DISTINCT snapshot_id FROM (
  SELECT snapshot_id FROM tt_stop_times UNION ALL SELECT snapshot_id FROM tt_trips
  UNION ALL SELECT snapshot_id FROM tt_calendar UNION ALL SELECT snapshot_id FROM tt_stops)"""


def _timetable_sql(place: int) -> str:
    """Routes by trip and stops by place of the newest (0) or the previous (1) timetable."""
    return f"""
id{place} AS (SELECT snapshot_id FROM ({_SNAPSHOTS}) ORDER BY snapshot_id DESC LIMIT 1 OFFSET {place}),
trips{place} AS (
  SELECT trip_id, min(NULLIF(route_id, '')) AS route_id FROM tt_trips
  WHERE snapshot_id = (SELECT snapshot_id FROM id{place}) AND trip_id <> '' GROUP BY trip_id),
stops{place} AS (
  SELECT trip_id, stop_sequence, min(arrival_seconds) AS seconds, min(stop_id) AS stop_id
  FROM ({typed_stop_times_sql(f'SELECT snapshot_id FROM id{place}')})
  WHERE trip_id IS NOT NULL AND stop_sequence IS NOT NULL GROUP BY trip_id, stop_sequence)"""


TIMETABLE_CHANGES_SQL = f"""
WITH {_timetable_sql(0)}, {_timetable_sql(1)},
counts AS (
  SELECT coalesce(n.trip_id, o.trip_id) AS trip_id, count(*) FILTER (WHERE n.seconds <> o.seconds) AS retimed_stops,
    count(*) FILTER (WHERE n.trip_id IS NULL OR o.trip_id IS NULL OR n.stop_id IS DISTINCT FROM o.stop_id) AS replaced_stops
  FROM stops0 n FULL JOIN stops1 o ON n.trip_id = o.trip_id AND n.stop_sequence = o.stop_sequence GROUP BY 1),
changes AS (
  SELECT n.trip_id, n.route_id, 'changed' AS change, retimed_stops, replaced_stops
  FROM trips0 n JOIN trips1 o USING (trip_id) JOIN counts c ON c.trip_id = n.trip_id
  WHERE retimed_stops > 0 OR replaced_stops > 0
  UNION ALL SELECT trip_id, route_id, 'added', NULL, NULL FROM trips0 WHERE trip_id NOT IN (SELECT trip_id FROM trips1)
  UNION ALL SELECT trip_id, route_id, 'withdrawn', NULL, NULL FROM trips1 WHERE trip_id NOT IN (SELECT trip_id FROM trips0))
SELECT * FROM changes WHERE (SELECT count(*) FROM ({_SNAPSHOTS})) > 1
"""


def unreported_trips(
    spark: SparkSession, tables_dir: str, first: str = "20251025", last: str = "20251102"
) -> DataFrame:
    """The share of timetabled trips that never reported, per route and date."""
    updates = LandedTables(spark, tables_dir).trip_updates
    return coverage.unreported_trips(newest_timetable(spark, tables_dir), updates, first, last)


def timetable_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips that the newest timetable adds, withdraws, retimes or reroutes
    against the one before; no rows while there is only one."""
    t = LandedTables(spark, tables_dir)
    raw = (t.stop_times, t.trips, t.calendar, t.stops)
    newest = newest_snapshot_ids(*raw, count=2)
    if len(newest) < 2:
        return spark.createDataFrame([], schemas.TIMETABLE_CHANGES)
    newer, older = (Timetable.at(snapshot, *raw) for snapshot in newest)
    return coverage.timetable_changes(older, newer)
