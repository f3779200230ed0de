"""Jobs reading the newest timetable snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headway.sources.tables import LandedTables
from headway.sources.timetable import Timetable

NEWEST_TIMETABLE_SQL = """
SELECT max(snapshot_id) AS sid FROM (
  SELECT snapshot_id FROM tt_stop_times UNION ALL SELECT snapshot_id FROM tt_trips
  UNION ALL SELECT snapshot_id FROM tt_calendar UNION ALL SELECT snapshot_id FROM tt_stops)
"""


def _digits(col: str, dtype: str = "INTEGER") -> str:
    return (
        f"CASE WHEN regexp_full_match(trim({col}, ' '), '[0-9]+') "
        f"THEN TRY_CAST(trim({col}, ' ') AS {dtype}) END"
    )


def _clock_seconds(col: str) -> str:
    t = f"trim({col}, ' ')"
    return (
        f"CASE WHEN regexp_full_match({t}, '[0-9]+:[0-9]+:[0-9]+') THEN "
        f"TRY_CAST(split_part({t}, ':', 1) AS BIGINT) * 3600 + TRY_CAST(split_part({t}, ':', 2) AS BIGINT) * 60 "
        f"+ TRY_CAST(split_part({t}, ':', 3) AS BIGINT) END"
    )


def _decimal(col: str) -> str:
    t = f"trim({col}, ' ')"
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST({t} AS DOUBLE) END"



def typed_stop_times_sql(snapshot: str) -> str:
    """Typed stop times of the snapshot that a query names."""
    return f"""
SELECT snapshot_id, NULLIF(trip_id, '') AS trip_id, NULLIF(stop_id, '') AS stop_id,
  {_digits('stop_sequence')} AS stop_sequence,
  NULLIF(arrival_time, '') AS arrival_time, NULLIF(departure_time, '') AS departure_time,
  {_clock_seconds('arrival_time')} AS arrival_seconds
FROM tt_stop_times WHERE snapshot_id = ({snapshot})
"""


TIMETABLE_STOP_TIMES_SQL = typed_stop_times_sql(NEWEST_TIMETABLE_SQL)

TIMETABLE_TRIPS_SQL = f"""
SELECT snapshot_id, NULLIF(trip_id, '') AS trip_id, NULLIF(route_id, '') AS route_id,
  NULLIF(service_id, '') AS service_id
FROM tt_trips WHERE snapshot_id = ({NEWEST_TIMETABLE_SQL})
"""

TIMETABLE_CALENDAR_SQL = f"""
SELECT snapshot_id, NULLIF(service_id, '') AS service_id,
  {_digits('monday')} AS monday, {_digits('tuesday')} AS tuesday, {_digits('wednesday')} AS wednesday,
  {_digits('thursday')} AS thursday, {_digits('friday')} AS friday, {_digits('saturday')} AS saturday,
  {_digits('sunday')} AS sunday, NULLIF(start_date, '') AS start_date, NULLIF(end_date, '') AS end_date
FROM tt_calendar WHERE snapshot_id = ({NEWEST_TIMETABLE_SQL})
"""

TIMETABLE_STOPS_SQL = f"""
SELECT snapshot_id, stop_id, NULLIF(stop_name, '') AS stop_name,
  {_decimal('stop_lat')} AS stop_lat, {_decimal('stop_lon')} AS stop_lon
FROM tt_stops WHERE snapshot_id = ({NEWEST_TIMETABLE_SQL})
"""


def newest_timetable(spark: SparkSession, tables_dir: str) -> Timetable:
    return Timetable.from_tables(LandedTables(spark, tables_dir))


def timetable_stop_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop times of the newest timetable with typed sequence and arrival seconds."""
    return newest_timetable(spark, tables_dir).stop_times()


def timetable_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips of the newest timetable, ids kept as text."""
    return newest_timetable(spark, tables_dir).trips()


def timetable_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Service calendars of the newest timetable with integer weekday flags."""
    return newest_timetable(spark, tables_dir).calendar()


def timetable_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stops of the newest timetable with numeric coordinates."""
    return newest_timetable(spark, tables_dir).stops()
