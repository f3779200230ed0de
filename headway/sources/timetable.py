"""The static timetable: choosing the newest download and typing its columns.

Timetable files are read by header name with every column as text, so ids
keep their leading zeros and clock times past 24:00 survive. The newest
download (greatest ``snapshot_id``) is applied to all feed history.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.functions.text import blank_to_null, decimal_text, digits_text
from headway.functions.timetable import timetable_seconds
from headway.sources.layers import read_csv_text

WEEKDAYS = ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")


class NoTimetableError(RuntimeError):
    """Raised when no timetable snapshot has been landed."""


def newest_snapshot_ids(*tables: DataFrame, count: int) -> list[int]:
    """The greatest ``count`` distinct snapshot ids over the given timetable
    tables, or as many as there are, newest first. None at all is an error."""
    ids = reduce(DataFrame.unionByName, [table.select("snapshot_id") for table in tables])
    newest = ids.dropna().distinct().orderBy(F.desc("snapshot_id")).limit(count).collect()
    if not newest:
        raise NoTimetableError("no timetable snapshot has been landed")
    return [int(row["snapshot_id"]) for row in newest]


def newest_snapshot_id(*tables: DataFrame) -> int:
    """The greatest ``snapshot_id`` over the given timetable tables.

    One scalar is fetched so that every later timetable scan filters on a
    literal, which Parquet readers push down to row-group statistics."""
    return newest_snapshot_ids(*tables, count=1)[0]


def _text(col: str):
    return blank_to_null(F.col(col)).alias(col)


def stop_times(raw: DataFrame, snapshot_id: int) -> DataFrame:
    """``snapshot_id, trip_id, stop_id, stop_sequence, arrival_time, departure_time, arrival_seconds``."""
    return raw.filter(F.col("snapshot_id") == F.lit(snapshot_id)).select(
        F.col("snapshot_id").cast("bigint").alias("snapshot_id"),
        _text("trip_id"),
        _text("stop_id"),
        digits_text(F.col("stop_sequence"), "int").alias("stop_sequence"),
        _text("arrival_time"),
        _text("departure_time"),
        timetable_seconds(F.col("arrival_time")).alias("arrival_seconds"),
    )


def trips(raw: DataFrame, snapshot_id: int) -> DataFrame:
    """``snapshot_id, trip_id, route_id, service_id`` of the chosen snapshot."""
    return raw.filter(F.col("snapshot_id") == F.lit(snapshot_id)).select(
        F.col("snapshot_id").cast("bigint").alias("snapshot_id"),
        _text("trip_id"),
        _text("route_id"),
        _text("service_id"),
    )


def calendar(raw: DataFrame, snapshot_id: int) -> DataFrame:
    """Service calendars with integer weekday flags."""
    return raw.filter(F.col("snapshot_id") == F.lit(snapshot_id)).select(
        F.col("snapshot_id").cast("bigint").alias("snapshot_id"),
        _text("service_id"),
        *[digits_text(F.col(day), "int").alias(day) for day in WEEKDAYS],
        _text("start_date"),
        _text("end_date"),
    )


def stops(raw: DataFrame, snapshot_id: int) -> DataFrame:
    """Stops with names copied exactly and numeric coordinates."""
    return raw.filter(F.col("snapshot_id") == F.lit(snapshot_id)).select(
        F.col("snapshot_id").cast("bigint").alias("snapshot_id"),
        F.col("stop_id"),
        _text("stop_name"),
        decimal_text(F.col("stop_lat")).alias("stop_lat"),
        decimal_text(F.col("stop_lon")).alias("stop_lon"),
    )


@dataclass(frozen=True)
class Timetable:
    """One timetable snapshot, typed. Build it with :meth:`newest` or
    :meth:`at` from the four raw tables (text columns by header name)."""

    snapshot_id: int
    raw_stop_times: DataFrame
    raw_trips: DataFrame
    raw_calendar: DataFrame
    raw_stops: DataFrame

    @classmethod
    def newest(cls, stop_times_raw, trips_raw, calendar_raw, stops_raw) -> "Timetable":
        sid = newest_snapshot_id(stop_times_raw, trips_raw, calendar_raw, stops_raw)
        return cls(sid, stop_times_raw, trips_raw, calendar_raw, stops_raw)

    @classmethod
    def at(cls, snapshot_id: int, stop_times_raw, trips_raw, calendar_raw, stops_raw) -> "Timetable":
        return cls(int(snapshot_id), stop_times_raw, trips_raw, calendar_raw, stops_raw)

    @classmethod
    def from_tables(cls, tables) -> "Timetable":
        return cls.newest(tables.stop_times, tables.trips, tables.calendar, tables.stops)

    def stop_times(self) -> DataFrame:
        return stop_times(self.raw_stop_times, self.snapshot_id)

    def trips(self) -> DataFrame:
        return trips(self.raw_trips, self.snapshot_id)

    def calendar(self) -> DataFrame:
        return calendar(self.raw_calendar, self.snapshot_id)

    def stops(self) -> DataFrame:
        return stops(self.raw_stops, self.snapshot_id)


def read_timetable_csv(spark: SparkSession, root: str, table: str, snapshot_id: int) -> DataFrame:
    """One table of the snapshot folder ``<root>/<snapshot_id>``, either a file
    ``<table>.txt`` or a folder ``<table>`` of CSV files, read by header name with
    every column as text.

    The result has the shape of the stored ``tt_*`` tables, so the typed
    readers above apply unchanged. Doubled quotes and a byte-order mark are
    handled by the CSV reader."""
    raw = read_csv_text(spark, f"{root.rstrip('/')}/{int(snapshot_id)}/{{{table},{table}.txt}}")
    return raw.withColumn("snapshot_id", F.lit(int(snapshot_id)))


def newest_timetable_folder(spark: SparkSession, root: str) -> int:
    """The greatest all-digit folder name under ``root``. Only names are listed."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    path = hadoop.Path(root)
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = store.listStatus(path) if store.exists(path) else []
    names = [one.getPath().getName() for one in found if one.isDirectory()]
    if not any(map(str.isdecimal, names)):
        raise NoTimetableError(f"no timetable folder under {root}")
    return max(int(name) for name in names if name.isdecimal())


def landed_timetable(spark: SparkSession, root: str) -> Timetable:
    """The newest timetable among the snapshot folders under ``root``."""
    newest = newest_timetable_folder(spark, root)
    names = ("stop_times", "trips", "calendar", "stops")
    return Timetable.at(newest, *(read_timetable_csv(spark, root, name, newest) for name in names))
