"""Access to what a deployment has landed: Parquet tables by name, or files."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from headway.operators.entities import snapshot_entities, trip_update_entities, vehicle_entities
from headway.sources.feeds import read_snapshots
from headway.sources.timetable import Timetable, landed_timetable

FEED_TABLES = ("rt_feed_files", "rt_trip_updates", "rt_vehicle_positions")
TIMETABLE_TABLES = ("tt_stop_times", "tt_trips", "tt_calendar", "tt_stops")


class LandedTables:
    """The realtime and timetable tables stored under one folder as
    ``<root>/<name>.parquet``.

    * ``rt_feed_files``: one row per landed realtime file, with its header.
    * ``rt_trip_updates`` / ``rt_vehicle_positions``: one row per feed entity,
      tagged with the ``file_path`` it was landed in.
    * ``tt_*``: timetable files as read by header, every column text, plus
      the ``snapshot_id`` of the download they came from.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    @cached_property
    def feed_files(self) -> DataFrame:
        return self.table("rt_feed_files")

    @cached_property
    def trip_updates(self) -> DataFrame:
        return self.table("rt_trip_updates")

    @cached_property
    def vehicle_positions(self) -> DataFrame:
        return self.table("rt_vehicle_positions")

    @cached_property
    def stop_times(self) -> DataFrame:
        return self.table("tt_stop_times")

    @cached_property
    def trips(self) -> DataFrame:
        return self.table("tt_trips")

    @cached_property
    def calendar(self) -> DataFrame:
        return self.table("tt_calendar")

    @cached_property
    def stops(self) -> DataFrame:
        return self.table("tt_stops")

    def entities(self, feed_type: str) -> DataFrame:
        return self.trip_updates if feed_type == "trip_updates" else self.vehicle_positions

    def bronze(self, payload: str) -> DataFrame:
        """Bronze rows of the feed that carries ``payload``."""
        if payload == "trip_update":
            return trip_update_entities(self.trip_updates, self.feed_files)
        return vehicle_entities(self.vehicle_positions, self.feed_files)

    def timetable(self) -> Timetable:
        return Timetable.from_tables(self)


class LandedFiles:
    """Feed snapshots landed as JSON documents under one folder, and timetables
    as folders of CSV files under another, with nothing stored as tables yet."""

    def __init__(self, spark: SparkSession, snapshots_root: str, timetables_root: str):
        self.spark = spark
        self.snapshots_root = snapshots_root
        self.timetables_root = timetables_root

    def bronze(self, payload: str) -> DataFrame:
        """Bronze rows of the feed that carries ``payload``."""
        feed_type = "trip_updates" if payload == "trip_update" else "vehicle_positions"
        return snapshot_entities(read_snapshots(self.spark, self.snapshots_root, feed_type), payload)

    def timetable(self) -> Timetable:
        return landed_timetable(self.spark, self.timetables_root)
