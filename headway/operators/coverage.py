"""What the timetable promises against what was reported, and what a new
timetable changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.sources.timetable import WEEKDAYS, Timetable


def service_dates(calendar: DataFrame, first: str, last: str) -> DataFrame:
    """``service_id, service_date`` (``yyyyMMdd``) for every date from ``first``
    to ``last`` on which a service runs: its flag for the weekday is 1, and the
    date lies within the calendar row's own bounds. Each pair comes once."""
    days = F.explode(F.sequence(F.to_date(F.lit(first), "yyyyMMdd"), F.to_date(F.lit(last), "yyyyMMdd")))
    dated = calendar.select("*", days.alias("day")).withColumn("service_date", F.date_format("day", "yyyyMMdd"))
    runs = F.get(F.array(*WEEKDAYS), F.weekday("day")) == 1
    return (
        dated.where(runs & F.col("service_date").between(F.col("start_date"), F.col("end_date")))
        .select("service_id", "service_date")
        .distinct()
    )


def unreported_trips(timetable: Timetable, trip_updates: DataFrame, first: str, last: str) -> DataFrame:
    """Per timetabled route and service date: the trips scheduled, those that any
    trip update names with that date, and the share that never reported.

    Repeated timetable rows and reports count once. Reports shrink to distinct
    trips and dates before they are joined. A NULL route is a group of its own;
    trips without an id are left out. ``trip_updates`` holds feed entities."""
    runs = service_dates(timetable.calendar(), first, last)
    trips = timetable.trips().where("trip_id IS NOT NULL").select("route_id", "trip_id", "service_id")
    scheduled = trips.join(runs, "service_id").select("route_id", "trip_id", "service_date").distinct()
    trip = F.col("entity.trip_update.trip")
    reported = trip_updates.select(
        trip.getField("trip_id").alias("trip_id"),
        trip.getField("start_date").alias("service_date"),
        F.lit(True).alias("reported"),
    )
    reported = reported.where(F.col("service_date").between(first, last)).distinct()
    counted = (
        scheduled.join(reported, ["trip_id", "service_date"], "left")
        .groupBy("route_id", "service_date")
        .agg(F.count(F.lit(1)).alias("scheduled_trips"), F.count("reported").alias("reported_trips"))
    )
    missing = F.col("scheduled_trips") - F.col("reported_trips")
    return counted.withColumn("unreported_rate", missing / F.col("scheduled_trips"))


def _stops_by_sequence(timetable: Timetable) -> DataFrame:
    known = timetable.stop_times().where("trip_id IS NOT NULL AND stop_sequence IS NOT NULL")
    return known.groupBy("trip_id", "stop_sequence").agg(
        F.struct(F.min("arrival_seconds").alias("seconds"), F.min("stop_id").alias("stop_id")).alias("stop")
    )


def _routes_by_trip(timetable: Timetable) -> DataFrame:
    known = timetable.trips().where("trip_id IS NOT NULL")
    return known.groupBy("trip_id").agg(F.struct(F.min("route_id").alias("route_id")).alias("trip"))


def timetable_changes(older: Timetable, newer: Timetable) -> DataFrame:
    """Trips that the newer timetable adds, withdraws or changes: ``trip_id,
    route_id, change, retimed_stops, replaced_stops``.

    Stops are compared by their place in the trip, where a repeated place counts
    once with its least time and stop. A stop is retimed when both timetables
    give a time and they differ, and replaced when its place is in one of them
    only or names another stop. Both counts are NULL for whole trips that come or
    go; trips without any difference are left out."""
    before, after = F.col("old.stop"), F.col("new.stop")
    stops = _stops_by_sequence(older).alias("old").join(
        _stops_by_sequence(newer).alias("new"), ["trip_id", "stop_sequence"], "full"
    )
    retimed = before.getField("seconds") != after.getField("seconds")
    replaced = before.isNull() | after.isNull() | ~before.getField("stop_id").eqNullSafe(after.getField("stop_id"))
    differences = stops.groupBy("trip_id").agg(
        F.count_if(retimed).alias("retimed_stops"), F.count_if(replaced).alias("replaced_stops")
    )
    trips = _routes_by_trip(older).alias("old").join(_routes_by_trip(newer).alias("new"), "trip_id", "full")
    gone, come = F.col("new.trip").isNull(), F.col("old.trip").isNull()
    change = F.when(come, "added").when(gone, "withdrawn").otherwise("changed")
    route = F.when(gone, F.col("old.trip.route_id")).otherwise(F.col("new.trip.route_id"))
    compared = trips.select("trip_id", route.alias("route_id"), change.alias("change")).join(differences, "trip_id", "left")
    both = F.col("change") == "changed"
    return compared.where(~both | (F.col("retimed_stops") > 0) | (F.col("replaced_stops") > 0)).select(
        "trip_id",
        "route_id",
        "change",
        F.when(both, F.col("retimed_stops")).alias("retimed_stops"),
        F.when(both, F.col("replaced_stops")).alias("replaced_stops"),
    )
