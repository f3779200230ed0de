"""Dimension joins. The planner picks each join by size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_stop_times(obs: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Adds the timetabled ``arrival_seconds`` by trip and stop sequence,
    keeping unmatched observations. Repeated timetable keys multiply rows and a
    NULL sequence matches nothing.

    The trip alone is the join key, and its few stops are compared by sequence.
    So observations that were joined by trip before are not moved again, and
    unknown sequences need no partition of their own."""
    right = stop_times.filter(F.col("trip_id").isNotNull() & F.col("stop_sequence").isNotNull()).select(
        F.col("trip_id").alias("_st_trip_id"),
        F.col("stop_sequence").alias("_st_seq"),
        "arrival_seconds",
    )
    # Written as an equality, the sequence would become part of the key.
    same_stop = F.col("stop_sequence").between(F.col("_st_seq"), F.col("_st_seq"))
    cond = (F.col("trip_id") == F.col("_st_trip_id")) & same_stop
    return obs.join(right, cond, "left").drop("_st_trip_id", "_st_seq")


def service_days(trips: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per timetabled trip, its service's Saturday and Sunday flags (NULL when
    the service has no calendar row). Repeated trips or services repeat rows."""
    flags = calendar.select("service_id", "saturday", "sunday").filter(F.col("service_id").isNotNull())
    return (
        trips.filter(F.col("trip_id").isNotNull())
        .select("trip_id", "service_id")
        .join(flags, "service_id", "left")
        .select("trip_id", "saturday", "sunday")
    )


def attach_service(obs: DataFrame, trips: DataFrame, calendar: DataFrame) -> DataFrame:
    """Adds the calendar flags of each observation's trip, keeping unmatched rows.

    Equivalent to left-joining trips on ``trip_id`` and then the calendar on
    ``service_id``; the two small dimensions are joined to each other first so
    the large side is joined once."""
    return obs.join(service_days(trips, calendar), "trip_id", "left")


def attach_stops(scores: DataFrame, stops: DataFrame) -> DataFrame:
    """Adds stop name and position after aggregation. Unknown stops keep NULLs,
    a NULL stop id matches nothing, and a stop listed twice repeats its rows."""
    names = stops.filter(F.col("stop_id").isNotNull()).select("stop_id", "stop_name", "stop_lat", "stop_lon")
    return scores.join(names, "stop_id", "left")
