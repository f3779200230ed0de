"""Silver: cleaned stop events with scheduled and observed arrival times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.functions.time_buckets import day_type_from_flags, hour_bucket
from headway.functions.timetable import service_day_start
from headway.operators.joins import attach_service, attach_stop_times
from headway.operators.observations import split_reports, trip_reports
from headway.settings import DEFAULTS, Settings
from headway.sources.timetable import Timetable

STOP_EVENT_COLUMNS = (
    "route_id",
    "trip_id",
    "stop_id",
    "stop_sequence",
    "service_date",
    "scheduled_arrival_unix",
    "observed_arrival_unix",
    "delay_seconds",
    "day_type",
    "hour_bucket",
    "feed_timestamp",
)


def stop_events(
    bronze: DataFrame,
    timetable: Timetable,
    tz: str | None = None,
    settings: Settings = DEFAULTS,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """The silver table from bronze trip updates and one timetable snapshot,
    with the columns of ``bronze`` named in ``carry``.

    Implausible and missing delays are dropped first. Service days depend on the
    trip only, so they are joined before trip updates are split into stops. The scheduled arrival is midnight of the service date in
    ``tz`` plus the timetabled clock time; the observed arrival is the feed's own
    time, else the scheduled arrival plus the delay. Day type comes from the
    calendar flags and the hour bucket from the observed arrival's hour in ``tz``.
    Nothing is deduplicated: a stop reported in twenty polls counts twenty times."""
    return events_of_reports(trip_reports(bronze, carry, settings), timetable, tz, settings, carry)


def events_of_reports(
    reports: DataFrame,
    timetable: Timetable,
    tz: str | None = None,
    settings: Settings = DEFAULTS,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """``stop_events`` from the rows of ``trip_reports``."""
    tz = tz or settings.batch_tz
    with_days = attach_service(reports, timetable.trips(), timetable.calendar())
    observed = split_reports(with_days, ("saturday", "sunday", *carry))
    with_times = attach_stop_times(observed, timetable.stop_times())
    scheduled = service_day_start(F.col("service_date"), tz) + F.col("arrival_seconds")
    return (
        with_times.withColumn("scheduled_arrival_unix", scheduled.cast("bigint"))
        .withColumn(
            "observed_arrival_unix",
            F.coalesce(F.col("observed_time_unix"), F.col("scheduled_arrival_unix") + F.col("delay_seconds")),
        )
        .withColumn("day_type", day_type_from_flags(F.col("saturday"), F.col("sunday")))
        .withColumn("hour_bucket", hour_bucket(F.col("observed_arrival_unix"), tz))
        .select(*STOP_EVENT_COLUMNS, *carry)
    )
