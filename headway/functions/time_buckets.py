"""Day types and hour buckets of instants, in an explicit time zone.

Nothing here reads the session time zone: epoch seconds are turned into
local wall-clock seconds with ``from_utc_timestamp`` and split arithmetically.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from headway.settings import HOUR_BUCKETS, NIGHT

SECONDS_PER_DAY = 86400


def local_wall_seconds(epoch: Column, tz: str) -> Column:
    """Wall-clock time in ``tz`` of an epoch second, as seconds since
    1970-01-01 00:00 of that wall clock."""
    if tz.upper() in ("UTC", "Z", "+00:00", "GMT"):
        return epoch.cast("bigint")
    return F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(epoch), tz))


def local_hour(epoch: Column, tz: str) -> Column:
    return F.floor(F.pmod(local_wall_seconds(epoch, tz), F.lit(SECONDS_PER_DAY)) / 3600).cast("int")


def local_weekday(epoch: Column, tz: str) -> Column:
    """0 for Sunday through 6 for Saturday; 1970-01-01 was a Thursday."""
    days = F.floor(local_wall_seconds(epoch, tz) / SECONDS_PER_DAY)
    return F.pmod(days + 4, F.lit(7)).cast("int")


def _bucket_of(hour: int) -> str:
    for name, start, end in HOUR_BUCKETS:
        if start <= hour < end:
            return name
    return NIGHT


# Bucket of each hour 0-23, derived from HOUR_BUCKETS.
_BUCKET_BY_HOUR = [_bucket_of(h) for h in range(24)]
_DAY_TYPE_BY_WEEKDAY = ["sunday", "weekday", "weekday", "weekday", "weekday", "weekday", "saturday"]


def hour_bucket_of_hour(hour: Column) -> Column:
    """Maps an hour of day to its bucket; NULL and out-of-bucket hours give night.

    A single array lookup references ``hour`` once, so when a filter on the
    bucket is pushed below the projection that computes it, the (possibly
    long) expression behind ``hour`` is evaluated once per row."""
    table = F.array(*[F.lit(b) for b in _BUCKET_BY_HOUR])
    return F.coalesce(F.get(table, hour), F.lit(NIGHT))


def hour_bucket(epoch: Column, tz: str = "UTC") -> Column:
    return hour_bucket_of_hour(local_hour(epoch, tz))


def day_type_from_flags(saturday: Column, sunday: Column) -> Column:
    """Timetable day type: the calendar's Saturday flag wins over Sunday, and
    anything else, an unmatched service included, is a weekday."""
    return (
        F.when(saturday == 1, F.lit("saturday"))
        .when(sunday == 1, F.lit("sunday"))
        .otherwise(F.lit("weekday"))
    )


def local_day_type(epoch: Column, tz: str) -> Column:
    """Day type from the real local weekday, as the live views use."""
    table = F.array(*[F.lit(d) for d in _DAY_TYPE_BY_WEEKDAY])
    return F.coalesce(F.get(table, local_weekday(epoch, tz)), F.lit("weekday"))


def with_local_bucket(df, col: str, tz: str = "Europe/Dublin", prefix: str = ""):
    """Adds ``day_type`` and ``hour_bucket`` of the instants in ``col``."""
    epoch = F.col(col)
    return df.withColumn(prefix + "day_type", local_day_type(epoch, tz)).withColumn(
        prefix + "hour_bucket", hour_bucket(epoch, tz)
    )
