"""Timetable clock times and service-day arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_HMS = r"^[0-9]+:[0-9]+:[0-9]+\z"


def timetable_seconds(col: Column) -> Column:
    """``H:M:S`` from the service day's start, in seconds, with no range check
    (``25:30:00`` is 91800, ``07:60:00`` is 28800). Surrounding spaces are
    ignored; anything but exactly three ASCII-digit parts is NULL."""
    trimmed = F.trim(col)
    parts = F.split(trimmed, ":")
    h = F.get(parts, 0).try_cast("bigint")
    m = F.get(parts, 1).try_cast("bigint")
    s = F.get(parts, 2).try_cast("bigint")
    total = F.try_add(F.try_add(F.try_multiply(h, F.lit(3600)), F.try_multiply(m, F.lit(60))), s)
    return F.when(trimmed.rlike(_HMS), total)


def service_day_start(service_date: Column, tz: str = "UTC") -> Column:
    """Epoch second of midnight in ``tz`` on a ``yyyyMMdd`` service date;
    NULL unless the text is exactly eight digits forming a real date."""
    day = F.when(service_date.rlike(r"^[0-9]{8}\z"), F.try_to_date(service_date, "yyyyMMdd"))
    midnight_utc = F.unix_date(day).cast("bigint") * 86400
    if tz.upper() in ("UTC", "Z", "+00:00", "GMT"):
        return midnight_utc
    return F.unix_seconds(F.to_utc_timestamp(F.timestamp_seconds(midnight_utc), tz))
