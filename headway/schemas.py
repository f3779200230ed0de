"""Declared schemas of every stored or exchanged table.

Nothing is inferred: inference costs an extra pass over the data and turns
ids such as ``007`` into numbers. 64-bit feed values are text, as the feed's
JSON mapping writes them; they are cast where they are used.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


STOP_TIME_EVENT = _struct(("delay", IntegerType()), ("time", StringType()))

STOP_TIME_UPDATE = _struct(
    ("stop_sequence", IntegerType()),
    ("stop_id", StringType()),
    ("arrival", STOP_TIME_EVENT),
    ("departure", STOP_TIME_EVENT),
)

TRIP_UPDATE = _struct(
    (
        "trip",
        _struct(
            ("trip_id", StringType()),
            ("route_id", StringType()),
            ("start_date", StringType()),
        ),
    ),
    ("stop_time_update", ArrayType(STOP_TIME_UPDATE, True)),
)

VEHICLE = _struct(
    ("trip", _struct(("trip_id", StringType()), ("route_id", StringType()))),
    ("vehicle", _struct(("id", StringType()))),
    (
        "position",
        _struct(
            ("latitude", DoubleType()),
            ("longitude", DoubleType()),
            ("bearing", DoubleType()),
            ("speed", DoubleType()),
        ),
    ),
    ("timestamp", StringType()),
)

HEADER = _struct(("timestamp", StringType()))

# A feed entity carries a trip update or a vehicle position, never both.
ENTITY = _struct(("id", StringType()), ("trip_update", TRIP_UPDATE), ("vehicle", VEHICLE))

# One landed snapshot document, as polled.
SNAPSHOT = _struct(("header", HEADER), ("entity", ArrayType(ENTITY, True)))

# A snapshot document that also carries its own identity, as appended in
# batches; the identity is otherwise taken from the landed path.
SNAPSHOT_RECORD = StructType(
    SNAPSHOT.fields
    + [StructField("feed_type", StringType(), True), StructField("run_timestamp", LongType(), True)]
)

FEED_FILES = _struct(
    ("file_path", StringType()),
    ("feed_type", StringType()),
    ("poll_time", LongType()),
    ("header", HEADER),
    ("landed_at", TimestampType()),
)

BRONZE_TRIP_UPDATES = _struct(
    ("feed_timestamp", StringType()),
    ("entity_id", StringType()),
    ("trip_update", TRIP_UPDATE),
    ("source_file", StringType()),
)

BRONZE_VEHICLE_POSITIONS = _struct(
    ("feed_timestamp", StringType()),
    ("entity_id", StringType()),
    ("vehicle", VEHICLE),
    ("source_file", StringType()),
)

STOP_EVENTS = _struct(
    ("route_id", StringType()),
    ("trip_id", StringType()),
    ("stop_id", StringType()),
    ("stop_sequence", IntegerType()),
    ("service_date", StringType()),
    ("scheduled_arrival_unix", LongType()),
    ("observed_arrival_unix", LongType()),
    ("delay_seconds", IntegerType()),
    ("day_type", StringType()),
    ("hour_bucket", StringType()),
    ("feed_timestamp", LongType()),
)

ROUTE_SCORES = _struct(
    ("route_id", StringType()),
    ("day_type", StringType()),
    ("hour_bucket", StringType()),
    ("score_1_to_5", DoubleType()),
    ("pct_on_time", DoubleType()),
    ("avg_delay_minutes", DoubleType()),
    ("delay_stddev_minutes", DoubleType()),
    ("cancellation_rate", DoubleType()),
    ("sample_size", LongType()),
    ("last_updated", TimestampType()),
)

STOP_SCORES = _struct(
    ("stop_id", StringType()),
    ("stop_name", StringType()),
    ("stop_lat", DoubleType()),
    ("stop_lon", DoubleType()),
    ("day_type", StringType()),
    ("hour_bucket", StringType()),
    ("score_1_to_5", DoubleType()),
    ("pct_on_time", DoubleType()),
    ("avg_delay_minutes", DoubleType()),
    ("delay_stddev_minutes", DoubleType()),
    ("sample_size", LongType()),
    ("last_updated", TimestampType()),
)

LIVE_STOP_TIME_UPDATE = _struct(
    ("stop_id", StringType()),
    ("stop_sequence", IntegerType()),
    ("arrival_delay_sec", IntegerType()),
    ("arrival_time", LongType()),
    ("departure_delay_sec", IntegerType()),
    ("departure_time", LongType()),
)

STAGE_COUNTS = _struct(
    ("stage", StringType()),
    ("row_count", LongType()),
    ("confident_rows", LongType()),
)

TIMETABLE_CHANGES = _struct(
    ("trip_id", StringType()),
    ("route_id", StringType()),
    ("change", StringType()),
    ("retimed_stops", LongType()),
    ("replaced_stops", LongType()),
)

TIMETABLE_LINES = _struct(
    ("snapshot_id", LongType()),
    ("member", StringType()),
    ("line_no", LongType()),
    ("line", StringType()),
)

__all__ = [
    "BRONZE_TRIP_UPDATES",
    "BRONZE_VEHICLE_POSITIONS",
    "ENTITY",
    "FEED_FILES",
    "HEADER",
    "LIVE_STOP_TIME_UPDATE",
    "ROUTE_SCORES",
    "SNAPSHOT",
    "SNAPSHOT_RECORD",
    "STAGE_COUNTS",
    "STOP_EVENTS",
    "STOP_SCORES",
    "TIMETABLE_CHANGES",
    "TIMETABLE_LINES",
    "TRIP_UPDATE",
    "VEHICLE",
]
