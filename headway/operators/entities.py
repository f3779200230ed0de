"""Bronze: one row per feed entity, payload untouched, with its source file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _bronze(entities: DataFrame, files: DataFrame, payload: str, carry: tuple[str, ...] = ()) -> DataFrame:
    headers = files.select(
        F.col("file_path").alias("_file"), F.col("header").getField("timestamp").alias("feed_timestamp"), *carry
    )
    joined = entities.join(headers, F.col("file_path") == F.col("_file"), "left")
    return joined.select(
        "feed_timestamp",
        F.col("entity.id").alias("entity_id"),
        F.col("entity").getField(payload).alias(payload),
        F.col("file_path").alias("source_file"),
        *carry,
    )


def trip_update_entities(entities: DataFrame, files: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Bronze trip updates from landed entity rows and their files:
    ``feed_timestamp, entity_id, trip_update, source_file``, then the columns of
    ``files`` named in ``carry``. Nothing is cleaned."""
    return _bronze(entities, files, "trip_update", carry)


def vehicle_entities(entities: DataFrame, files: DataFrame) -> DataFrame:
    """Bronze vehicle positions: ``feed_timestamp, entity_id, vehicle, source_file``."""
    return _bronze(entities, files, "vehicle")


def snapshot_entities(snapshots: DataFrame, payload: str) -> DataFrame:
    """Bronze rows from snapshot documents (see ``read_snapshots``): one row
    per element of ``entity``; a document without entities gives none."""
    exploded = snapshots.select(
        F.col("header").getField("timestamp").alias("feed_timestamp"),
        F.explode("entity").alias("e"),
        "source_file",
    )
    return exploded.select(
        "feed_timestamp",
        F.col("e.id").alias("entity_id"),
        F.col("e").getField(payload).alias(payload),
        "source_file",
    )
