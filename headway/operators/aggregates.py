"""Aggregates over stop events, score tables and feed files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RELIABILITY_FIELDS = (
    "day_type",
    "hour_bucket",
    "score_1_to_5",
    "pct_on_time",
    "avg_delay_minutes",
    "delay_stddev_minutes",
    "sample_size",
)


def delay_distribution(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Global profile of ``delay_seconds``: ``n, mean_delay, stddev_delay`` (sample,
    NULL below two rows) and approximate ``p50, p90, p95`` at ``accuracy``.

    One pass; the percentile sketch merges partial results, so no row is
    moved to a single task."""
    d = F.col("delay_seconds")
    pct = F.percentile_approx(d, [0.5, 0.9, 0.95], accuracy)
    stats = events.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(d).alias("mean_delay"),
        F.stddev_samp(d).alias("stddev_delay"),
        pct.alias("p"),
    )
    return stats.select(
        "n",
        "mean_delay",
        "stddev_delay",
        F.get("p", 0).cast("int").alias("p50"),
        F.get("p", 1).cast("int").alias("p90"),
        F.get("p", 2).cast("int").alias("p95"),
    )


def route_delay_profile(events: DataFrame) -> DataFrame:
    """``n, mean_delay, stddev_delay, p50, p90, p95`` of ``delay_seconds`` per
    route, day type and hour bucket.

    Percentiles are exact: plausible delays have some 14,000 different values, so
    a group's counts by value stay small however many rows it has."""
    d = F.col("delay_seconds")
    shares = {"p50": 0.5, "p90": 0.9, "p95": 0.95}
    return events.groupBy("route_id", "day_type", "hour_bucket").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(d).alias("mean_delay"),
        F.stddev_samp(d).alias("stddev_delay"),
        *[
            F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY delay_seconds)").cast("int").alias(name)
            for name, share in shares.items()
        ],
    )


def bucket_counts(events: DataFrame) -> DataFrame:
    """Stop events per (day_type, hour_bucket) that occurs, ordered by both."""
    return (
        events.groupBy("day_type", "hour_bucket")
        .agg(F.count(F.lit(1)).alias("event_count"))
        .orderBy("day_type", "hour_bucket")
    )


def score_distribution(scores: DataFrame) -> DataFrame:
    """Rows per non-NULL score, ascending."""
    return (
        scores.filter(F.col("score_1_to_5").isNotNull())
        .groupBy("score_1_to_5")
        .agg(F.count(F.lit(1)).alias("score_rows"))
        .orderBy("score_1_to_5")
    )


def feed_summary(files: DataFrame, entities: DataFrame) -> DataFrame:
    """Per trip-update file: its feed time and how many of its entities carry
    a trip update (0 for a file without any). Entities are counted per file
    before the join, so the join sees one row per file."""
    from headway.sources.feeds import header_timestamp

    counts = (
        entities.filter(F.col("entity.trip_update").isNotNull())
        .groupBy("file_path")
        .agg(F.count(F.lit(1)).alias("trip_update_entities"))
    )
    return (
        files.filter(F.col("feed_type") == "trip_updates")
        .join(counts, "file_path", "left")
        .select(
            F.col("file_path").alias("source_file"),
            "poll_time",
            header_timestamp(F.col("header")).alias("feed_timestamp"),
            F.coalesce("trip_update_entities", F.lit(0)).cast("bigint").alias("trip_update_entities"),
        )
    )


def _first_identity(*cols: str):
    """The (stop_name, stop_lat, stop_lon) that sorts first with NULLs last,
    as one ``min`` over a struct of (is_null, value) pairs."""
    parts = []
    for c in cols:
        parts += [F.col(c).isNull().alias(f"_{c}_null"), F.col(c)]
    return F.min(F.struct(*parts))


def stop_profiles(stop_scores: DataFrame) -> DataFrame:
    """Per stop id (NULL included): its identity once and ``reliability``, the
    list of its rows sorted by day type, hour bucket and then the remaining
    fields (NULLs first). A stop has at most one row per bucket and listing,
    so every list is small."""
    grouped = stop_scores.groupBy("stop_id").agg(
        _first_identity("stop_name", "stop_lat", "stop_lon").alias("_id"),
        F.sort_array(F.collect_list(F.struct(*RELIABILITY_FIELDS))).alias("reliability"),
    )
    return grouped.select(
        "stop_id",
        F.col("_id.stop_name").alias("stop_name"),
        F.col("_id.stop_lat").alias("stop_lat"),
        F.col("_id.stop_lon").alias("stop_lon"),
        "reliability",
    )
