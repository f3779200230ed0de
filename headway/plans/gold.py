"""Gold: reliability scores per route or stop, day type and hour bucket."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.functions.scoring import as_of_column, delay_sums, with_published_metrics
from headway.operators.joins import attach_stops
from headway.settings import DEFAULT_AS_OF, DEFAULTS, Settings

BUCKET = ("day_type", "hour_bucket")

ROUTE_SCORE_COLUMNS = (
    "route_id",
    "day_type",
    "hour_bucket",
    "score_1_to_5",
    "pct_on_time",
    "avg_delay_minutes",
    "delay_stddev_minutes",
    "cancellation_rate",
    "sample_size",
    "last_updated",
)

STOP_SCORE_COLUMNS = (
    "stop_id",
    "stop_name",
    "stop_lat",
    "stop_lon",
    "day_type",
    "hour_bucket",
    "score_1_to_5",
    "pct_on_time",
    "avg_delay_minutes",
    "delay_stddev_minutes",
    "sample_size",
    "last_updated",
)


def delay_stats(events: DataFrame, key: str, settings: Settings = DEFAULTS) -> DataFrame:
    """The mergeable sums ``n, t, s, q`` per ``(key, day_type, hour_bucket)``.

    A grouped aggregate: Spark combines partial sums before the shuffle, so a
    route or stop holding a large share of all rows sends one partial row per
    task rather than its raw rows. A NULL key is a group of its own."""
    return events.groupBy(key, *BUCKET).agg(*delay_sums(F.col("delay_seconds"), settings))


def route_scores_from_stats(stats: DataFrame, as_of=DEFAULT_AS_OF, settings: Settings = DEFAULTS) -> DataFrame:
    published = with_published_metrics(stats, as_of_column(as_of), settings)
    # Cancellations are not observed in the feed; the column is kept for the
    # table's published shape.
    return published.withColumn("cancellation_rate", F.lit(0.0)).select(*ROUTE_SCORE_COLUMNS)


def stop_scores_from_stats(
    stats: DataFrame, stops: DataFrame, as_of=DEFAULT_AS_OF, settings: Settings = DEFAULTS
) -> DataFrame:
    published = with_published_metrics(stats, as_of_column(as_of), settings)
    return attach_stops(published, stops).select(*STOP_SCORE_COLUMNS)


def route_reliability(events: DataFrame, as_of=DEFAULT_AS_OF, settings: Settings = DEFAULTS) -> DataFrame:
    """The route table: one row per (route_id, day_type, hour_bucket).

    ``sample_size`` counts stop events, each poll's report included, so the
    sample sizes sum to the number of silver rows."""
    return route_scores_from_stats(delay_stats(events, "route_id", settings), as_of, settings)


def stop_reliability(
    events: DataFrame, stops: DataFrame, as_of=DEFAULT_AS_OF, settings: Settings = DEFAULTS
) -> DataFrame:
    """The stop table: scores per (stop_id, day_type, hour_bucket), labelled
    with the timetable's stop name and position after aggregation."""
    return stop_scores_from_stats(delay_stats(events, "stop_id", settings), stops, as_of, settings)
