"""Single arrivals: a trip's stop on one service date, told apart from the many
polls that report it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway.operators.observations import plausible_delays
from headway.plans.gold import BUCKET, delay_stats
from headway.functions.scoring import pct_on_time, score_1_to_5
from headway.settings import DEFAULTS, Settings

ARRIVAL = ("trip_id", "stop_id", "service_date")

# Which of an arrival's reports counts: the latest poll's, then the greatest by these columns.
_LAST_FIRST = (
    "poll_time",
    "stop_sequence",
    "observed_arrival_unix",
    "delay_seconds",
    "scheduled_arrival_unix",
    "route_id",
    "day_type",
    "hour_bucket",
    "feed_timestamp",
)


def last_reports(events: DataFrame) -> DataFrame:
    """One row per arrival of stop events with their ``poll_time``: the last
    poll's report, and ``report_count``, the reports there were.

    NULL ids and dates are values of their own, and NULLs sort lowest. The
    greatest report is a grouped maximum, combined before the shuffle, so an
    arrival reported in very many polls sends one row per task."""
    last = F.max(F.struct(*_LAST_FIRST)).alias("last")
    grouped = events.groupBy(*ARRIVAL).agg(last, F.count(F.lit(1)).alias("report_count"))
    return grouped.select(
        *ARRIVAL,
        "last.route_id",
        "last.stop_sequence",
        "last.scheduled_arrival_unix",
        "last.observed_arrival_unix",
        "last.delay_seconds",
        "last.day_type",
        "last.hour_bucket",
        "last.feed_timestamp",
        "last.poll_time",
        "report_count",
    )


def delay_by_segment(arrivals: DataFrame) -> DataFrame:
    """Delay gained between neighbouring stops, per route and pair of stops:
    ``runs``, ``total_gain_seconds`` and ``mean_gain_seconds``.

    A trip's arrivals (see ``last_reports``) on one date are ordered by stop
    sequence, then stop; each and the next one are a run. Arrivals without a
    date, stop or sequence are left out. A window holds one trip's stops."""
    known = arrivals.dropna(subset=["service_date", "stop_id", "stop_sequence"])
    trip = Window.partitionBy("trip_id", "service_date").orderBy("stop_sequence", "stop_id")
    following = F.lead(F.struct("stop_id", "delay_seconds")).over(trip)
    runs = known.select("route_id", F.col("stop_id").alias("from_stop_id"), "delay_seconds", following.alias("next"))
    gain = F.col("next.delay_seconds").cast("bigint") - F.col("delay_seconds")
    return (
        runs.where("next IS NOT NULL")
        .groupBy("route_id", "from_stop_id", F.col("next.stop_id").alias("to_stop_id"))
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.sum(gain).alias("total_gain_seconds"),
            (F.sum(gain) / F.count(F.lit(1))).alias("mean_gain_seconds"),
        )
    )


def prediction_accuracy(observations: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """How far predicted delays were off, per route and by how many minutes
    (in steps of five) before the arrival's last report they were made.

    ``observations`` are stop observations with their ``poll_time``. Reports
    without a stop, date, poll or plausible delay are left out. An arrival's
    outcome is the greatest delay in its last poll, and every report of an earlier
    poll is a prediction. A window holds one arrival's reports."""
    reports = plausible_delays(observations, settings).dropna(subset=["stop_id", "service_date", "poll_time"])
    last = F.max(F.struct("poll_time", "delay_seconds")).over(Window.partitionBy(*ARRIVAL)).alias("last")
    ahead = F.col("last.poll_time") - F.col("poll_time")
    predictions = reports.select("route_id", "poll_time", "delay_seconds", last).where(ahead > 0)
    error = F.col("delay_seconds") - F.col("last.delay_seconds")
    return (
        predictions.select("route_id", (F.floor(ahead / 300) * 5).cast("int").alias("minutes_ahead"), error.alias("error"))
        .groupBy("route_id", "minutes_ahead")
        .agg(
            F.count(F.lit(1)).alias("predictions"),
            F.avg("error").alias("mean_error_seconds"),
            F.avg(F.abs("error")).alias("mean_abs_error_seconds"),
            F.count_if(F.abs("error") < 60).alias("within_minute"),
        )
    )


def event_weighted_scores(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Each route bucket's score and on-time share twice: over every poll's report
    (``poll_``) and over each arrival's last report only (``event_``), with the
    ``score_change``. A bucket without last reports has 0 of them and no score."""

    def scored(rows: DataFrame, kind: str) -> DataFrame:
        return delay_stats(rows, "route_id", settings).select(
            "route_id",
            *BUCKET,
            score_1_to_5(settings=settings).cast("double").alias(f"{kind}_score"),
            pct_on_time().alias(f"{kind}_pct_on_time"),
            F.col("n").alias(f"{kind}_rows"),
        )

    by_event = scored(last_reports(events), "event").withColumnsRenamed({c: f"_{c}" for c in ("route_id", *BUCKET)})
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ("route_id", *BUCKET)]
    return (
        scored(events, "poll")
        .join(by_event, same, "left")
        .select(
            "route_id",
            *BUCKET,
            "poll_score",
            "event_score",
            (F.col("event_score") - F.col("poll_score")).alias("score_change"),
            "poll_pct_on_time",
            "event_pct_on_time",
            "poll_rows",
            F.coalesce("event_rows", F.lit(0)).cast("bigint").alias("event_rows"),
        )
    )


def route_wait_times(arrivals: DataFrame) -> DataFrame:
    """How long riders who come at random wait for each route, per day type and
    hour bucket: by the gaps between arrivals as they happened (``actual_``) and
    as timetabled (``scheduled_``).

    A gap lies between two arrivals (see ``last_reports``) of one route at one stop
    and date, and counts for the later one. Long gaps weigh more, as more riders
    come in them: the mean wait is sum(gap^2) / (2 * sum(gap)), or NULL without
    gaps or when all are 0. Arrivals without a stop, date or timetabled time are
    left out. A window holds one route's arrivals at one stop on one date."""
    times = {"actual": F.col("scheduled_arrival_unix") + F.col("delay_seconds"), "scheduled": F.col("scheduled_arrival_unix")}
    stop = Window.partitionBy("route_id", "stop_id", "service_date")
    gaps = arrivals.dropna(subset=["stop_id", "service_date", "scheduled_arrival_unix"]).select(
        "route_id",
        *BUCKET,
        *[(time - F.lag(time).over(stop.orderBy(time, "trip_id"))).alias(kind) for kind, time in times.items()],
    )
    waits = [
        F.try_divide(F.sum(F.col(kind) * F.col(kind)), 2 * F.sum(kind)).cast("double").alias(f"{kind}_wait_seconds")
        for kind in times
    ]
    return (
        gaps.where("actual IS NOT NULL OR scheduled IS NOT NULL")
        .groupBy("route_id", *BUCKET)
        .agg(*[F.count(kind).alias(f"{kind}_gaps") for kind in times], *waits)
    )
