"""Stop-level observations from bronze trip updates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.functions.text import integer_text
from headway.settings import DEFAULTS, Settings


def identified_observations(bronze: DataFrame) -> DataFrame:
    """Keeps trip updates whose trip has both a route id and a trip id (empty
    text counts as present)."""
    trip = F.col("trip_update.trip")
    return bronze.filter(trip.getField("route_id").isNotNull() & trip.getField("trip_id").isNotNull())


def _delay(update: Column) -> Column:
    """A stop-time update's delay at arrival, else at departure."""
    return F.coalesce(update["arrival"]["delay"], update["departure"]["delay"]).cast("int")


def _time(update: Column) -> Column:
    """A stop-time update's observed time at arrival, else at departure."""
    return integer_text(F.coalesce(update["arrival"]["time"], update["departure"]["time"]))


def _plausible(delay: Column, settings: Settings) -> Column:
    return (delay > settings.min_delay_exclusive) & (delay < settings.max_delay_exclusive)


def trip_reports(bronze: DataFrame, carry: tuple[str, ...] = (), settings: Settings = DEFAULTS) -> DataFrame:
    """One row per identified trip update with its plausible delays, each
    attribute of its stops in an array of its own: ``delays, stop_ids, sequences,
    times``. ``split_reports`` turns it into rows per stop.

    Joins by trip move this form, a fraction of the size of the nested payload
    and of one row per stop, and only the arrays that are read later."""
    kept = F.filter("trip_update.stop_time_update", lambda u: _plausible(_delay(u), settings))
    rows = identified_observations(bronze).select(
        integer_text(F.col("feed_timestamp")).alias("feed_timestamp"),
        F.col("trip_update.trip.route_id").alias("route_id"),
        F.col("trip_update.trip.trip_id").alias("trip_id"),
        F.col("trip_update.trip.start_date").alias("service_date"),
        kept.alias("kept"),
        *carry,
    )
    return rows.where(F.size("kept") > 0).select(
        "feed_timestamp",
        "route_id",
        "trip_id",
        "service_date",
        F.transform("kept", _delay).alias("delays"),
        F.col("kept.stop_id").alias("stop_ids"),
        F.transform("kept", lambda u: u["stop_sequence"].cast("int")).alias("sequences"),
        F.transform("kept", _time).alias("times"),
        *carry,
    )


def with_trip_reports(snapshots: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Snapshot documents with trip reports in their ``entity`` list instead of feed
    entities, so that a document that has to move takes half the room. See
    ``snapshot_reports`` for their rows."""
    trips = F.transform(
        "entity",
        lambda e: F.struct(
            e["trip_update"]["trip"].alias("trip"),
            F.filter(e["trip_update"]["stop_time_update"], lambda u: _plausible(_delay(u), settings)).alias("kept"),
        ),
    )
    identified = F.filter(
        trips, lambda t: t["trip"]["route_id"].isNotNull() & t["trip"]["trip_id"].isNotNull() & (F.size(t["kept"]) > 0)
    )
    reports = F.transform(
        identified,
        lambda t: F.struct(
            t["trip"]["route_id"].alias("route_id"),
            t["trip"]["trip_id"].alias("trip_id"),
            t["trip"]["start_date"].alias("service_date"),
            F.transform(t["kept"], _delay).alias("delays"),
            t["kept"]["stop_id"].alias("stop_ids"),
            F.transform(t["kept"], lambda u: u["stop_sequence"].cast("int")).alias("sequences"),
            F.transform(t["kept"], _time).alias("times"),
        ),
    )
    return snapshots.withColumn("entity", reports)


def snapshot_reports(snapshots: DataFrame) -> DataFrame:
    """The rows of ``trip_reports`` from documents ``with_trip_reports``."""
    feed_timestamp = integer_text(F.col("header.timestamp")).alias("feed_timestamp")
    return snapshots.select(feed_timestamp, F.explode("entity").alias("report")).select("feed_timestamp", "report.*")


def split_reports(reports: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """The rows of ``stop_observations`` from those of ``trip_reports``."""
    trip = ("feed_timestamp", "route_id", "trip_id", "service_date")
    rows = reports.select(*trip, "stop_ids", "sequences", "times", *carry, F.posexplode("delays").alias("_at", "delay_seconds"))
    return rows.select(
        *trip,
        F.get("stop_ids", F.col("_at")).alias("stop_id"),
        F.get("sequences", F.col("_at")).alias("stop_sequence"),
        "delay_seconds",
        F.get("times", F.col("_at")).alias("observed_time_unix"),
        *carry,
    )


def stop_observations(bronze: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per stop-time update of an identified trip.

    Delay and observed time each prefer the arrival and fall back to the
    departure, independently of each other. ``start_date`` becomes
    ``service_date`` unchanged. Columns: ``feed_timestamp, route_id, trip_id,
    service_date, stop_id, stop_sequence, delay_seconds, observed_time_unix``,
    then those of ``bronze`` named in ``carry``."""
    rows = identified_observations(bronze).select(
        integer_text(F.col("feed_timestamp")).alias("feed_timestamp"),
        F.col("trip_update.trip.route_id").alias("route_id"),
        F.col("trip_update.trip.trip_id").alias("trip_id"),
        F.col("trip_update.trip.start_date").alias("service_date"),
        F.explode("trip_update.stop_time_update").alias("u"),
        *carry,
    )
    return rows.select(
        "feed_timestamp",
        "route_id",
        "trip_id",
        "service_date",
        F.col("u.stop_id").alias("stop_id"),
        F.col("u.stop_sequence").cast("int").alias("stop_sequence"),
        _delay(F.col("u")).alias("delay_seconds"),
        _time(F.col("u")).alias("observed_time_unix"),
        *carry,
    )


def implausible_delays(df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """The reports that ``plausible_delays`` drops although they have a delay."""
    d = F.col("delay_seconds")
    return df.filter((d <= settings.min_delay_exclusive) | (d >= settings.max_delay_exclusive))


def implausible_trips(observations: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Per route, trip and service date with an implausible delay: how many reports
    were ``too_early``, ``too_late`` and ``plausible``, and the ``first_poll`` and
    ``last_poll`` of implausible ones. A trip without plausible reports was
    probably cancelled. ``observations`` carry their ``poll_time``."""
    d = F.col("delay_seconds")
    early, late = d <= settings.min_delay_exclusive, d >= settings.max_delay_exclusive
    return (
        observations.groupBy("route_id", "trip_id", "service_date")
        .agg(
            F.count_if(early).alias("too_early"),
            F.count_if(late).alias("too_late"),
            F.count_if(~early & ~late).alias("plausible"),
            F.min(F.when(early | late, F.col("poll_time"))).alias("first_poll"),
            F.max(F.when(early | late, F.col("poll_time"))).alias("last_poll"),
        )
        .where("too_early + too_late > 0")
    )


def plausible_delays(df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Keeps non-NULL delays strictly between the configured bounds."""
    return df.filter(_plausible(F.col("delay_seconds"), settings))
