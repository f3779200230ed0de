"""How well the feeds were collected, and whether vehicles bear out what trip
updates say."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.functions.text import integer_text
from headway.operators.arrivals import ARRIVAL
from headway.settings import DEFAULTS, Settings

EARTH_RADIUS_METRES = 6_371_000


def file_contents(*entities: DataFrame) -> DataFrame:
    """Per landed file with entities: their number and a fingerprint of their
    values, whatever their order.

    The fingerprint is the sum of two independent 64-bit hashes of each entity's
    JSON, which tells an absent field from one that is elsewhere. Sums combine
    before the shuffle, so a file sends one row per task."""
    rows = reduce(DataFrame.unionByName, [one.select("file_path", F.to_json("entity").alias("json")) for one in entities])
    hashes = [F.sum(F.xxhash64(F.lit(seed), "json").cast("decimal(20,0)")).alias(f"sum{seed}") for seed in (1, 2)]
    return rows.groupBy("file_path").agg(F.count(F.lit(1)).alias("entities"), F.struct(*hashes).alias("content"))


def feed_health(files: DataFrame, contents: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Per feed and UTC date of polling: how many files there are, how many polls
    are missing after them, the longest gap to a next file, and the files that
    landed late, are empty, or repeat the file before.

    ``contents`` comes from ``file_contents``. Neighbouring files are found
    within each date; between dates only each date's first and last file meet, so
    no task holds a feed's whole history."""
    interval = settings.poll_seconds

    def missing(gap: Column) -> Column:
        return F.greatest(F.floor(gap / interval) - 1, F.lit(0))

    def repeats(one: Column, before: Column) -> Column:
        same = (one["entities"] == before["entities"]) & (one["content"] == before["content"])
        return F.coalesce((one["entities"] > 0) & same, F.lit(False))

    late = F.unix_micros("landed_at") > (F.col("poll_time") + interval) * 1_000_000
    file = F.struct("poll_time", "file_path", F.coalesce("entities", F.lit(0)).alias("entities"), "content")
    dated = files.join(contents, "file_path", "left").select(
        "feed_type",
        F.date_from_unix_date(F.floor(F.col("poll_time") / 86400).cast("int")).alias("poll_date"),
        late.alias("late"),
        file.alias("file"),
    )
    day = Window.partitionBy("feed_type", "poll_date").orderBy("file.poll_time", "file.file_path")
    placed = dated.withColumns(
        {"gap": F.lead("file.poll_time").over(day) - F.col("file.poll_time"), "before": F.lag("file").over(day)}
    )
    days = placed.groupBy("feed_type", "poll_date").agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum(missing(F.col("gap"))), F.lit(0)).alias("missing"),
        F.max("gap").alias("longest"),
        F.count_if("late").alias("late_files"),
        F.count_if(F.col("file.entities") == 0).alias("empty_files"),
        F.count_if(repeats(F.col("file"), F.col("before"))).alias("stale"),
        F.sum("file.entities").alias("entities"),
        F.min_by("file", F.struct("file.poll_time", "file.file_path")).alias("first"),
        F.max_by("file", F.struct("file.poll_time", "file.file_path")).alias("last"),
    )
    feed = Window.partitionBy("feed_type").orderBy("poll_date")
    joined = days.withColumns(
        {"gap": F.lead("first.poll_time").over(feed) - F.col("last.poll_time"), "before": F.lag("last").over(feed)}
    )
    return joined.select(
        "feed_type",
        "poll_date",
        "files",
        (F.col("missing") + F.coalesce(missing(F.col("gap")), F.lit(0))).cast("bigint").alias("missing_polls"),
        F.greatest("longest", "gap").alias("longest_gap_seconds"),
        "late_files",
        "empty_files",
        (F.col("stale") + repeats(F.col("first"), F.col("before")).cast("bigint")).alias("stale_files"),
        "entities",
    )


def ghost_trips(
    files: DataFrame, trip_updates: DataFrame, vehicle_positions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Per route and service date: the trips that were predicted, and the ghosts
    among them, which no vehicle's position bore out in any poll.

    A report is one trip in one poll, and it is tracked when a vehicle of the same
    poll gives a position for that trip. Both sides shrink to distinct trips and
    polls before they meet. Polls without a file of vehicle positions can't be
    judged and are left out, as are rows of unknown files and reports without a
    trip or date. A NULL route is a group of its own."""
    polls = files.select("file_path", "feed_type", F.floor(F.col("poll_time") / settings.poll_seconds).alias("poll"))
    judged = polls.where("feed_type = 'vehicle_positions'").select("poll").distinct()
    trip, vehicle = F.col("entity.trip_update.trip"), F.col("entity.vehicle")
    reports = (
        trip_updates.select(
            "file_path",
            trip["route_id"].alias("route_id"),
            trip["trip_id"].alias("trip_id"),
            trip["start_date"].alias("service_date"),
        )
        .dropna(subset=["trip_id", "service_date"])
        .join(polls.join(judged, "poll", "left_semi").select("file_path", "poll"), "file_path")
        .select("route_id", "trip_id", "service_date", "poll")
        .distinct()
    )
    seen = (
        vehicle_positions.where(vehicle["position"]["latitude"].isNotNull() & vehicle["position"]["longitude"].isNotNull())
        .select("file_path", vehicle["trip"]["trip_id"].alias("trip_id"))
        .dropna(subset=["trip_id"])
        .join(polls.select("file_path", "poll"), "file_path")
        .select("trip_id", "poll", F.lit(True).alias("tracked"))
        .distinct()
    )
    trips = (
        reports.join(seen, ["trip_id", "poll"], "left")
        .groupBy("route_id", "service_date", "trip_id")
        .agg(F.count(F.lit(1)).alias("reports"), F.count("tracked").alias("tracked"))
    )
    return trips.groupBy("route_id", "service_date").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("tracked") == 0).alias("ghost_trips"),
        F.sum("reports").alias("reports"),
        F.sum("tracked").alias("tracked_reports"),
    )


def metres_between(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance of two points in degrees."""
    half = [F.sin(F.radians(one - other) / 2) for one, other in ((lat, other_lat), (lon, other_lon))]
    chord = half[0] * half[0] + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half[1] * half[1]
    return 2 * EARTH_RADIUS_METRES * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def gps_arrivals(
    observations: DataFrame, vehicle_positions: DataFrame, stops: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reported stop times against where the trip's vehicle really was: when it
    was first and last seen at the stop around that time, and by how much the
    report missed it (positive: reported too late).

    ``observations`` carry their ``poll_time``; the latest poll's time counts.
    Arrivals without a sighting give no row. Reports and positions meet by trip and
    by stretches of time as long as the search goes, not trip by trip alone. A stop
    with several listings is near when any of them is."""
    reach = settings.sighting_seconds
    known = observations.where("observed_time_unix > 0").dropna(subset=[*ARRIVAL, "poll_time"])
    last = F.max(F.struct("poll_time", "observed_time_unix"))
    arrivals = known.groupBy(*ARRIVAL).agg(last["observed_time_unix"].alias("reported_time"))
    stretch = F.floor(F.col("reported_time") / reach)
    placed = arrivals.join(stops.select("stop_id", "stop_lat", "stop_lon").dropna(), "stop_id").withColumn(
        "stretch", F.explode(F.sequence(stretch - 1, stretch + 1))
    )
    vehicle = F.col("entity.vehicle")
    sightings = (
        vehicle_positions.select(
            vehicle["trip"]["trip_id"].alias("trip_id"),
            integer_text(vehicle["timestamp"]).alias("seen"),
            vehicle["position"]["latitude"].alias("lat"),
            vehicle["position"]["longitude"].alias("lon"),
        )
        .dropna()
        .withColumn("stretch", F.floor(F.col("seen") / reach))
    )
    near = metres_between(F.col("lat"), F.col("lon"), F.col("stop_lat"), F.col("stop_lon")) <= settings.sighting_metres
    timely = F.abs(F.col("seen") - F.col("reported_time")) <= reach
    reported, first, last_seen = (F.col(name) for name in ("reported_time", "first_seen", "last_seen"))
    return (
        placed.join(sightings, ["trip_id", "stretch"])
        .where(timely & near)
        .groupBy(*ARRIVAL, "reported_time")
        .agg(F.min("seen").alias("first_seen"), F.max("seen").alias("last_seen"))
        .withColumn(
            "error_seconds",
            F.when(reported < first, reported - first).when(reported > last_seen, reported - last_seen).otherwise(F.lit(0)).cast("bigint"),
        )
    )
