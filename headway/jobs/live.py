"""Live jobs: the newest snapshot of each feed and the views built on it,
plus per-file feed summaries and local time buckets of poll instants."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.functions.text import integer_text
from headway.functions.time_buckets import with_local_bucket
from headway.jobs.scores import GOLD_ROUTE_RELIABILITY_SQL
from headway.jobs.scores import gold_route_reliability as route_table
from headway.jobs.scores import gold_stop_reliability as stop_table
from headway.operators import aggregates, live, ranking
from headway.settings import DEFAULTS
from headway.sources import feeds
from headway.sources.tables import LandedTables

DEFAULT_NOW = 1762158600  # 2025-11-03 08:30:00 UTC, the newest poll of the tables
LOCAL_TZ = DEFAULTS.local_tz

_INT = "'[+-]?[0-9]+'"


def _int_sql(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, {_INT}) THEN TRY_CAST({col} AS BIGINT) END"


def _epoch_sql(col: str) -> str:
    return f"CASE WHEN {_int_sql(col)} > 0 THEN {_int_sql(col)} END"


_NEWEST = """newest AS (
  SELECT feed_type, arg_max(file_path, poll_time) AS file_path, max(poll_time) AS poll_time,
         arg_max(header, poll_time) AS header
  FROM rt_feed_files GROUP BY feed_type)"""


def _local_bucket_sql(epoch: str) -> str:
    local = f"(to_timestamp({epoch}) AT TIME ZONE 'Europe/Dublin')"
    h = f"hour({local})"
    return f"""CASE WHEN dayofweek({local}) = 6 THEN 'saturday' WHEN dayofweek({local}) = 0 THEN 'sunday'
       ELSE 'weekday' END AS day_type,
  CASE WHEN {h} >= 7 AND {h} < 10 THEN 'am_peak' WHEN {h} >= 10 AND {h} < 16 THEN 'midday'
       WHEN {h} >= 16 AND {h} < 19 THEN 'pm_peak' WHEN {h} >= 19 AND {h} < 23 THEN 'evening'
       ELSE 'night' END AS hour_bucket"""


SNAPSHOT_INVENTORY_SQL = """
SELECT k.feed_type, coalesce(c.n, 0) AS file_count
FROM (VALUES ('trip_updates'), ('vehicle_positions')) k(feed_type)
LEFT JOIN (SELECT feed_type, count(*) AS n FROM rt_feed_files GROUP BY feed_type) c USING (feed_type)
"""

FEED_SUMMARY_SQL = f"""
SELECT f.file_path AS source_file, f.poll_time, {_int_sql('f.header.timestamp')} AS feed_timestamp,
  coalesce(c.n, 0) AS trip_update_entities
FROM rt_feed_files f LEFT JOIN (
  SELECT file_path, count(*) AS n FROM rt_trip_updates WHERE entity.trip_update IS NOT NULL GROUP BY file_path
) c ON f.file_path = c.file_path
WHERE f.feed_type = 'trip_updates'
"""

LATEST_SNAPSHOT_SQL = f"""
WITH {_NEWEST},
counts AS (
  SELECT file_path, count(*) AS n FROM (
    SELECT file_path FROM rt_trip_updates UNION ALL SELECT file_path FROM rt_vehicle_positions)
  GROUP BY file_path)
SELECT n.feed_type, n.file_path AS source_file, n.poll_time, {_int_sql('n.header.timestamp')} AS feed_timestamp,
  coalesce(c.n, 0) AS entity_count
FROM newest n LEFT JOIN counts c ON n.file_path = c.file_path
"""

LIVE_VEHICLES_SQL = f"""
WITH {_NEWEST}
SELECT v.entity.id AS entity_id, v.entity.vehicle.vehicle.id AS vehicle_id,
  v.entity.vehicle.trip.trip_id AS trip_id, v.entity.vehicle.trip.route_id AS route_id,
  v.entity.vehicle.position.latitude AS latitude, v.entity.vehicle.position.longitude AS longitude,
  v.entity.vehicle.position.bearing AS bearing, v.entity.vehicle.position.speed AS speed,
  {_epoch_sql('v.entity.vehicle.timestamp')} AS timestamp
FROM rt_vehicle_positions v
WHERE v.file_path = (SELECT file_path FROM newest WHERE feed_type = 'vehicle_positions')
  AND v.entity.vehicle IS NOT NULL
"""

_LIVE_TRIP_UPDATES_BODY = f"""
SELECT t.entity.id AS entity_id, t.entity.trip_update.trip.trip_id AS trip_id,
  t.entity.trip_update.trip.route_id AS route_id,
  list_transform(coalesce(t.entity.trip_update.stop_time_update, []), lambda u: struct_pack(
    stop_id := u.stop_id, stop_sequence := u.stop_sequence, arrival_delay_sec := u.arrival.delay,
    arrival_time := {_epoch_sql('u.arrival.time')}, departure_delay_sec := u.departure.delay,
    departure_time := {_epoch_sql('u.departure.time')})) AS stop_time_updates
FROM rt_trip_updates t
WHERE t.file_path = (SELECT file_path FROM newest WHERE feed_type = 'trip_updates')
  AND t.entity.trip_update IS NOT NULL
"""

LIVE_TRIP_UPDATES_SQL = f"WITH {_NEWEST} {_LIVE_TRIP_UPDATES_BODY}"

ARRIVALS_BOARD_SQL = f"""
WITH {_NEWEST}, lt AS ({_LIVE_TRIP_UPDATES_BODY}),
ft AS (SELECT coalesce((SELECT {_epoch_sql('header.timestamp')} FROM newest WHERE feed_type = 'trip_updates'),
                       {DEFAULT_NOW}) AS t),
c AS (SELECT u.stop_id AS stop_id, trip_id, route_id, coalesce(u.arrival_time, u.departure_time) AS predicted_time,
        coalesce(u.arrival_delay_sec, u.departure_delay_sec) AS delay_sec
      FROM (SELECT trip_id, route_id, unnest(stop_time_updates) AS u FROM lt) WHERE u.stop_id IS NOT NULL)
SELECT stop_id, CAST(row_number() OVER (PARTITION BY stop_id ORDER BY predicted_time ASC NULLS LAST,
    trip_id ASC NULLS LAST, route_id ASC NULLS LAST, delay_sec ASC NULLS LAST) AS INTEGER) AS position,
  trip_id, route_id, predicted_time, delay_sec
FROM c WHERE predicted_time IS NULL OR predicted_time >= (SELECT t FROM ft) - 60
"""

ARRIVALS_WITH_STATUS_SQL = f"""
WITH b AS ({ARRIVALS_BOARD_SQL})
SELECT *,
  CASE WHEN predicted_time IS NULL THEN NULL WHEN predicted_time - {DEFAULT_NOW} <= 30 THEN 'Due'
       WHEN (predicted_time - {DEFAULT_NOW} + 30) // 60 <= 1 THEN '1 min'
       ELSE CAST((predicted_time - {DEFAULT_NOW} + 30) // 60 AS VARCHAR) || ' min' END AS eta_label,
  CASE WHEN delay_sec IS NULL THEN NULL WHEN abs(delay_sec) < 60 THEN 'On time'
       WHEN delay_sec > 0 THEN CAST((abs(delay_sec) + 30) // 60 AS VARCHAR) || ' min late'
       ELSE CAST((abs(delay_sec) + 30) // 60 AS VARCHAR) || ' min early' END AS delay_label
FROM b
"""

NEXT_STOP_STATUS_SQL = """
WITH t AS (
  SELECT file_path, entity.id AS entity_id, entity.trip_update.trip AS trip,
    coalesce(len(entity.trip_update.stop_time_update), 0) > 0 AS has_updates,
    entity.trip_update.stop_time_update[1] AS u
  FROM rt_trip_updates WHERE entity.trip_update IS NOT NULL),
d AS (SELECT *, CASE WHEN has_updates THEN coalesce(u.arrival.delay, u.departure.delay) END AS delay_seconds FROM t)
SELECT file_path AS source_file, entity_id,
  CASE WHEN trip.route_id IS NULL OR trip.route_id = '' THEN 'UNKNOWN_ROUTE' ELSE trip.route_id END AS route_id,
  CASE WHEN trip.trip_id IS NULL OR trip.trip_id = '' THEN 'UNKNOWN_TRIP' ELSE trip.trip_id END AS trip_id,
  has_updates,
  CASE WHEN NOT has_updates OR u.stop_id IS NULL OR u.stop_id = '' THEN 'UNKNOWN_STOP' ELSE u.stop_id END
    AS next_stop_id,
  delay_seconds,
  CASE WHEN delay_seconds IS NULL THEN 'n/a' ELSE
    (CASE WHEN delay_seconds < 0 THEN '-' ELSE '' END) || CAST(abs(delay_seconds) // 60 AS VARCHAR) || 'm'
    || CAST(abs(delay_seconds) % 60 AS VARCHAR) || 's' END AS delay_text
FROM d
"""

LOCAL_TIME_BUCKETS_SQL = f"""
SELECT file_path, poll_time, {_local_bucket_sql('poll_time')} FROM rt_feed_files
"""

LIVE_VEHICLE_SCORES_SQL = f"""
WITH lv AS ({LIVE_VEHICLES_SQL}), gold AS ({GOLD_ROUTE_RELIABILITY_SQL})
SELECT lv.*, g.score_1_to_5, g.pct_on_time, g.avg_delay_minutes
FROM lv LEFT JOIN (SELECT * FROM gold WHERE day_type = 'weekday' AND hour_bucket = 'am_peak') g
  ON lv.route_id = g.route_id
WHERE lv.latitude IS NOT NULL AND lv.longitude IS NOT NULL
"""

ROUTE_TEXT_FILTER_SQL = f"""
WITH lv AS ({LIVE_VEHICLES_SQL}) SELECT * FROM lv WHERE contains(lower(route_id), '046')
"""

VEHICLE_MAP_VIEW_SQL = f"""
WITH s AS ({LIVE_VEHICLE_SCORES_SQL})
SELECT entity_id, vehicle_id, trip_id, route_id, latitude, longitude, bearing, speed, timestamp,
  'weekday' AS day_type, 'am_peak' AS hour_bucket, score_1_to_5, pct_on_time, avg_delay_minutes,
  CASE WHEN score_1_to_5 IS NULL THEN 'gray' WHEN score_1_to_5 >= 4 THEN 'green'
    WHEN score_1_to_5 >= 3 THEN 'lime' WHEN score_1_to_5 >= 2 THEN 'amber' ELSE 'red' END AS band,
  CASE WHEN score_1_to_5 IS NULL THEN 'No data' ELSE printf('%.1f', score_1_to_5) END AS label
FROM s
"""


def _newest_entities(tables: LandedTables, feed_type: str):
    """The newest file of a feed type and its entity rows. The file path is a
    literal, so the entity scan is pruned to that file's row groups."""
    newest = feeds.newest_file(tables.feed_files, feed_type)
    rows = tables.entities(feed_type)
    if newest is None:
        return None, rows.limit(0)
    return newest, rows.filter(F.col("file_path") == F.lit(newest["file_path"]))


def _feed_time(newest, now: int) -> int:
    """The newest file's header time, or ``now`` when it is missing or not positive."""
    text = newest["header"]["timestamp"] if newest is not None and newest["header"] is not None else None
    value = int(text) if text is not None and re.fullmatch("[+-]?[0-9]{1,19}", text) else 0
    return value if 0 < value < 1 << 63 else int(now)


def snapshot_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files per feed type, zero for a type with none."""
    return feeds.snapshot_inventory(LandedTables(spark, tables_dir).feed_files)


def feed_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trip-update file: feed time and entities carrying a trip update."""
    t = LandedTables(spark, tables_dir)
    return aggregates.feed_summary(t.feed_files, t.trip_updates)


def latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest whole snapshot of each feed type, by poll time."""
    t = LandedTables(spark, tables_dir)
    newest = feeds.newest_files(t.feed_files).collect()  # one row per feed type
    parts = []
    for row in newest:
        count = (
            t.entities(row["feed_type"])
            .filter(F.col("file_path") == F.lit(row["file_path"]))
            .agg(F.count(F.lit(1)).alias("entity_count"))
        )
        parts.append(
            count.select(
                F.lit(row["feed_type"]).alias("feed_type"),
                F.lit(row["file_path"]).alias("source_file"),
                F.lit(row["poll_time"]).cast("bigint").alias("poll_time"),
                integer_text(F.lit(row["header"]["timestamp"] if row["header"] else None).cast("string")).alias(
                    "feed_timestamp"
                ),
                "entity_count",
            )
        )
    if not parts:
        schema = "feed_type string, source_file string, poll_time bigint, feed_timestamp bigint, entity_count bigint"
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def live_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vehicle of the newest vehicle-positions snapshot."""
    _, rows = _newest_entities(LandedTables(spark, tables_dir), "vehicle_positions")
    return live.live_vehicles(rows)


def live_trip_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip of the newest trip-updates snapshot with its stop predictions."""
    _, rows = _newest_entities(LandedTables(spark, tables_dir), "trip_updates")
    return live.live_trip_updates(rows)


def arrivals_board(spark: SparkSession, tables_dir: str, now: int = DEFAULT_NOW, grace: int = 60) -> DataFrame:
    """Every stop's predicted arrivals from the newest trip-updates snapshot."""
    from dataclasses import replace

    newest, rows = _newest_entities(LandedTables(spark, tables_dir), "trip_updates")
    settings = replace(DEFAULTS, arrivals_grace_seconds=grace)
    candidates = live.upcoming_arrivals(live.live_trip_updates(rows), _feed_time(newest, now), settings)
    return live.arrivals_board(candidates)


def arrivals_with_status(spark: SparkSession, tables_dir: str, now: int = DEFAULT_NOW) -> DataFrame:
    """The arrivals boards with due-time and punctuality texts at ``now``."""
    return live.with_arrival_status(arrivals_board(spark, tables_dir, now), now)


def next_stop_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip update's route, trip, first listed stop and delay text."""
    return live.next_stop_status(LandedTables(spark, tables_dir).trip_updates)


def local_time_buckets(spark: SparkSession, tables_dir: str, tz: str = LOCAL_TZ) -> DataFrame:
    """Each feed file's poll instant as a local day type and hour bucket."""
    files = LandedTables(spark, tables_dir).feed_files.select("file_path", "poll_time")
    return with_local_bucket(files, "poll_time", tz)


def live_vehicle_scores(
    spark: SparkSession, tables_dir: str, day_type: str = "weekday", hour_bucket: str = "am_peak"
) -> DataFrame:
    """Every positioned live vehicle with its route's score in one bucket."""
    return live.vehicle_scores(live_vehicles(spark, tables_dir), route_table(spark, tables_dir), day_type, hour_bucket)


def route_text_filter(spark: SparkSession, tables_dir: str, text: str = " 046 ") -> DataFrame:
    """Live vehicles whose route id contains the typed text, ignoring case."""
    return ranking.filter_routes(live_vehicles(spark, tables_dir), text)


def vehicle_map_view(spark: SparkSession, tables_dir: str, text: str = "", tz: str = LOCAL_TZ) -> DataFrame:
    """The live map: positioned vehicles with their route's band for the local
    time bucket of the newest vehicle poll, optionally filtered by route text."""
    tables = LandedTables(spark, tables_dir)
    newest, rows = _newest_entities(tables, "vehicle_positions")
    poll = F.lit(int(newest["poll_time"]) if newest is not None else 0)
    from headway.functions.time_buckets import hour_bucket, local_day_type

    dt, hb = local_day_type(poll, tz), hour_bucket(poll, tz)
    scored = live.vehicle_scores(live.live_vehicles(rows), route_table(spark, tables_dir), dt, hb)
    view = ranking.with_score_band(ranking.filter_routes(scored, text))
    return view.select(
        *live.LIVE_VEHICLE_COLUMNS,
        dt.alias("day_type"),
        hb.alias("hour_bucket"),
        "score_1_to_5",
        "pct_on_time",
        "avg_delay_minutes",
        "band",
        "label",
    )


def stop_details(spark: SparkSession, tables_dir: str, now: int = DEFAULT_NOW) -> DataFrame:
    """Per scored stop: reliability profile, live arrivals and the feed time."""
    tables = LandedTables(spark, tables_dir)
    return _details(tables, stop_table(spark, tables_dir), arrivals_board(spark, tables_dir, now))


def _details(tables: LandedTables, stops: DataFrame, board: DataFrame) -> DataFrame:
    newest, _ = _newest_entities(tables, "trip_updates")
    header = newest["header"]["timestamp"] if newest is not None and newest["header"] is not None else None
    return live.stop_details(aggregates.stop_profiles(stops), board, integer_text(F.lit(header).cast("string")))


def stop_panel_view(spark: SparkSession, tables_dir: str, now: int = DEFAULT_NOW, tz: str = LOCAL_TZ) -> DataFrame:
    """The stop panel for every scored stop: its reliability in the current
    local bucket with band and label, its full profile, and its labelled live
    arrivals. The current moment is ``now``."""
    stops = stop_table(spark, tables_dir)
    current = ranking.with_score_band(live.stop_reliability_at(stops, now, tz)).filter(F.col("stop_id").isNotNull())
    current = current.groupBy("stop_id").agg(
        F.min(
            F.struct("stop_name", "stop_lat", "stop_lon", "day_type", "hour_bucket", "score_1_to_5", "pct_on_time",
                     "avg_delay_minutes", "band", "label")
        ).alias("c")
    )
    board = arrivals_board(spark, tables_dir, now)
    details = _details(LandedTables(spark, tables_dir), stops, board)
    labelled = live.with_arrival_status(board, now)
    item = F.struct("position", "trip_id", "route_id", "predicted_time", "delay_sec", "eta_label", "delay_label")
    boards = labelled.groupBy("stop_id").agg(F.sort_array(F.collect_list(item)).alias("labelled_arrivals"))
    return (
        details.join(current, "stop_id", "left")
        .join(boards, "stop_id", "left")
        .select(
            "stop_id",
            "stop_name",
            "stop_lat",
            "stop_lon",
            F.col("c.day_type").alias("day_type"),
            F.col("c.hour_bucket").alias("hour_bucket"),
            F.col("c.score_1_to_5").alias("score_1_to_5"),
            F.col("c.pct_on_time").alias("pct_on_time"),
            F.col("c.avg_delay_minutes").alias("avg_delay_minutes"),
            F.col("c.band").alias("band"),
            F.col("c.label").alias("label"),
            "reliability",
            "feed_timestamp",
            F.coalesce("labelled_arrivals", F.array()).alias("arrivals"),
        )
    )

