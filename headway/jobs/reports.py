"""Report jobs over stop events and the reliability tables: distributions,
rankings, the sortable route table, filters, display bands, stop search,
stop profiles and the reliability of every stop at an instant."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


from headway.jobs.events import (
    POLLED_OBSERVATIONS_SQL,
    SILVER_STOP_EVENTS_SQL,
    polled_trip_updates,
    silver_stop_events,
)
from headway.jobs.scores import GOLD_ROUTE_RELIABILITY_SQL, GOLD_STOP_RELIABILITY_SQL
from headway.jobs.scores import gold_route_reliability as route_table
from headway.jobs.scores import gold_stop_reliability as stop_table
from headway.operators import aggregates, live, observations, ranking
from headway.session import fresh_folder
from headway.sinks.files import write_layer

DEFAULT_AT = 1762158600  # 2025-11-03 08:30:00 UTC

ROUTE_RANK_COLUMNS = (
    "position",
    "route_id",
    "day_type",
    "hour_bucket",
    "score_1_to_5",
    "pct_on_time",
    "avg_delay_minutes",
    "delay_stddev_minutes",
    "sample_size",
)
STOP_RANK_COLUMNS = (
    "position",
    "stop_id",
    "stop_name",
    "stop_lat",
    "stop_lon",
    "day_type",
    "hour_bucket",
    "score_1_to_5",
    "pct_on_time",
    "avg_delay_minutes",
    "sample_size",
)

_ROUTE = f"gold AS ({GOLD_ROUTE_RELIABILITY_SQL})"
_STOP = f"gold AS ({GOLD_STOP_RELIABILITY_SQL})"
_STOP_TIES = "stop_id ASC NULLS LAST, day_type, hour_bucket, stop_name ASC NULLS LAST, stop_lat ASC NULLS LAST, stop_lon ASC NULLS LAST"


def _rank_sql(gold: str, cols: str, order: str, k: int) -> str:
    return f"""
WITH {gold}, r AS (SELECT *, CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS position
                   FROM gold WHERE score_1_to_5 IS NOT NULL)
SELECT {cols} FROM r WHERE position <= {k}
"""


_ROUTE_COLS = ", ".join(ROUTE_RANK_COLUMNS)
_STOP_COLS = ", ".join(STOP_RANK_COLUMNS)

ROUTE_DELAY_PROFILE_SQL = f"""
WITH silver AS ({SILVER_STOP_EVENTS_SQL}),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY route_id, day_type, hour_bucket ORDER BY delay_seconds) AS place,
    count(*) OVER (PARTITION BY route_id, day_type, hour_bucket) AS n FROM silver)
SELECT route_id, day_type, hour_bucket, count(*) AS n, avg(delay_seconds) AS mean_delay,
  stddev_samp(delay_seconds) AS stddev_delay,
  max(delay_seconds) FILTER (WHERE place = (n + 1) // 2) AS p50,
  max(delay_seconds) FILTER (WHERE place = (9 * n + 9) // 10) AS p90,
  max(delay_seconds) FILTER (WHERE place = (19 * n + 19) // 20) AS p95
FROM placed GROUP BY route_id, day_type, hour_bucket
"""

IMPLAUSIBLE_DELAYS_SQL = f"""
WITH reports AS (
  SELECT *, delay_seconds <= -3600 AS early, delay_seconds >= 10800 AS late
  FROM ({POLLED_OBSERVATIONS_SQL}) WHERE delay_seconds IS NOT NULL)
SELECT route_id, trip_id, service_date, count(*) FILTER (WHERE early) AS too_early,
  count(*) FILTER (WHERE late) AS too_late, count(*) FILTER (WHERE NOT early AND NOT late) AS plausible,
  min(poll_time) FILTER (WHERE early OR late) AS first_poll, max(poll_time) FILTER (WHERE early OR late) AS last_poll
FROM reports GROUP BY route_id, trip_id, service_date HAVING count(*) FILTER (WHERE early OR late) > 0
"""

BUCKET_COUNTS_SQL = f"""
WITH silver AS ({SILVER_STOP_EVENTS_SQL})
SELECT day_type, hour_bucket, count(*) AS event_count FROM silver GROUP BY day_type, hour_bucket
"""

ROUTE_SCORE_DISTRIBUTION_SQL = f"""
WITH {_ROUTE} SELECT score_1_to_5, count(*) AS score_rows FROM gold
WHERE score_1_to_5 IS NOT NULL GROUP BY score_1_to_5
"""

STOP_SCORE_DISTRIBUTION_SQL = f"""
WITH {_STOP} SELECT score_1_to_5, count(*) AS score_rows FROM gold
WHERE score_1_to_5 IS NOT NULL GROUP BY score_1_to_5
"""

MOST_RELIABLE_ROUTES_SQL = _rank_sql(
    _ROUTE, _ROUTE_COLS, "score_1_to_5 DESC, pct_on_time DESC, route_id, day_type, hour_bucket", 10
)
LEAST_RELIABLE_ROUTES_SQL = _rank_sql(
    _ROUTE, _ROUTE_COLS, "score_1_to_5 ASC, pct_on_time ASC, route_id, day_type, hour_bucket", 10
)
TOP_ROUTES_BY_SCORE_SQL = _rank_sql(
    _ROUTE,
    "position, route_id, day_type, hour_bucket, score_1_to_5, pct_on_time, sample_size",
    "score_1_to_5 DESC, route_id, day_type, hour_bucket",
    5,
)
MOST_RELIABLE_STOPS_SQL = _rank_sql(_STOP, _STOP_COLS, f"score_1_to_5 DESC, pct_on_time DESC, {_STOP_TIES}", 10)
LEAST_RELIABLE_STOPS_SQL = _rank_sql(_STOP, _STOP_COLS, f"score_1_to_5 ASC, pct_on_time ASC, {_STOP_TIES}", 10)

RELIABILITY_TABLE_SQL = f"""
WITH {_ROUTE}
SELECT CAST(row_number() OVER (ORDER BY score_1_to_5 ASC NULLS LAST, route_id) AS INTEGER) AS position,
  route_id, day_type, hour_bucket, score_1_to_5, pct_on_time, avg_delay_minutes, delay_stddev_minutes, sample_size
FROM gold WHERE day_type = 'weekday' AND hour_bucket = 'am_peak'
"""

FILTER_ROUTE_SCORES_SQL = f"""
WITH {_ROUTE} SELECT * FROM gold WHERE route_id = '000_046' AND score_1_to_5 IS NOT NULL
"""

_BAND = """CASE WHEN score_1_to_5 IS NULL THEN 'gray' WHEN score_1_to_5 >= 4 THEN 'green'
  WHEN score_1_to_5 >= 3 THEN 'lime' WHEN score_1_to_5 >= 2 THEN 'amber' ELSE 'red' END AS band,
  CASE WHEN score_1_to_5 IS NULL THEN 'No data' ELSE printf('%.1f', score_1_to_5) END AS label"""

ROUTE_SCORE_BANDS_SQL = f"""
WITH {_ROUTE} SELECT route_id, day_type, hour_bucket, score_1_to_5, {_BAND} FROM gold
"""

STOP_SCORE_BANDS_SQL = f"""
WITH {_STOP} SELECT stop_id, stop_name, day_type, hour_bucket, score_1_to_5, {_BAND} FROM gold
"""

_FIRST_IDENTITY = """arg_min(struct_pack(stop_name := stop_name, stop_lat := stop_lat, stop_lon := stop_lon),
    struct_pack(a := stop_name IS NULL, b := stop_name, c := stop_lat IS NULL, d := stop_lat,
                e := stop_lon IS NULL, f := stop_lon))"""

SEARCH_STOPS_SQL = f"""
WITH {_STOP}, m AS (
  SELECT stop_id, {_FIRST_IDENTITY} AS i FROM gold
  WHERE stop_id IS NOT NULL AND stop_name IS NOT NULL AND contains(lower(stop_name), 'road')
  GROUP BY stop_id)
SELECT stop_id, i.stop_name AS stop_name, i.stop_lat AS stop_lat, i.stop_lon AS stop_lon
FROM m ORDER BY stop_id LIMIT 20
"""

STOP_PROFILES_SQL = f"""
WITH {_STOP}
SELECT stop_id, {_FIRST_IDENTITY}.stop_name AS stop_name,
  {_FIRST_IDENTITY}.stop_lat AS stop_lat, {_FIRST_IDENTITY}.stop_lon AS stop_lon,
  list(struct_pack(day_type := day_type, hour_bucket := hour_bucket, score_1_to_5 := score_1_to_5,
       pct_on_time := pct_on_time, avg_delay_minutes := avg_delay_minutes,
       delay_stddev_minutes := delay_stddev_minutes, sample_size := sample_size)
       ORDER BY day_type, hour_bucket, score_1_to_5 NULLS FIRST, pct_on_time NULLS FIRST,
       avg_delay_minutes NULLS FIRST, delay_stddev_minutes NULLS FIRST, sample_size NULLS FIRST) AS reliability
FROM gold GROUP BY stop_id
"""

STOP_RELIABILITY_AT_SQL = f"""
WITH {_STOP}, ids AS (SELECT DISTINCT stop_id, stop_name, stop_lat, stop_lon FROM gold),
b AS (SELECT DISTINCT stop_id, stop_name, stop_lat, stop_lon, score_1_to_5, pct_on_time, avg_delay_minutes,
        delay_stddev_minutes, sample_size FROM gold WHERE day_type = 'weekday' AND hour_bucket = 'am_peak')
SELECT ids.stop_id, ids.stop_name, ids.stop_lat, ids.stop_lon, 'weekday' AS day_type, 'am_peak' AS hour_bucket,
  b.score_1_to_5, b.pct_on_time, b.avg_delay_minutes, b.delay_stddev_minutes, b.sample_size
FROM ids LEFT JOIN b ON ids.stop_id IS NOT DISTINCT FROM b.stop_id AND ids.stop_name IS NOT DISTINCT FROM b.stop_name
  AND ids.stop_lat IS NOT DISTINCT FROM b.stop_lat AND ids.stop_lon IS NOT DISTINCT FROM b.stop_lon
"""


def delay_distribution(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Count, mean, spread and approximate percentiles of all stop-event delays."""
    return aggregates.delay_distribution(silver_stop_events(spark, tables_dir), accuracy)


def route_delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each route's delays in every day type and hour bucket."""
    return aggregates.route_delay_profile(silver_stop_events(spark, tables_dir))


def implausible_delays(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Trips with delays that scoring drops. The reports themselves are stored for
    review, with their source file, under ``implausible_reports``."""
    carried = ("poll_time", "source_file")
    reports = observations.stop_observations(polled_trip_updates(spark, tables_dir), carried)
    write_layer(observations.implausible_delays(reports), f"{output_root or fresh_folder(spark, 'review')}/implausible_reports")
    return observations.implausible_trips(reports)


def bucket_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop events per day type and hour bucket."""
    return aggregates.bucket_counts(silver_stop_events(spark, tables_dir))


def route_score_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many route rows received each score."""
    return aggregates.score_distribution(route_table(spark, tables_dir))


def stop_score_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many stop rows received each score."""
    return aggregates.score_distribution(stop_table(spark, tables_dir))


def most_reliable_routes(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most reliable route buckets by score, then on-time share."""
    return ranking.most_reliable(route_table(spark, tables_dir), k).select(*ROUTE_RANK_COLUMNS)


def least_reliable_routes(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k least reliable route buckets by score, then on-time share."""
    return ranking.least_reliable(route_table(spark, tables_dir), k).select(*ROUTE_RANK_COLUMNS)


def top_routes_by_score(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The scoring run's summary: the k best route buckets by score alone."""
    cols = ("position", "route_id", "day_type", "hour_bucket", "score_1_to_5", "pct_on_time", "sample_size")
    return ranking.top_by_score(route_table(spark, tables_dir), k).select(*cols)


def most_reliable_stops(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most reliable stop buckets by score, then on-time share."""
    return ranking.most_reliable(stop_table(spark, tables_dir), k, ranking.STOP_KEY).select(*STOP_RANK_COLUMNS)


def least_reliable_stops(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k least reliable stop buckets by score, then on-time share."""
    return ranking.least_reliable(stop_table(spark, tables_dir), k, ranking.STOP_KEY).select(*STOP_RANK_COLUMNS)


def reliability_table(
    spark: SparkSession,
    tables_dir: str,
    day_type: str = "weekday",
    hour_bucket: str = "am_peak",
    text: str = "",
    sort: str = "score_1_to_5",
    ascending: bool = True,
) -> DataFrame:
    """The sortable route table of one time bucket; unscored routes always last."""
    table = ranking.reliability_table(route_table(spark, tables_dir), day_type, hour_bucket, text, sort, ascending)
    return table.select(*ROUTE_RANK_COLUMNS)


def filter_route_scores(
    spark: SparkSession,
    tables_dir: str,
    route_id: str = "000_046",
    day_type: str = "",
    hour_bucket: str = "",
    confident_only: bool = True,
) -> DataFrame:
    """Route scores filtered by optional exact route, day type and hour bucket."""
    return ranking.filter_scores(route_table(spark, tables_dir), route_id, day_type, hour_bucket, confident_only)


def route_score_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display band and label of every route bucket."""
    bands = ranking.with_score_band(route_table(spark, tables_dir))
    return bands.select("route_id", "day_type", "hour_bucket", "score_1_to_5", "band", "label")


def stop_score_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display band and label of every stop bucket."""
    bands = ranking.with_score_band(stop_table(spark, tables_dir))
    return bands.select("stop_id", "stop_name", "day_type", "hour_bucket", "score_1_to_5", "band", "label")


def search_stops(spark: SparkSession, tables_dir: str, text: str = "road", limit: int = 20) -> DataFrame:
    """Scored stops whose name contains the text, ignoring case, each once."""
    return ranking.search_stops(stop_table(spark, tables_dir), text, limit)


def stop_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every scored stop's identity and its reliability rows across buckets."""
    return aggregates.stop_profiles(stop_table(spark, tables_dir))


def stop_reliability_at(spark: SparkSession, tables_dir: str, at: int = DEFAULT_AT, tz: str = "Europe/Dublin") -> DataFrame:
    """Every scored stop's reliability in the local bucket containing ``at``."""
    return live.stop_reliability_at(stop_table(spark, tables_dir), at, tz)


