"""Answers from stored score tables, without a look at feeds or history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway import schemas
from headway.jobs.scores import GOLD_ROUTE_RELIABILITY_SQL, GOLD_STOP_RELIABILITY_SQL, gold_route_reliability, gold_stop_reliability
from headway.operators.ranking import filter_scores, search_stops
from headway.session import fresh_folder
from headway.sinks.files import write_layer
from headway.sources.layers import read_published

_METRICS = ("day_type", "hour_bucket", "score_1_to_5", "pct_on_time", "avg_delay_minutes", "delay_stddev_minutes", "sample_size")

SERVED_ANSWERS_SQL = f"""
WITH routes AS ({GOLD_ROUTE_RELIABILITY_SQL}), stops AS ({GOLD_STOP_RELIABILITY_SQL}),
found AS (
  SELECT stop_id, arg_min(stop_name, struct_pack(name := stop_name, a := stop_lat IS NULL, b := stop_lat,
    c := stop_lon IS NULL, d := stop_lon)) AS stop_name
  FROM stops WHERE stop_id IS NOT NULL AND contains(lower(stop_name), 'road') GROUP BY stop_id)
SELECT 'scores' AS request, route_id AS id, NULL AS name, {', '.join(_METRICS)} FROM routes WHERE score_1_to_5 IS NOT NULL
UNION ALL SELECT 'search', stop_id, stop_name, NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM found
UNION ALL SELECT 'stop', stop_id, stop_name, {', '.join(_METRICS)} FROM stops WHERE stop_id IN (SELECT stop_id FROM found)
"""


class StoredScores:
    """The published route and stop scores under one folder. Every answer reads
    the current version of the table it needs; a table that was never published
    is a ``MissingTableError``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def publish(self, routes: DataFrame, stops: DataFrame) -> None:
        """Store both tables; readers keep the old ones until each is complete."""
        write_layer(routes, f"{self.root}/route_reliability")
        write_layer(stops, f"{self.root}/stop_reliability")

    def routes(self, route_id: str = "", day_type: str = "", hour_bucket: str = "", confident_only: bool = False) -> DataFrame:
        """Route scores, filtered by what is given."""
        stored = read_published(self.spark, f"{self.root}/route_reliability", schemas.ROUTE_SCORES)
        return filter_scores(stored, route_id, day_type, hour_bucket, confident_only)

    def stops(self) -> DataFrame:
        return read_published(self.spark, f"{self.root}/stop_reliability", schemas.STOP_SCORES)

    def search(self, text: str, limit: int | None = 20) -> DataFrame:
        """Stops whose name contains the text."""
        return search_stops(self.stops(), text, limit)

    def of_stops(self, wanted: DataFrame) -> DataFrame:
        """All score rows of the stops in ``wanted`` (``stop_id``)."""
        return self.stops().join(wanted.select("stop_id"), "stop_id", "left_semi")


def served_answers(stored: StoredScores, text: str = "road") -> DataFrame:
    """Three requests in one table, told apart by ``request``: all confident route
    ``scores``, a ``search`` for stops, and every score row of each ``stop`` found."""

    def answer(rows: DataFrame, request: str, key: str, name: str | None, metrics: bool = True) -> DataFrame:
        kinds = {field.name: field.dataType for field in schemas.ROUTE_SCORES}
        return rows.select(
            F.lit(request).alias("request"),
            F.col(key).alias("id"),
            (F.col(name) if name else F.lit(None).cast("string")).alias("name"),
            *[(F.col(c) if metrics else F.lit(None).cast(kinds[c])).alias(c) for c in _METRICS],
        )

    found = stored.search(text, limit=None)
    return (
        answer(stored.routes(confident_only=True), "scores", "route_id", None)
        .unionByName(answer(found, "search", "stop_id", "stop_name", metrics=False))
        .unionByName(answer(stored.of_stops(found), "stop", "stop_id", "stop_name"))
    )


def serve_stored_scores(spark: SparkSession, tables_dir: str, text: str = "road", output_root: str | None = None) -> DataFrame:
    """Store both score tables once, then answer from the stored tables only."""
    stored = StoredScores(spark, output_root or fresh_folder(spark, "scores"))
    stored.publish(gold_route_reliability(spark, tables_dir), gold_stop_reliability(spark, tables_dir))
    return served_answers(stored, text)
