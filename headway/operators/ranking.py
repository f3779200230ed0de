"""Rankings, filters, search and display bands over score tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.functions.labels import score_band, score_label
from headway.functions.text import contains_text, needle

ROUTE_KEY = ("route_id", "day_type", "hour_bucket")
STOP_KEY = ("stop_id", "day_type", "hour_bucket", "stop_name", "stop_lat", "stop_lon")


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based ``position``.

    ``orderBy().limit()`` is planned as a per-partition top-k followed by a
    merge of at most ``k`` rows per partition; the position is then numbered
    over those ``k`` rows only."""
    best = df.orderBy(*order).limit(k)
    return best.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def _ranked(scores: DataFrame, descending: bool, keys, k: int, by_share: bool = True) -> DataFrame:
    score = F.col("score_1_to_5")
    share = F.col("pct_on_time")
    order = [score.desc() if descending else score.asc()]
    if by_share:
        order.append(share.desc() if descending else share.asc())
    order += [F.col(c).asc_nulls_last() for c in keys]
    return top_k(scores.filter(score.isNotNull()), order, k)


def most_reliable(scores: DataFrame, k: int = 10, keys=ROUTE_KEY) -> DataFrame:
    """Confident rows by score, then on-time share, both descending; the key breaks ties."""
    return _ranked(scores, True, keys, k)


def least_reliable(scores: DataFrame, k: int = 10, keys=ROUTE_KEY) -> DataFrame:
    """Confident rows by score, then on-time share, both ascending; the key breaks ties."""
    return _ranked(scores, False, keys, k)


def top_by_score(scores: DataFrame, k: int = 5, keys=ROUTE_KEY) -> DataFrame:
    """Confident rows by score alone, descending; the key breaks ties."""
    return _ranked(scores, True, keys, k, by_share=False)


def filter_scores(
    scores: DataFrame,
    route_id: str | None = None,
    day_type: str | None = None,
    hour_bucket: str | None = None,
    confident_only: bool = False,
) -> DataFrame:
    """Exact-match filters joined by AND; an empty or missing argument is ignored."""
    out = scores
    for col, value in (("route_id", route_id), ("day_type", day_type), ("hour_bucket", hour_bucket)):
        if value:
            out = out.filter(F.col(col) == F.lit(value))
    if confident_only:
        out = out.filter(F.col("score_1_to_5").isNotNull())
    return out


def filter_routes(df: DataFrame, text: str | None) -> DataFrame:
    """Rows whose ``route_id`` contains the trimmed text, ignoring case; empty
    text keeps every row, NULL routes included."""
    if not needle(text):
        return df
    return df.filter(contains_text(F.col("route_id"), text))


SORTABLE = ("route_id", "score_1_to_5", "pct_on_time", "avg_delay_minutes", "sample_size")


def reliability_table(
    scores: DataFrame,
    day_type: str = "weekday",
    hour_bucket: str = "am_peak",
    text: str = "",
    sort: str = "score_1_to_5",
    ascending: bool = True,
) -> DataFrame:
    """One time bucket of the route table, optionally filtered by route text,
    sorted on one column with NULLs last in both directions, then by route.

    The numbered rows are one bucket of the route table, at most one row per
    route, so numbering them in one window is bounded by the network size."""
    if sort not in SORTABLE:
        raise ValueError(f"sort must be one of {SORTABLE}")
    rows = filter_routes(filter_scores(scores, day_type=day_type, hour_bucket=hour_bucket), text)
    key = F.col(sort).asc_nulls_last() if ascending else F.col(sort).desc_nulls_last()
    order = [key, F.col("route_id").asc_nulls_last()]
    return rows.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def search_stops(stop_scores: DataFrame, text: str = "", limit: int | None = 20) -> DataFrame:
    """Scored stops whose name contains the text, ignoring case, each stop once
    with its first matching identity (NULLs last), the first ``limit`` by id; all
    of them, in no order, without a limit."""
    typed = needle(text)
    rows = stop_scores.filter(F.col("stop_id").isNotNull())
    if typed:
        rows = rows.filter(F.col("stop_name").isNotNull() & contains_text(F.col("stop_name"), typed))
    parts = []
    for c in ("stop_name", "stop_lat", "stop_lon"):
        parts += [F.col(c).isNull().alias(f"_{c}_null"), F.col(c)]
    first = rows.groupBy("stop_id").agg(F.min(F.struct(*parts)).alias("_id"))
    found = first.select("stop_id", "_id.stop_name", "_id.stop_lat", "_id.stop_lon")
    return found if limit is None else found.orderBy("stop_id").limit(limit)


def with_score_band(scores: DataFrame) -> DataFrame:
    """Adds the display ``band`` and ``label`` of ``score_1_to_5``."""
    score = F.col("score_1_to_5")
    return scores.withColumn("band", score_band(score)).withColumn("label", score_label(score))
