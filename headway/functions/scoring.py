"""Reliability metrics and the 1-to-5 score, computed from integer sums.

A group of ``n`` delays is summarised by four mergeable sums: ``n``, the
number ``t`` at most the on-time threshold, ``S`` the sum of delays and ``Q``
the sum of squared delays. Every published metric is derived from them with
integer (or exact decimal) arithmetic before a final division, so results do
not depend on summation order, partitioning or micro-batch boundaries.

With ``V = n*Q - S*S`` (exact):

* pct_on_time          = ((2000 t + n) div 2n) / 10, the share rounded half up to 0.1 %
* avg_delay_minutes    = sign(S) * ((10|S| + 3n) div 6n) / 100, never -0.0
* delay_stddev_minutes = floor(sqrt(V / (n(n-1))) / 60 * 100 + 0.5) / 100, NULL when n = 1
* score_1_to_5: points 4 if share >= 0.90, 3 if >= 0.75, 2 if >= 0.60,
  1 if >= 0.40, else 0; plus 0.5 when the deviation is under 3 minutes or
  0.25 when under 5; clamped to [1, 5] and rounded half up to a multiple of
  0.5; NULL below the minimum sample count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.settings import DEFAULTS, Settings

SUM_COLUMNS = ("n", "t", "s", "q")


def delay_sums(delay: Column, settings: Settings = DEFAULTS) -> list[Column]:
    """Aggregate expressions of the four sums, for ``groupBy(...).agg``.

    ``q`` is a decimal so that it cannot overflow however hot a group is."""
    d = delay.cast("bigint")
    return [
        F.count(F.lit(1)).alias("n"),
        F.count_if(delay <= settings.on_time_seconds).alias("t"),
        F.sum(d).alias("s"),
        F.sum((d * d).cast("decimal(20,0)")).alias("q"),
    ]


def _spread(n: str, s: str, q: str) -> str:
    """SQL text of n*Q - S*S as an exact decimal."""
    return (
        f"(CAST({n} AS DECIMAL(20,0)) * CAST({q} AS DECIMAL(38,0))"
        f" - CAST({s} AS DECIMAL(20,0)) * CAST({s} AS DECIMAL(20,0)))"
    )


def _pairs(n: str) -> str:
    """SQL text of n*(n-1) as an exact decimal."""
    return f"(CAST({n} AS DECIMAL(20,0)) * CAST({n} - 1 AS DECIMAL(20,0)))"


def pct_on_time(n: str = "n", t: str = "t") -> Column:
    return F.expr(f"CAST((2000 * {t} + {n}) div (2 * {n}) AS DOUBLE) / 10")


def avg_delay_minutes(n: str = "n", s: str = "s") -> Column:
    return F.expr(f"CAST(CAST(sign({s}) AS BIGINT) * ((10 * abs({s}) + 3 * {n}) div (6 * {n})) AS DOUBLE) / 100")


def delay_stddev_minutes(n: str = "n", s: str = "s", q: str = "q") -> Column:
    deviation = f"sqrt(CAST({_spread(n, s, q)} AS DOUBLE) / CAST({_pairs(n)} AS DOUBLE))"
    return F.expr(f"CASE WHEN {n} > 1 THEN floor({deviation} / 60 * 100 + 0.5) / 100 END")


def score_1_to_5(n: str = "n", t: str = "t", s: str = "s", q: str = "q", settings: Settings = DEFAULTS) -> Column:
    points = (
        f"CASE WHEN 10 * {t} >= 9 * {n} THEN 4 WHEN 4 * {t} >= 3 * {n} THEN 3"
        f" WHEN 5 * {t} >= 3 * {n} THEN 2 WHEN 5 * {t} >= 2 * {n} THEN 1 ELSE 0 END"
    )
    v, pairs = _spread(n, s, q), _pairs(n)
    bonus = f"CASE WHEN {v} < 32400 * {pairs} THEN 0.5 WHEN {v} < 90000 * {pairs} THEN 0.25 ELSE 0.0 END"
    clamped = f"least(greatest(CAST({points} AS DOUBLE) + CAST({bonus} AS DOUBLE), 1.0), 5.0)"
    return F.expr(f"CASE WHEN {n} >= {int(settings.min_samples)} THEN floor({clamped} * 2 + 0.5) / 2 END")


def with_published_metrics(stats: DataFrame, as_of: Column, settings: Settings = DEFAULTS) -> DataFrame:
    """Replaces the four sums of ``stats`` with the published metrics."""
    return (
        stats.withColumn("score_1_to_5", score_1_to_5(settings=settings).cast("double"))
        .withColumn("pct_on_time", pct_on_time())
        .withColumn("avg_delay_minutes", avg_delay_minutes())
        .withColumn("delay_stddev_minutes", delay_stddev_minutes().cast("double"))
        .withColumn("sample_size", F.col("n").cast("bigint"))
        .withColumn("last_updated", as_of)
        .drop(*SUM_COLUMNS)
    )


def as_of_column(as_of) -> Column:
    """The publication instant as a TIMESTAMP column, from epoch seconds or
    a timezone-aware ``datetime``; independent of the session zone."""
    if hasattr(as_of, "timestamp"):
        as_of = int(as_of.timestamp())
    return F.timestamp_seconds(F.lit(int(as_of)))
