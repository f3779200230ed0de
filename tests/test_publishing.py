"""Stored score tables, very large groups and strict text fields."""

import os

from pyspark.sql import functions as F

from headway.functions.scoring import with_published_metrics
from headway.functions.text import integer_text


def test_scores_of_four_billion_rows(spark):
    # Half of the delays are 0 s, half 120 s: mean 1 minute, deviation 1 minute.
    n = 4_000_000_000
    sums = spark.range(1).select(
        F.lit(n).alias("n"),
        F.lit(n).alias("t"),
        F.lit(60 * n).alias("s"),
        F.lit(7200 * n).cast("decimal(38,0)").alias("q"),
    )
    row = with_published_metrics(sums, F.lit(None)).first()
    assert (row["score_1_to_5"], row["pct_on_time"]) == (4.5, 100.0)
    assert (row["avg_delay_minutes"], row["delay_stddev_minutes"]) == (1.0, 1.0)


def test_a_number_with_a_line_end_is_no_number(spark):
    rows = spark.createDataFrame([("12",), ("12\n",), ("-3",), ("",)], "text string")
    assert [row[0] for row in rows.select(integer_text(F.col("text"))).collect()] == [12, None, -3, None]
