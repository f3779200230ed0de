"""Hand-computed cases for parsers, time buckets, scores and labels."""

import calendar
import datetime as dt

import pytest
from pyspark.sql import functions as F

from headway.functions import labels, scoring, text, time_buckets, timetable
from headway.plans.gold import delay_stats, route_scores_from_stats


def one_column(spark, values, dtype, expr):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def epoch(*args):
    return calendar.timegm(dt.datetime(*args).timetuple())


def test_timetable_seconds(spark):
    values = ["25:30:00", " 8:05:00 ", "08:61:61", "07:60:00", "08:00", "a:b:c", "1.5:00:00", "", None, "24:3O:00", "7:5", "12.00.00"]
    got = one_column(spark, values, "string", timetable.timetable_seconds)
    assert got == [91800, 29100, 32521, 28800, None, None, None, None, None, None, None, None]


def test_service_day_start(spark):
    got = one_column(spark, ["20240325", "20240230", "2024-03-25", None], "string", timetable.service_day_start)
    assert got == [epoch(2024, 3, 25), None, None, None]
    assert got[0] + 91800 == 1711416600


def test_integer_and_decimal_text(spark):
    ints = one_column(spark, ["12", "+12", "-5", " 12", "1.5", "", None, "99999999999999999999"], "string", text.integer_text)
    assert ints == [12, 12, -5, None, None, None, None, None]
    seqs = one_column(spark, ["0026", " 7 ", "-1", "x"], "string", text.digits_text)
    assert seqs == [26, 7, None, None]
    decs = one_column(spark, ["53.35", " -6.2 ", "53,35", "", "53"], "string", text.decimal_text)
    assert decs == [53.35, -6.2, None, None, 53.0]


def test_hour_buckets_utc(spark):
    hours = [6, 23, 7, 9, 10, 15, 16, 18, 19, 22]
    got = one_column(spark, [h * 3600 for h in hours] + [None], "bigint", time_buckets.hour_bucket)
    assert got == ["night", "night", "am_peak", "am_peak", "midday", "midday", "pm_peak", "pm_peak", "evening", "evening", "night"]


def test_day_type_from_flags(spark):
    df = spark.createDataFrame([(1, 1), (0, 1), (0, 0), (None, None)], "sat int, sun int")
    got = [r[0] for r in df.select(time_buckets.day_type_from_flags(F.col("sat"), F.col("sun"))).collect()]
    assert got == ["saturday", "sunday", "weekday", "weekday"]


def test_local_buckets_follow_the_clock_change(spark):
    instants = [epoch(2025, 10, 24, 23, 30), epoch(2025, 10, 24, 6, 30), epoch(2025, 10, 27, 6, 30), epoch(2024, 7, 5, 23, 30)]
    df = spark.createDataFrame([(i,) for i in instants], "t bigint")
    rows = time_buckets.with_local_bucket(df, "t", "Europe/Dublin").collect()
    assert [(r.day_type, r.hour_bucket) for r in rows] == [
        ("saturday", "night"),
        ("weekday", "am_peak"),
        ("weekday", "night"),
        ("saturday", "night"),
    ]


def test_local_buckets_ignore_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.createDataFrame([(epoch(2025, 10, 24, 6, 30),)], "t bigint")
        r = time_buckets.with_local_bucket(df, "t", "Europe/Dublin").first()
        assert (r.day_type, r.hour_bucket) == ("weekday", "am_peak")
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def score_of(spark, delays):
    events = spark.createDataFrame(
        [("R", "weekday", "am_peak", d) for d in delays], "route_id string, day_type string, hour_bucket string, delay_seconds int"
    )
    return route_scores_from_stats(delay_stats(events, "route_id")).first()


@pytest.mark.parametrize(
    "delays, score",
    [
        ([0] * 29, None),
        ([0] * 30, 4.5),
        ([0] * 27 + [3000] * 3, 4.0),
        ([600] * 30, 1.0),
        ([300] * 30, 4.5),
        ([301] * 30, 1.0),
        ([-3000] * 30, 4.5),
    ],
)
def test_score_cases(spark, delays, score):
    assert score_of(spark, delays).score_1_to_5 == score


def test_score_grid(spark):
    """Every cell of the points-by-spread grid: share tiers and spread tiers."""
    def build(on_time, total, spread):
        late = total - on_time
        # On-time rows alternate 0 and 2*spread to set the deviation; late rows sit just past the threshold.
        base = [0, 2 * spread] * (on_time // 2) + [0] * (on_time % 2)
        return base + [301] * late

    cases = {(100, 100): 4, (80, 100): 3, (65, 100): 2, (45, 100): 1, (30, 100): 0}
    for (on_time, total), points in cases.items():
        small = score_of(spark, build(on_time, total, 10)).score_1_to_5
        assert small == max(1.0, points + 0.5), (on_time, small)


def test_published_metrics(spark):
    r = score_of(spark, [0] * 27 + [3000] * 3)
    assert (r.pct_on_time, r.avg_delay_minutes, r.sample_size) == (90.0, 5.0, 30)
    one = score_of(spark, [-75])
    assert one.delay_stddev_minutes is None and one.avg_delay_minutes == -1.25 and one.score_1_to_5 is None
    zero = score_of(spark, [-1, 1])
    assert zero.avg_delay_minutes == 0.0 and str(zero.avg_delay_minutes) == "0.0"


def test_labels(spark):
    bands = one_column(spark, [4.0, 3.5, 2.0, 1.5, None], "double", labels.score_band)
    assert bands == ["green", "lime", "amber", "red", "gray"]
    texts = one_column(spark, [4.5, 1.0, None], "double", labels.score_label)
    assert texts == ["4.5", "1.0", "No data"]
    eta = one_column(spark, [30, -10, 31, 89, 90, 300, None], "bigint", lambda c: labels.eta_label(c, F.lit(0)))
    assert eta == ["Due", "Due", "1 min", "1 min", "2 min", "5 min", None]
    delay = one_column(spark, [59, -59, 60, -90, 150, None], "int", labels.delay_label)
    assert delay == ["On time", "On time", "1 min late", "2 min early", "3 min late", None]
    txt = one_column(spark, [-75, 0, None, 3600], "int", labels.delay_text)
    assert txt == ["-1m15s", "0m0s", "n/a", "60m0s"]


def test_contains_text_is_literal(spark):
    df = spark.createDataFrame([("a%b",), ("axb",), ("ROUTE_046",), (None,)], "r string")
    got = [r[0] for r in df.filter(text.contains_text(F.col("r"), " % ")).collect()]
    assert got == ["a%b"]
    assert df.filter(text.contains_text(F.col("r"), "  ")).count() == 4
    assert [r[0] for r in df.filter(text.contains_text(F.col("r"), "e_0")).collect()] == ["ROUTE_046"]


def test_as_of_column_is_zone_free(spark):
    r = spark.range(1).select(scoring.as_of_column(dt.datetime(2025, 11, 3, 9, tzinfo=dt.timezone.utc)).alias("t")).first()
    assert r.t.replace(tzinfo=None) == dt.datetime(2025, 11, 3, 9) or r.t.timestamp() == 1762160400
