"""Single arrivals, timetable coverage, stored scores and landed files on
hand-made rows, and the laws that tie their results to the tables they come from."""

import os

import pytest
from pyspark.sql import functions as F

from headway import schemas
from headway.jobs import arrivals as arrival_jobs
from headway.jobs import events, reports
from headway.jobs.serving import StoredScores, served_answers
from headway.operators import arrivals, coverage
from headway.sinks.files import export_scores_csv, write_layer
from headway.sources.layers import read_layer, read_scores_csv
from headway.sources.timetable import Timetable
from headway.versions import MissingTableError, current_version

from .compare import spark_rows

EVENTS = "trip_id string, stop_id string, service_date string, stop_sequence int, delay_seconds int, poll_time bigint"


def stop_events(spark, rows):
    """Made-up stop events of one route; what isn't given is the same for all."""
    fixed = {"route_id": "'R'", "day_type": "'weekday'", "hour_bucket": "'midday'"}
    times = ("scheduled_arrival_unix", "observed_arrival_unix", "feed_timestamp")
    df = spark.createDataFrame(rows, EVENTS)
    return df.withColumns({k: F.expr(v) for k, v in fixed.items()} | {k: F.lit(5).cast("bigint") for k in times})


def test_the_last_poll_counts_whatever_its_place(spark):
    rows = [
        ("T", "A", "D", 1, 60, 360),
        ("T", "A", "D", 1, 900, 180),
        ("T", "A", "D", 1, 30, 360),
        ("T", "A", "D", None, 7000, 360),
        ("T", "A", None, 1, 5, None),
        ("T", "A", None, 1, 4, None),
        (None, None, None, None, 1, 180),
    ]
    found = {(r.trip_id, r.stop_id, r.service_date): (r.delay_seconds, r.poll_time, r.report_count) for r in arrivals.last_reports(stop_events(spark, rows)).collect()}
    assert found == {("T", "A", "D"): (60, 360, 4), ("T", "A", None): (5, None, 2), (None, None, None): (1, 180, 1)}


def test_gains_add_up_to_the_delay_between_first_and_last_stop(spark, sf001):
    rows = [("T", "A", "D", 1, 10, 1), ("T", "C", "D", 9, 100, 1), ("T", "B", "D", 4, 70, 1), ("T", "X", "D", None, 999, 1), ("T", "A", "E", 1, 5, 1)]
    found = {(r.from_stop_id, r.to_stop_id): (r.runs, r.total_gain_seconds) for r in arrivals.delay_by_segment(arrivals.last_reports(stop_events(spark, rows))).collect()}
    assert found == {("A", "B"): (1, 60), ("B", "C"): (1, 30)}

    kept = arrival_jobs.last_reports(spark, sf001).dropna(subset=["service_date", "stop_id", "stop_sequence"])
    ends = kept.groupBy("trip_id", "service_date").agg(
        F.max(F.struct("stop_sequence", "stop_id", "delay_seconds")).alias("last"),
        F.min(F.struct("stop_sequence", "stop_id", "delay_seconds")).alias("first"),
    )
    total = ends.agg(F.sum(F.col("last.delay_seconds") - F.col("first.delay_seconds"))).first()[0]
    assert arrival_jobs.delay_by_segment(spark, sf001).agg(F.sum("total_gain_seconds")).first()[0] == total


def test_reports_and_arrivals_are_all_counted(spark, sf001):
    silver = events.silver_stop_events(spark, sf001).count()
    last = arrival_jobs.last_reports(spark, sf001)
    assert last.agg(F.sum("report_count")).first()[0] == silver
    both = arrival_jobs.event_weighted_scores(spark, sf001).agg(F.sum("poll_rows"), F.sum("event_rows"), F.count_if(F.col("event_rows") > F.col("poll_rows"))).first()
    assert tuple(both) == (silver, last.count(), 0)


def test_predictions_are_held_against_the_last_poll(spark):
    rows = [("T", "A", "D", 1, 200, 0), ("T", "A", "D", 1, 50, 301), ("T", "A", "D", 1, 100, 600), ("T", "A", "D", 1, 90, 600), ("T", "A", "D", 1, 20000, 900)]
    found = arrivals.prediction_accuracy(stop_events(spark, rows)).orderBy("minutes_ahead").collect()
    assert [tuple(row) for row in found] == [("R", 0, 1, -50.0, 50.0, 1), ("R", 10, 1, 100.0, 100.0, 0)]


def timetable(spark, snapshot, trips, stop_times=(), services=()):
    """A made-up timetable snapshot of text rows."""
    return Timetable.at(
        snapshot,
        spark.createDataFrame([(snapshot, *row) for row in stop_times], "snapshot_id bigint, trip_id string, stop_id string, stop_sequence string, arrival_time string, departure_time string"),
        spark.createDataFrame([(snapshot, *row) for row in trips], "snapshot_id bigint, trip_id string, route_id string, service_id string"),
        spark.createDataFrame(
            [(snapshot, *row) for row in services],
            "snapshot_id bigint, service_id string, monday string, tuesday string, wednesday string, thursday string, friday string, saturday string, sunday string, start_date string, end_date string",
        ),
        spark.createDataFrame([(snapshot, "A", "Main Road", "1", "2")], "snapshot_id bigint, stop_id string, stop_name string, stop_lat string, stop_lon string"),
    )


def test_scheduled_trips_without_a_report(spark):
    week = ("1", "1", "1", "1", "1", "0", "0")
    planned = timetable(
        spark,
        1,
        [("T1", "R", "W"), ("T1", "R", "W"), ("T2", "R", "W"), ("T3", None, "W"), (None, "R", "W"), ("T4", "R", "EXTRA")],
        services=[("W", *week, "20251027", "20251028"), ("W", *week, "20251028", "20251231")],
    )
    updates = spark.createDataFrame(
        [("f", ("e", ((trip, "other", date), None))) for trip, date in [("T1", "20251028"), ("T1", "20251028"), ("T2", "2025-10-28"), ("T9", "20251028")]],
        "file_path string, entity struct<id: string, trip_update: struct<trip: struct<trip_id: string, route_id: string, start_date: string>, stop_time_update: array<int>>>",
    )
    found = {(r.route_id, r.service_date): (r.scheduled_trips, r.reported_trips, r.unreported_rate) for r in coverage.unreported_trips(planned, updates, "20251026", "20251028").collect()}
    assert found == {("R", "20251027"): (2, 0, 1.0), ("R", "20251028"): (2, 1, 0.5), (None, "20251027"): (1, 0, 1.0), (None, "20251028"): (1, 0, 1.0)}


def test_changes_between_two_timetables(spark):
    trips = [("same", "R", "W"), ("later", "R", "W"), ("other stop", "R", "W"), ("shorter", "R", "W")]
    stops = [(trip, "A", "1", "08:00:00", "") for trip, *_ in trips] + [("shorter", "B", "2", "08:05:00", ""), ("same", None, "3", "", ""), ("same", "C", "x", "09:00:00", "")]
    older = timetable(spark, 1, [*trips, ("gone", "Z", "W"), ("gone", "Y", "W")], stops)
    after = [("same", "A", "01", " 8:00:00", ""), ("same", "A", "1", "08:09:00", ""), ("same", None, "3", "", ""), ("later", "A", "1", "08:01:00", ""), ("other stop", "B", "1", "", ""), ("shorter", "A", "1", "08:00:00", "")]
    newer = timetable(spark, 2, [*trips, ("new", None, "W")], after)
    assert {tuple(row) for row in coverage.timetable_changes(older, newer).collect()} == {
        ("later", "R", "changed", 1, 0),
        ("other stop", "R", "changed", 0, 1),
        ("shorter", "R", "changed", 0, 1),
        ("gone", "Y", "withdrawn", None, None),
        ("new", None, "added", None, None),
    }


def test_readers_keep_the_old_table_until_the_new_one_is_complete(spark, scratch):
    path = os.path.join(scratch, "table")
    write_layer(spark.range(3), path)
    before = read_layer(spark, path)

    def fail(batches):
        raise ValueError("made up for the test")
        yield

    with pytest.raises(Exception, match="made up for the test"):
        write_layer(spark.range(5).mapInArrow(fail, "id long"), path)
    assert read_layer(spark, path).count() == 3
    write_layer(read_layer(spark, path).union(before), path)  # reads the table that it replaces
    assert (before.count(), read_layer(spark, path).count()) == (3, 6)
    for size in range(4):
        write_layer(spark.range(size), path)
    assert read_layer(spark, path).count() == 3
    assert len([name for name in os.listdir(os.path.dirname(current_version(spark, path))) if not name.startswith(".")]) == 3


def test_answers_need_their_stored_table(spark, scratch):
    stored = StoredScores(spark, scratch)
    with pytest.raises(MissingTableError):
        stored.search("road")
    # Made-up scores: a stop listed under two names, only one of which matches.
    routes = spark.createDataFrame([("R", "weekday", "night", 4.0, 90.0, 1.0, 1.0, 0.0, 30, None), ("Q", "weekday", "night", None, 90.0, 1.0, None, 0.0, 1, None)], schemas.ROUTE_SCORES)
    stops = spark.createDataFrame([("S", name, 1.0, 2.0, "weekday", "night", 4.0, 90.0, 1.0, 1.0, 30, None) for name in ("Main Road", "Quay")], schemas.STOP_SCORES)
    stored.publish(routes, stops)
    found = sorted((r.request, r.id, r.name, r.sample_size) for r in served_answers(stored).collect() if r.request != "scores")
    assert found == [("search", "S", "Main Road", None), ("stop", "S", "Main Road", 30), ("stop", "S", "Quay", 30)]
    assert [r.route_id for r in stored.routes(confident_only=True).collect()] == ["R"]


def test_csv_exports_tell_empty_text_from_null(spark, scratch):
    rows = [(route, "weekday", "night", None, 90.0, 1.0, None, 0.0, 1, None) for route in ("", None, "007")]
    df = spark.createDataFrame(rows, schemas.ROUTE_SCORES)
    export_scores_csv(df, os.path.join(scratch, "csv"))
    assert spark_rows(read_scores_csv(spark, os.path.join(scratch, "csv"))) == spark_rows(df)


def test_implausible_reports_are_stored_for_review(spark, sf001, scratch):
    trips = reports.implausible_delays(spark, sf001, output_root=scratch)
    stored = read_layer(spark, os.path.join(scratch, "implausible_reports"))
    assert stored.where("source_file IS NULL OR (delay_seconds > -3600 AND delay_seconds < 10800)").count() == 0
    assert trips.agg(F.sum(F.col("too_early") + F.col("too_late"))).first()[0] == stored.count() > 0
