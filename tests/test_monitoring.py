"""Feed health, ghost trips, sightings and waits on rows made up for the tests."""

import datetime as dt

from headway.operators import arrivals, monitoring

FILES = "file_path string, feed_type string, poll_time bigint, landed_at timestamp"
UPDATES = "file_path string, entity struct<id string, trip_update struct<trip struct<trip_id string, route_id string, start_date string>>>"
VEHICLES = (
    "file_path string, entity struct<id string, vehicle struct<trip struct<trip_id string>, "
    "position struct<latitude double, longitude double>, timestamp string>>"
)
DAY = 86400 * 20000


def landed(poll, after=5, feed="trip_updates"):
    return (f"{feed}/{poll}", feed, poll, dt.datetime.fromtimestamp(poll + after, dt.timezone.utc))


def update(poll, trip, route="R", date="D"):
    return (f"trip_updates/{poll}", ("1", ((trip, route, date),)))


def vehicle(poll, trip, lat=53.0, lon=-6.0, seen="0"):
    return (f"vehicle_positions/{poll}", ("1", ((trip,), (lat, lon), seen)))


def test_health_of_a_feed_over_midnight(spark):
    polls = [DAY - 360, DAY - 180, DAY, DAY + 900, DAY + 1080]
    files = spark.createDataFrame([landed(poll, 181 if poll == DAY else 180) for poll in polls], FILES)
    rows = [update(DAY - 180, "A"), update(DAY - 180, "A"), update(DAY - 180, "B")]
    rows += [update(DAY, "B"), update(DAY, "A"), update(DAY, "A")]  # the same in another order
    rows += [update(DAY + 900, "A"), update(DAY + 900, "B"), update(DAY + 900, "B")]  # not equally often
    found = monitoring.feed_health(files, monitoring.file_contents(spark.createDataFrame(rows, UPDATES)))
    by_date = [tuple(row)[2:] for row in found.orderBy("poll_date").collect()]
    assert by_date == [(2, 0, 180, 0, 1, 0, 3), (3, 4, 900, 1, 1, 1, 6)]


def test_an_outage_counts_on_the_date_it_began(spark):
    files = spark.createDataFrame([landed(DAY - 180), landed(DAY + 86400)], FILES)
    none = monitoring.file_contents(spark.createDataFrame([], UPDATES))
    found = monitoring.feed_health(files, none).orderBy("poll_date").collect()
    assert [(row.missing_polls, row.longest_gap_seconds, row.stale_files) for row in found] == [(480, 86580, 0), (0, None, 0)]


def test_fields_that_move_are_no_repeat(spark):
    kind = "file_path string, entity struct<arrival int, departure int>"
    contents = monitoring.file_contents(spark.createDataFrame([("a", (5, None)), ("b", (None, 5)), ("c", (5, None))], kind))
    found = {row.file_path: row.content for row in contents.collect()}
    assert found["a"] == found["c"] != found["b"]


def test_ghost_trips_are_never_tracked(spark):
    files = [landed(360), landed(540), landed(720)] + [landed(poll, feed="vehicle_positions") for poll in (365, 540)]
    rows = [update(360, "A"), update(360, "A"), update(540, "A"), update(540, "B"), update(720, "C"), update(360, None)]
    rows += [update(540, "N", None), update(999, "A")]
    seen = [vehicle(365, "A"), vehicle(365, "A"), vehicle(540, "B", None), vehicle(540, None)]
    found = monitoring.ghost_trips(
        spark.createDataFrame(files, FILES), spark.createDataFrame(rows, UPDATES), spark.createDataFrame(seen, VEHICLES)
    )
    assert {tuple(row) for row in found.collect()} == {("R", "D", 2, 1, 3, 1), (None, "D", 1, 1, 1, 0)}


def test_sightings_at_the_stop(spark):
    reports = [("T", "S", "D", 5000, 1), ("T", "S", "D", 9000, 2), ("T", "S", "D", 0, 3), ("U", "S", "D", 9000, 1), ("T", "X", "D", 9000, 1)]
    observed = spark.createDataFrame(reports, "trip_id string, stop_id string, service_date string, observed_time_unix bigint, poll_time bigint")
    stops = spark.createDataFrame([("S", 10.0, 10.0), ("S", 53.0, -6.0), ("X", None, 1.0)], "stop_id string, stop_lat double, stop_lon double")
    near, far = 53.0 + 199 / 111_194.9, 53.0 + 201 / 111_194.9
    seen = [vehicle(1, "T", near, seen="8100"), vehicle(1, "T", seen="8700"), vehicle(1, "T", far, seen="8999"), vehicle(1, "T", seen="8099")]
    found = monitoring.gps_arrivals(observed, spark.createDataFrame(seen, VEHICLES), stops)
    assert [tuple(row) for row in found.collect()] == [("T", "S", "D", 9000, 8100, 8700, 300)]


def test_bunched_vehicles_lengthen_waits(spark):
    def arrival(trip, scheduled, delay, stop="S"):
        return ("R", trip, stop, "D", scheduled, delay, "weekday", "midday")

    kind = (
        "route_id string, trip_id string, stop_id string, service_date string, scheduled_arrival_unix bigint, "
        "delay_seconds int, day_type string, hour_bucket string"
    )
    rows = [arrival("A", 0, 0), arrival("B", 600, 600), arrival("C", 1200, 0), arrival("D", None, 0), arrival("E", 0, 0, None)]
    assert [tuple(row) for row in arrivals.route_wait_times(spark.createDataFrame(rows, kind)).collect()] == [
        ("R", "weekday", "midday", 2, 2, 600.0, 300.0)
    ]
