"""Plan shape: native expressions only, broadcast dimensions, pushed filters."""

import re

import pytest

from headway.jobs import arrivals, events, reports, scores

# Queries on stop events, each as a function of the session and the tables' folder.
ON_STOP_EVENTS = [
    reports.delay_distribution,
    events.silver_stop_events,
    events.polled_stop_events,
    arrivals.delay_by_segment,
    scores.gold_route_reliability,
    arrivals.route_wait_times,
    arrivals.last_reports,
    reports.route_delay_profile,
    scores.gold_stop_reliability,
    reports.stop_profiles,
    reports.stop_score_bands,
    reports.least_reliable_stops,
    reports.most_reliable_stops,
    reports.stop_score_distribution,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_plans_stay_on_the_jvm(spark, sf001):
    for df in (events.silver_stop_events(spark, sf001), scores.gold_route_reliability(spark, sf001), scores.gold_stop_reliability(spark, sf001)):
        text = df._jdf.queryExecution().optimizedPlan().toString() + plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_route_scores_shuffle_once_and_push_filters(spark, sf001):
    df = scores.gold_route_reliability(spark, sf001)
    df.collect()
    text = plan_text(df)
    final = text.split("== Initial Plan ==")[0]
    assert final.count("Exchange hashpartitioning") == 1
    assert "BroadcastHashJoin" in text
    assert "EqualTo(snapshot_id," in text


@pytest.mark.parametrize("query", ON_STOP_EVENTS, ids=lambda query: query.__name__)
def test_trip_updates_are_moved_before_they_are_split_into_stops(spark, sf001, query):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(query(spark, sf001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" in text and "Generate" in text
    assert not re.search(r"Exchange [^\n]*\n(?:[^\n]*[-+] (?:\*\(\d+\) )?(?:Project|Filter) [^\n]*\n)*[^\n]*[-+] (?:\*\(\d+\) )?Generate ", text)
