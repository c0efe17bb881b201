"""Trends: equal to DuckDB on the test tables, and a few rows worked out by hand."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, duck_rows, spark_rows
from tests.test_reliability import history
from viewpulse import schemas
from viewpulse.plans import trends

CASES = {
    "engagement_velocity": (trends.engagement_velocity, trends.ENGAGEMENT_VELOCITY_SQL),
    "chart_runs": (trends.chart_runs, trends.CHART_RUNS_SQL),
    "history_duration_repair": (trends.history_duration_repair, trends.HISTORY_DURATION_REPAIR_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_oracle(spark, root, duck_for, name):
    query, sql = CASES[name]
    assert_same_rows(spark_rows(query(spark, root)), duck_rows(duck_for(root), sql))


def test_velocity_across_hours_and_without_time_between(spark):
    at = [dt.datetime(2026, 2, 1, 0), dt.datetime(2026, 2, 1, 2), dt.datetime(2026, 2, 1, 2), dt.datetime(2026, 2, 1, 3)]
    views = [100, 300, 290, 0]
    rows = history(spark, [{"seq": n, "id": "a", "timestamp": at[n], "view_count": views[n], "engagement_score": None if n == 1 else 5}
                           for n in (0, 1, 1, 2, 3)])
    found = sorted(tuple(r) for r in trends.velocity(rows).collect())
    assert found == [(1, "a", 0, 200, None, 100.0, None), (2, "a", 1, -10, None, None, None)]


def test_runs_join_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(trends, "POLL_BLOCK", 2)
    charts = ["ab", "ab", "", "ba", "a", "ab", "xab"]
    polls = spark.createDataFrame(
        [(n, "US", dt.datetime(2026, 3, 1, 0, n), 200, json.dumps({"items": [{"id": i} if i != "x" else {} for i in chart]}))
         for n, chart in enumerate(charts)], schemas.TRENDING_POLLS)
    found = trends.runs_on_chart(trends.numbered_charts(polls)).select("id", "first_poll_id", "last_poll_id", "polls", "best_position")
    assert sorted(tuple(r) for r in found.collect()) == [("a", 0, 6, 6, 1), ("b", 0, 3, 3, 1), ("b", 5, 6, 2, 2)]


def test_empty_tables(spark):
    assert trends.velocity(history(spark, [])).count() == 0
    assert trends.runs_on_chart(trends.numbered_charts(spark.createDataFrame([], schemas.TRENDING_POLLS))).count() == 0
    empty_topic = spark.createDataFrame([], schemas.TOPIC_RECORDS)
    kept = trends.with_restored_durations(history(spark, [{"seq": 1, "duration": 0}, {"seq": 2}]), empty_topic)
    assert sorted(kept.select("seq", "duration", F.col("restored").cast("int")).collect()) == [(1, 0, 0), (2, None, 0)]
