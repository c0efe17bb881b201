"""Refreshing stored facts: equal to DuckDB, a second run changes nothing, later loads still add."""

import datetime as dt

from tests.helpers import assert_same_rows, duck_rows, spark_rows
from tests.test_reliability import history
from viewpulse.plans.refresh import WAREHOUSE_REFRESH_SQL, refresh_facts, warehouse_refresh
from viewpulse.plans.warehouse import load_warehouse, stored_history
from viewpulse.session import scratch_path
from viewpulse.sources.warehouse import Warehouse


def test_matches_oracle(spark, root, duck_for):
    assert_same_rows(spark_rows(warehouse_refresh(spark, root)), duck_rows(duck_for(root), WAREHOUSE_REFRESH_SQL))


def test_refresh_replaces_the_facts_in_one_step(spark):
    wh = Warehouse(spark, scratch_path(spark, "refresh-test"))
    at = dt.datetime(2026, 2, 1)
    fact = {"id": "a", "platform": "p", "upload_date": "2026-01-01", "like_count": 1, "comment_count": 1}
    rows = [{**fact, "seq": n, "timestamp": at + dt.timedelta(hours=n), "view_count": views, "engagement_score": views}
            for n, views in enumerate([10, 30, 20, 0])]
    first = history(spark, rows[:1])
    load_warehouse(wh, stored_history(first))
    before = wh.read("fact_engagement")
    assert [r["updated"] for r in refresh_facts(wh, first).collect()] == [False]

    whole = history(spark, [*rows, {**fact, "id": "b", "seq": 9, "timestamp": at, "view_count": 5}])
    assert [r["updated"] for r in refresh_facts(wh, whole).collect()] == [True]
    assert [r["updated"] for r in refresh_facts(wh, whole).collect()] == [False]
    assert [r["view_count"] for r in before.collect()] == [10]  # a reader from before is not disturbed
    assert [r["view_count"] for r in wh.read("fact_engagement").collect()] == [20]

    load_warehouse(wh, stored_history(whole))
    load_warehouse(wh, stored_history(whole))
    facts = wh.read("fact_engagement").orderBy("fact_key").select("fact_key", "view_count")
    assert [tuple(r) for r in facts.collect()] == [(1, 20), (2, 5)]
