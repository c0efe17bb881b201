"""Physical plans: no Python in the hot path, pruned scans, pushed filters."""

import pytest

from viewpulse.plans import history, reports, warehouse

QUERIES = [
           history.most_viewed_by_period,
           history.explore_history_filtered, warehouse.integrity_audit, reports.top_videos]


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_no_python_evaluation(spark, query):
    text = plan(query(spark, _root()))
    assert "PythonUDF" not in text and "EvalPython" not in text


def test_scan_level_filters_reach_parquet(spark):
    from pyspark.sql import functions as F
    from viewpulse.sources.tables import read_table
    df = read_table(spark, _root(), "history_rows").where(F.col("timestamp") >= F.lit("2026-02-10"))
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp" in plan(df)


def test_top_k_is_not_a_full_sort(spark):
    assert "TakeOrderedAndProject" in plan(reports.top_videos(spark, _root()))


def _root():
    from tests.helpers import scale_root
    return scale_root("sf0.01")
