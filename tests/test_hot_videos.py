"""A video that has half of all rows doesn't end up in one task."""

import datetime as dt

from tests.test_reliability import history
from tests.test_video_reports import topic
from viewpulse.plans.trends import with_restored_durations

# Limits at which even small test tables count as skewed.
EARLY = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
}


def splits_joins(spark, query):
    """Whether the plan that ran split a partition of a join."""
    before = {key: spark.conf.get(key, None) for key in EARLY}
    try:
        for key, value in EARLY.items():
            spark.conf.set(key, value)
        result = query()
        result.collect()
        return "skew=true" in result._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_lost_durations_of_a_hot_video_are_split(spark):
    rows = [{"seq": n, "id": "hot" if n % 2 else f"v{n}", "timestamp": dt.datetime(2026, 3, 1), "title": f"{n * 7919}"}
            for n in range(6000)]
    stored, records = history(spark, rows), topic(spark, [(f"v{n}", "t", n, 1) for n in range(300)] + [("hot", "t", 1, 1)])
    assert splits_joins(spark, lambda: with_restored_durations(stored, records))
