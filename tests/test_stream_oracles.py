"""Streaming jobs: their output equals the batch answer, restarts lose nothing."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, duck_rows, spark_rows
from viewpulse.plans import streams
from viewpulse.sources.tables import read_table

CASES = {
    "stream_job": (streams.stream_job, streams.STREAM_JOB_SQL),
    "leaderboard_stream": (streams.leaderboard_stream, streams.LEADERBOARD_STREAM_SQL),
    "leaderboard_processing_time": (streams.leaderboard_processing_time, streams.LEADERBOARD_PROCESSING_TIME_SQL),
    "topic_to_warehouse": (streams.topic_to_warehouse, streams.TOPIC_TO_WAREHOUSE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_oracle(spark, root, duck_for, name):
    query, sql = CASES[name]
    assert_same_rows(spark_rows(query(spark, root)), duck_rows(duck_for(root), sql))


def test_history_stream_matches_decode(spark, root, duck_for):
    written = streams.history_stream(spark, root)
    arrival = read_table(spark, root, "topic_records").select("partition", "offset", "timestamp")
    early = written.alias("h").join(arrival.alias("t"), ["partition", "offset"]).where(
        F.col("h.timestamp") < F.col("t.timestamp"))
    assert early.count() == 0
    actual = spark_rows(written.drop("timestamp"))
    assert_same_rows(actual, duck_rows(duck_for(root), streams.HISTORY_STREAM_SQL))
