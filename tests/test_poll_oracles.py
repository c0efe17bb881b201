"""Ingest queries against independent DuckDB statements of the same result."""

import pytest

from tests.helpers import assert_same_rows, duck_rows, spark_rows
from viewpulse.plans import polls

CASES = {
    "ingest_job": (polls.ingest_job, polls.INGEST_JOB_SQL),
    "ingest_defaults_report": (polls.ingest_defaults_report, polls.INGEST_DEFAULTS_REPORT_SQL),
    "poll_health_report": (polls.poll_health_report, polls.POLL_HEALTH_REPORT_SQL),
    "poll_to_history": (polls.poll_to_history, polls.POLL_TO_HISTORY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_oracle(spark, root, duck_for, name):
    query, sql = CASES[name]
    assert_same_rows(spark_rows(query(spark, root)), duck_rows(duck_for(root), sql))
