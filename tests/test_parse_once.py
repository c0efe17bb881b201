"""Filters and joins on decoded fields use them as they are, without parsing the JSON again."""

import datetime as dt
import json

import pytest

from viewpulse import schemas
from viewpulse.plans.growth import snapshots_at_polls

T0 = dt.datetime(2026, 3, 1)


@pytest.fixture
def tables(spark):
    """A video polled every half hour that sends a message a minute after two of them; made up for the test."""
    polls = [(n, "US", T0 + dt.timedelta(minutes=30 * n), 200, json.dumps({"items": [{"id": "v"}]})) for n in range(12)]
    sent = [json.dumps({"id": "v", "title": "v", "view_count": n + 1,
                        "extraction_date": (T0 + dt.timedelta(minutes=180 * n + 1)).strftime("%Y-%m-%dT%H:%M:%S.%fZ")}) for n in range(2)]
    return (spark.createDataFrame(polls, schemas.TRENDING_POLLS),
            spark.createDataFrame([(0, n, T0, None, s.encode()) for n, s in enumerate(sent)], schemas.TOPIC_RECORDS))


def plan_of(df):
    return df._jdf.queryExecution().optimizedPlan().toString().splitlines()


@pytest.mark.parametrize("report", [snapshots_at_polls])
def test_no_filter_parses_json(tables, report):
    assert not [line for line in plan_of(report(*tables)) if " Filter " in f" {line.lstrip(' :+-')}" and "parseJson" in line]
