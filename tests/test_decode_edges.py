"""Decoding, scoring and quarantine on small hand-built messages."""

import datetime as dt
import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from viewpulse import schemas
from viewpulse.functions.dates import parse_upload_date
from viewpulse.functions.durations import duration_seconds
from viewpulse.operators.decode import decode_messages

ARRIVAL = dt.datetime(2026, 3, 1, 12, 0, 0)


def message(**fields):
    base = {"id": "v1", "title": "A title", "platform": "youtube", "view_count": 0,
            "like_count": 0, "dislike_count": 0, "comment_count": 0, "country": "US",
            "locality": "Unknown", "upload_date": "2026-01-05", "duration": "PT1M",
            "extraction_date": "2026-03-01T11:59:59.000001Z"}
    base.update(fields)
    return json.dumps(base)


def records(spark, values):
    rows = [(0, i, ARRIVAL, None, None if v is None else v.encode("utf-8"))
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, schemas.TOPIC_RECORDS)


def decoded(spark, values):
    return [r.asDict() for r in decode_messages(records(spark, values)).orderBy("offset").collect()]


def test_score_ignores_dislikes(spark):
    row = decoded(spark, [message(view_count=1000, like_count=10, comment_count=1,
                                  dislike_count=99)])[0]
    assert row["engagement_score"] == 1160


def test_null_counters_score_100(spark):
    row = decoded(spark, [message(view_count=None, like_count=None, comment_count=None)])[0]
    assert (row["view_count"], row["like_count"], row["comment_count"]) == (0, 0, 0)
    assert row["engagement_score"] == 100


def test_overflowing_score_is_null(spark):
    row = decoded(spark, [message(view_count=9223372036854775807)])[0]
    assert row["view_count"] == 9223372036854775807
    assert row["engagement_score"] is None


def test_fields_need_their_json_type(spark):
    # Made-up message with a numeric id, a list platform and a text counter.
    row = decoded(spark, [message(id=123, platform=["youtube"], view_count="500", Title="x")])[0]
    assert row["id"] is None and row["platform"] is None
    assert row["view_count"] == 0
    assert row["title"] == "A title"


@pytest.mark.parametrize("value", ["{oops", "", None, "[1, 2, 3]", '"just text"'])
def test_undecodable_records_are_kept_with_null_fields(spark, value):
    row = decoded(spark, [value])[0]
    assert row["id"] is None and row["title"] is None and row["event_time"] is None
    assert row["engagement_score"] == 100


@pytest.mark.parametrize("text,seconds", [
    ("PT4M13S", 253), ("PT1H", 3600), ("P1DT2H", 93600), ("PT0S", 0), ("P0D", 0),
    ("253", 253), ("junk", None), ("PT", None), ("P", None), ("P1W", None), ("PT1.5S", None),
    (None, None)])
def test_duration_seconds(spark, text, seconds):
    got = spark.createDataFrame([(text,)], "d string").select(
        duration_seconds(F.col("d")).alias("s")).first()["s"]
    assert got == seconds


def test_numeric_duration(spark):
    assert decoded(spark, [message(duration=253)])[0]["duration"] == 253


@pytest.mark.parametrize("text,day", [
    ("2024-01-05", dt.date(2024, 1, 5)), ("2024-01-05T10:00:00Z", dt.date(2024, 1, 5)),
    ("01/05/2024", dt.date(2024, 1, 5)), ("2024-02-30", None), ("", None), ("not-a-date", None),
    ("2024-1-5", None), (None, None)])
def test_upload_date_forms(spark, text, day):
    got = spark.createDataFrame([(text,)], "d string").select(
        parse_upload_date(F.col("d")).alias("x")).first()["x"]
    assert got == day


def test_strict_upload_date_fails_on_bad_text(spark):
    df = spark.createDataFrame([("2024-02-30",)], "d string")
    with pytest.raises(PySparkException):
        df.select(parse_upload_date(F.col("d"), strict=True)).collect()
    ok = spark.createDataFrame([(None,), ("2024-02-29",)], "d string")
    assert ok.select(parse_upload_date(F.col("d"), strict=True)).count() == 2
