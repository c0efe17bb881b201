"""Declared schemas of every table the jobs read or write.

Readers never infer schemas: each table is read with its declared
``StructType`` so a change upstream fails loudly instead of shifting types.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve fields of a standard observation message, in message order.
MESSAGE_FIELDS = (
    "id", "title", "platform",
    "view_count", "like_count", "dislike_count", "comment_count",
    "country", "locality", "upload_date", "duration", "extraction_date",
)
TEXT_FIELDS = ("id", "title", "platform", "country", "locality")
COUNTER_FIELDS = ("view_count", "like_count", "dislike_count", "comment_count")

# Retention is a constant in the scoring model.
RETENTION = 50

TRENDING_POLLS = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("region", T.StringType()),
    T.StructField("polled_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

TOPIC_RECORDS = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

# A normalized observation message as the producer writes it.
MESSAGE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("platform", T.StringType()),
    T.StructField("view_count", T.LongType()),
    T.StructField("like_count", T.LongType()),
    T.StructField("dislike_count", T.LongType()),
    T.StructField("comment_count", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("locality", T.StringType()),
    T.StructField("upload_date", T.StringType()),
    T.StructField("duration", T.StringType()),
    T.StructField("extraction_date", T.StringType()),
])

# Scored history as the live consumer appends it.
HISTORY = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("platform", T.StringType()),
    T.StructField("view_count", T.LongType()),
    T.StructField("like_count", T.LongType()),
    T.StructField("dislike_count", T.LongType()),
    T.StructField("comment_count", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("locality", T.StringType()),
    T.StructField("upload_date", T.DateType()),
    T.StructField("duration", T.LongType()),
    T.StructField("extraction_date", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("retention", T.IntegerType()),
    T.StructField("engagement_score", T.LongType()),
])

# Stored history of an earlier writer: raw upload dates, a source sequence.
HISTORY_ROWS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("platform", T.StringType()),
    T.StructField("view_count", T.LongType()),
    T.StructField("like_count", T.LongType()),
    T.StructField("dislike_count", T.LongType()),
    T.StructField("comment_count", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("locality", T.StringType()),
    T.StructField("upload_date", T.StringType()),
    T.StructField("duration", T.LongType()),
    T.StructField("extraction_date", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("retention", T.IntegerType()),
    T.StructField("engagement_score", T.LongType()),
])

DIM_VIDEO = T.StructType([
    T.StructField("video_key", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("duration", T.LongType()),
])

DIM_DATE = T.StructType([
    T.StructField("date_key", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
])

DIM_PLATFORM = T.StructType([
    T.StructField("platform_key", T.LongType()),
    T.StructField("platform", T.StringType()),
])

FACT_ENGAGEMENT = T.StructType([
    T.StructField("fact_key", T.LongType()),
    T.StructField("video_key", T.LongType()),
    T.StructField("date_key", T.LongType()),
    T.StructField("platform_key", T.LongType()),
    T.StructField("view_count", T.LongType()),
    T.StructField("like_count", T.LongType()),
    T.StructField("comment_count", T.LongType()),
    T.StructField("engagement_score", T.LongType()),
])

RANKING_BOARD = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("score", T.LongType()),
])

WINDOW_PEAKS = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("score", T.LongType()),
])

TABLES = {
    "trending_polls": TRENDING_POLLS,
    "topic_records": TOPIC_RECORDS,
    "history_rows": HISTORY_ROWS,
    "dim_video": DIM_VIDEO,
    "dim_date": DIM_DATE,
    "dim_platform": DIM_PLATFORM,
    "fact_engagement": FACT_ENGAGEMENT,
    "ranking_board": RANKING_BOARD,
}

WAREHOUSE_TABLES = ("dim_video", "dim_date", "dim_platform", "fact_engagement")
