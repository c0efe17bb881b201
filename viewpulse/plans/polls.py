"""Ingest from landed chart responses: messages, their health and defaults."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse import schemas
from viewpulse.operators.decode import decode_messages
from viewpulse.operators.ingest import (
    chart_items, defaulted_fields, encode_messages, normalize_items, poll_health,
)
from viewpulse.plans.topic import sql_duration as _sql_duration
from viewpulse.plans.topic import sql_upload_date as _sql_upload_date
from viewpulse.session import scratch_path, use_utc
from viewpulse.sources.tables import read_table
from viewpulse.sources.topic import write_messages

MESSAGE_KEY = ("poll_id", "item_index")


def _polls(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "trending_polls")


def observation_messages(polls: DataFrame) -> DataFrame:
    """Every chart item of every poll as a standard message (12 fields)."""
    return normalize_items(chart_items(polls))


def ingest(spark: SparkSession, polls: DataFrame, target: str,
           kafka: dict[str, str] | None = None) -> None:
    """One extraction cycle: items -> messages -> the topic (or ``target``)."""
    encoded = encode_messages(observation_messages(polls), keep=MESSAGE_KEY)
    write_messages(encoded, target, kafka)


def read_messages(spark: SparkSession, target: str) -> DataFrame:
    """Messages written by ``ingest`` to a folder, decoded back to fields."""
    stored = spark.read.parquet(target)
    fields = F.from_json(F.col("value").cast("string"), schemas.MESSAGE)
    return stored.select(*MESSAGE_KEY, fields.alias("m")).select(*MESSAGE_KEY, "m.*")


def ingest_job(spark: SparkSession, root: str) -> DataFrame:
    """Flatten every landed response into messages, write and read them back."""
    target = scratch_path(spark, "messages")
    ingest(spark, _polls(spark, root), target)
    return read_messages(spark, target)


def ingest_defaults_report(spark: SparkSession, root: str) -> DataFrame:
    """Per message field, how many items needed the default value."""
    return defaulted_fields(chart_items(_polls(spark, root)))


def poll_health_report(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day: polls, failed polls, empty polls and items received."""
    return poll_health(_polls(spark, root))


def poll_to_history(spark: SparkSession, root: str) -> DataFrame:
    """Landed responses through the topic encoding into scored history rows."""
    encoded = encode_messages(observation_messages(_polls(spark, root)), keep=MESSAGE_KEY)
    decoded = decode_messages(encoded, keep=MESSAGE_KEY)
    return decoded.select(*MESSAGE_KEY, "id", "title", "platform", "view_count", "like_count",
                          "comment_count", "upload_date", "duration", "event_time",
                          "engagement_score")


# --- Oracle SQL (DuckDB) -------------------------------------------------

ITEMS_SQL = """
items AS (
  SELECT p.poll_id, p.region, p.polled_at, i AS item_index,
         json_extract(p.body, '$.items[' || i || ']') AS item
  FROM (SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
                        AND json_type(body, '$.items') = 'ARRAY'
                       THEN json_array_length(body, '$.items') ELSE 0 END AS n
        FROM trending_polls) p,
       range(CAST(p.n AS BIGINT)) AS r(i)
),
raw AS (
  SELECT poll_id, region, polled_at, item_index,
    CASE WHEN json_type(item, '$.id') NOT IN ('NULL', 'OBJECT', 'ARRAY') THEN json_extract_string(item, '$.id') END AS id,
    CASE WHEN json_type(item, '$.snippet.title') NOT IN ('NULL', 'OBJECT', 'ARRAY') THEN json_extract_string(item, '$.snippet.title') END AS title,
    json_extract_string(item, '$.statistics.viewCount') AS v,
    json_extract_string(item, '$.statistics.likeCount') AS l,
    json_extract_string(item, '$.statistics.commentCount') AS c,
    CASE WHEN json_type(item, '$.snippet.publishedAt') NOT IN ('NULL', 'OBJECT', 'ARRAY') THEN json_extract_string(item, '$.snippet.publishedAt') END AS published_at,
    CASE WHEN json_type(item, '$.contentDetails.duration') NOT IN ('NULL', 'OBJECT', 'ARRAY') THEN json_extract_string(item, '$.contentDetails.duration') END AS duration
  FROM items
),
counted AS (
  SELECT *,
    CASE WHEN regexp_full_match(v, '\\s*[+-]?\\d+\\s*') THEN try_cast(trim(v) AS BIGINT) END AS view_count,
    CASE WHEN regexp_full_match(l, '\\s*[+-]?\\d+\\s*') THEN try_cast(trim(l) AS BIGINT) END AS like_count,
    CASE WHEN regexp_full_match(c, '\\s*[+-]?\\d+\\s*') THEN try_cast(trim(c) AS BIGINT) END AS comment_count
  FROM raw
)"""

INGEST_JOB_SQL = f"""
WITH {ITEMS_SQL}
SELECT poll_id, CAST(item_index AS INTEGER) AS item_index, coalesce(id, '') AS id,
       coalesce(title, 'Untitled') AS title, 'youtube' AS platform,
       coalesce(view_count, 0) AS view_count, coalesce(like_count, 0) AS like_count,
       CAST(0 AS BIGINT) AS dislike_count, coalesce(comment_count, 0) AS comment_count,
       region AS country, 'Unknown' AS locality,
       coalesce(substr(published_at, 1, 10), strftime(polled_at, '%Y-%m-%d')) AS upload_date,
       coalesce(duration, 'PT0S') AS duration,
       strftime(polled_at, '%Y-%m-%dT%H:%M:%S.%fZ') AS extraction_date
FROM counted
"""

INGEST_DEFAULTS_REPORT_SQL = f"""
WITH {ITEMS_SQL}
SELECT 'id' AS field, count(*) AS items, count(*) FILTER (WHERE id IS NULL) AS defaulted FROM counted
UNION ALL SELECT 'title', count(*), count(*) FILTER (WHERE title IS NULL) FROM counted
UNION ALL SELECT 'view_count', count(*), count(*) FILTER (WHERE view_count IS NULL) FROM counted
UNION ALL SELECT 'like_count', count(*), count(*) FILTER (WHERE like_count IS NULL) FROM counted
UNION ALL SELECT 'comment_count', count(*), count(*) FILTER (WHERE comment_count IS NULL) FROM counted
UNION ALL SELECT 'upload_date', count(*), count(*) FILTER (WHERE published_at IS NULL) FROM counted
UNION ALL SELECT 'duration', count(*), count(*) FILTER (WHERE duration IS NULL) FROM counted
"""

POLL_HEALTH_REPORT_SQL = """
WITH p AS (
  SELECT CAST(polled_at AS DATE) AS day,
         http_status <> 200 OR NOT (json_valid(body) AND json_type(body) = 'OBJECT')
           OR (json_valid(body) AND json_type(body) = 'OBJECT' AND json_extract(body, '$.error') IS NOT NULL) AS failed,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.items') = 'ARRAY'
              THEN json_array_length(body, '$.items') ELSE 0 END AS n
  FROM trending_polls
)
SELECT day, count(*) AS polls, count(*) FILTER (WHERE failed) AS failed,
       count(*) FILTER (WHERE NOT failed AND n = 0) AS empty,
       CAST(coalesce(sum(n) FILTER (WHERE NOT failed), 0) AS BIGINT) AS items
FROM p GROUP BY day
"""

POLL_TO_HISTORY_SQL = f"""
WITH messages AS ({INGEST_JOB_SQL})
SELECT poll_id, item_index, id, title, platform, view_count, like_count, comment_count,
       {_sql_upload_date('upload_date')} AS upload_date, {_sql_duration('duration')} AS duration,
       try_cast(extraction_date AS TIMESTAMPTZ) AS event_time,
       try_cast(view_count::HUGEINT + 100 + 5 * like_count::HUGEINT + 10 * comment_count::HUGEINT AS BIGINT)
         AS engagement_score
FROM messages
"""
