"""The versioned video dimension: which title a video carried, and when."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewpulse.operators.decode import decode_messages
from viewpulse.operators.dedup import distinct_messages
from viewpulse.operators.ordered import with_previous
from viewpulse.plans.topic import DECODED_TOPIC_SQL
from viewpulse.session import scratch_path, use_utc
from viewpulse.sources.tables import read_table
from viewpulse.sources.versioned import VersionedTable


def versions_of_titles(records: DataFrame) -> DataFrame:
    """A row for each time that a video's title changed, with the time it was valid.

    Messages count in the order of their event time, not of arrival.  Only
    the changes of a video are ever sorted together, not its messages.
    """
    decoded = decode_messages(records.withColumn("digest", F.sha2("value", 256)), keep=("digest", "partition", "offset"))
    messages = distinct_messages(decoded, ["id", "title", "event_time"]).where(
        F.col("id").isNotNull() & F.col("title").isNotNull() & F.col("event_time").isNotNull())
    order = ["event_time", "first"]
    changes = with_previous(messages, "id", "event_time", order, ["title"]).where(
        ~F.col("title").eqNullSafe(F.col("previous.title")))
    in_order = Window.partitionBy("id").orderBy(*order)
    return changes.select(
        "id", F.row_number().over(in_order).alias("version"), "title", F.col("event_time").alias("valid_from"),
        F.lead("event_time").over(in_order).alias("valid_to"))


def title_versions(spark: SparkSession, root: str) -> DataFrame:
    """Write the titles of all videos as a versioned dimension; its rows."""
    use_utc(spark)
    target = VersionedTable(spark, scratch_path(spark, "title_versions"))
    target.write(versions_of_titles(read_table(spark, root, "topic_records")))
    return target.read()


# --- The same result in DuckDB -------------------------------------------

TITLE_VERSIONS_SQL = f"""
WITH {DECODED_TOPIC_SQL},
messages AS (
  SELECT any_value(d.id) AS id, any_value(d.title) AS title, any_value(d.event_time) AS sent, min((t."partition", t."offset")) AS place
  FROM decoded d JOIN topic_records t USING ("partition", "offset")
  WHERE d.id IS NOT NULL AND d.title IS NOT NULL AND d.event_time IS NOT NULL GROUP BY t."value"
),
changes AS (
  SELECT * FROM messages
  QUALIFY title IS DISTINCT FROM lag(title) OVER (PARTITION BY id ORDER BY sent, place)
)
SELECT id, CAST(row_number() OVER w AS INTEGER), title, sent, lead(sent) OVER w FROM changes WINDOW w AS (PARTITION BY id ORDER BY sent, place)
"""
