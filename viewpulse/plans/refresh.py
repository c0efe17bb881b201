"""Bringing the warehouse's facts up to date.

A load keeps the first snapshot of every fact.  A refresh then gives each
fact the latest counters that history has for it.  The whole fact table is
written anew and takes the old one's place in one step; nothing is written
if no fact changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse import schemas
from viewpulse.functions.dates import parse_upload_date
from viewpulse.plans.warehouse import (
    FACT_KEYS, SNAPSHOT_VALUES, WAREHOUSE_JOB_SQL, load_warehouse, read_history, resolve_keys, stored_history,
)
from viewpulse.session import scratch_path, use_utc
from viewpulse.sources.tables import table_path
from viewpulse.sources.warehouse import Warehouse


def latest_counters(history: DataFrame) -> DataFrame:
    """Per (id, upload date, platform) the counters and score of the last row by (timestamp, seq).

    Rows with 0 views lack a count and are passed over, as are rows without
    an id, a platform or a date.  One maximum per group, taken before the
    shuffle too, so a video with a third of all rows makes no large task.
    """
    rows = history.withColumn("upload_date", parse_upload_date(F.col("upload_date"))).where(
        F.col("id").isNotNull() & F.col("platform").isNotNull() & F.col("upload_date").isNotNull() & (F.col("view_count") != 0))
    last = F.max(F.struct("timestamp", "seq", F.struct(*SNAPSHOT_VALUES).alias("values")))
    return rows.groupBy("id", "upload_date", "platform").agg(last.alias("last")).select(
        "id", "upload_date", "platform", F.col("last.values").alias("latest"))


def refresh_facts(wh: Warehouse, history: DataFrame) -> DataFrame:
    """Give every fact its latest counters; returns ``fact_key, updated``."""
    latest = resolve_keys(latest_counters(history), wh).select(*FACT_KEYS, "latest")
    stored = wh.read("fact_engagement").withColumn("stored", F.struct(*SNAPSHOT_VALUES))
    merged = stored.join(latest, FACT_KEYS, "left").withColumn("now", F.coalesce("latest", "stored"))
    facts = merged.select("fact_key", *FACT_KEYS, "now.*", (~F.col("now").eqNullSafe(F.col("stored"))).alias("updated"))
    facts = facts.checkpoint()
    if not facts.where("updated").isEmpty():
        wh.replace("fact_engagement", facts)
    return facts.select("fact_key", "updated")


def warehouse_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Load what is new, then refresh all facts; the fact table and what happened to each fact."""
    use_utc(spark)
    wh = Warehouse(spark, scratch_path(spark, "warehouse_refresh"), base=root)
    history = read_history(spark, table_path(root, "history_rows"))
    added = load_warehouse(wh, stored_history(history))["fact_engagement"].select("fact_key", F.lit(True).alias("added"))
    updated = refresh_facts(wh, history)
    change = F.when(F.col("added"), "added").when(F.col("updated"), "updated").otherwise("unchanged")
    return wh.read("fact_engagement").join(updated, "fact_key").join(added, "fact_key", "left").select(
        *schemas.FACT_ENGAGEMENT.fieldNames(), change.alias("change"))


# --- The same result in DuckDB -------------------------------------------

WAREHOUSE_REFRESH_SQL = f"""{WAREHOUSE_JOB_SQL.replace("SELECT * FROM all_fact", "")},
latest AS (
  SELECT id, parsed_date, platform, last(struct_pack(view_count, like_count, comment_count, engagement_score)
                                         ORDER BY "timestamp", seq) AS now
  FROM h WHERE id IS NOT NULL AND platform IS NOT NULL AND parsed_date IS NOT NULL AND view_count <> 0
  GROUP BY id, parsed_date, platform
),
merged AS (
  SELECT f.*, coalesce(l.now, struct_pack(f.view_count, f.like_count, f.comment_count, f.engagement_score)) AS now
  FROM all_fact f LEFT JOIN all_video v USING (video_key) LEFT JOIN all_date d USING (date_key)
  LEFT JOIN all_platform p USING (platform_key)
  LEFT JOIN latest l ON l.id = v.id AND l.parsed_date = d.date AND l.platform = p.platform
)
SELECT fact_key, video_key, date_key, platform_key, now.view_count, now.like_count, now.comment_count, now.engagement_score,
       CASE WHEN is_new THEN 'added'
            WHEN now.view_count IS DISTINCT FROM view_count OR now.like_count IS DISTINCT FROM like_count
              OR now.comment_count IS DISTINCT FROM comment_count OR now.engagement_score IS DISTINCT FROM engagement_score
            THEN 'updated' ELSE 'unchanged' END AS change
FROM merged
"""
