"""Finding all observations of a few videos without reading the whole history.

History is stored once in folders by a hash of the video id, sorted by id,
with Bloom filters.  A lookup opens only the folders its ids hash to and
skips most row groups in them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewpulse import schemas
from viewpulse.operators.history import without_replays
from viewpulse.session import scratch_path, use_utc
from viewpulse.sources.tables import read_table

BUCKETS = 64
STORED = T.StructType([*schemas.HISTORY_ROWS.fields, T.StructField("bucket", T.IntegerType())])
LOOKUP_COLUMNS = ("seq", "id", "title", "platform", "view_count", "like_count", "comment_count", "upload_date",
                  "timestamp", "engagement_score")


def _bucket(video: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(video), F.lit(buckets)).cast("int")


def store_for_lookup(history: DataFrame, path: str, buckets: int = BUCKETS) -> None:
    """Write ``history`` without replays for ``find_videos``.

    The files of a folder are kept to an even size, so a video that has a
    third of all rows is written by many tasks.
    """
    rows = without_replays(history).withColumn("bucket", _bucket(F.col("id"), buckets))
    rows.hint("rebalance", "bucket").sortWithinPartitions("bucket", "id", "timestamp").write.partitionBy("bucket").option(
        "parquet.bloom.filter.enabled#id", "true").parquet(path)


def find_videos(spark: SparkSession, path: str, ids: Sequence[str | None], buckets: int = BUCKETS) -> DataFrame:
    """Every stored observation of the videos in ``ids``; null ids match nothing."""
    stored = spark.read.schema(STORED).parquet(path)
    wanted = [F.lit(video) for video in sorted({video for video in ids if video is not None})]
    if not wanted:
        return stored.where(F.lit(False)).drop("bucket")
    return stored.where(F.col("bucket").isin([_bucket(video, buckets) for video in wanted])
                        & F.col("id").isin(wanted)).drop("bucket")


def history_lookup(spark: SparkSession, root: str, videos: int = 10) -> DataFrame:
    """All observations of the newest videos of the warehouse."""
    use_utc(spark)
    path = scratch_path(spark, "history_by_video")
    store_for_lookup(read_table(spark, root, "history_rows"), path)
    newest = read_table(spark, root, "dim_video").where(F.col("id").isNotNull()).orderBy(F.desc("video_key")).limit(videos)
    return find_videos(spark, path, [row["id"] for row in newest.select("id").collect()]).select(*LOOKUP_COLUMNS)


# --- The same result in DuckDB -------------------------------------------

HISTORY_LOOKUP_SQL = """
SELECT DISTINCT seq, id, title, platform, view_count, like_count, comment_count, upload_date, "timestamp", engagement_score
FROM history_rows
WHERE id IN (SELECT id FROM dim_video WHERE id IS NOT NULL ORDER BY video_key DESC LIMIT 10)
"""
