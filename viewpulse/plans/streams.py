"""Streaming jobs run over the topic table, returning what they wrote.

Each function replays ``topic_records`` as a stream with
``trigger(availableNow=True)`` into a fresh folder under the work root,
then reads the written output back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse import schemas
from viewpulse.operators.decode import decode_messages
from viewpulse.plans.warehouse import FIRST_LOAD_COLUMNS, facts_with_natural_keys, load_warehouse, streamed_history
from viewpulse.session import scratch_path, use_utc
from viewpulse.sources.tables import read_table, table_path
from viewpulse.sources.topic import read_topic_stream
from viewpulse.sources.warehouse import Warehouse
from viewpulse.streaming.consumer import ConsumerPaths, run_consumer
from viewpulse.streaming.history import read_history, scored_stream, start_history
from viewpulse.streaming.leaderboard import board_table, current_board, start_leaderboard, start_peak_log

HISTORY_COLUMNS = schemas.HISTORY.fieldNames()


def _records(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    use_utc(spark)
    return read_topic_stream(spark, table_path(root, "topic_records"),
                             max_files_per_trigger=max_files_per_trigger)


def replay_history(spark: SparkSession, records: DataFrame, work: str) -> DataFrame:
    """Drain ``records`` into a history folder under ``work``; the rows written."""
    target = f"{work}/history"
    start_history(records, target, f"{work}/checkpoints/history").awaitTermination()
    return read_history(spark, target)


def history_stream(spark: SparkSession, root: str) -> DataFrame:
    """The topic read as a stream, every record scored and appended to history."""
    work = scratch_path(spark, "history_stream")
    return replay_history(spark, _records(spark, root), work).select(*HISTORY_COLUMNS)


def stream_job(spark: SparkSession, root: str) -> DataFrame:
    """The consumer: history plus the per-title leaderboard; the final board."""
    paths = ConsumerPaths.under(scratch_path(spark, "stream_job"))
    run_consumer(spark, _records(spark, root), paths)
    return current_board(board_table(spark, paths.board))


def leaderboard_stream(spark: SparkSession, root: str) -> DataFrame:
    """Merge the topic's window peaks into the existing leaderboard; the final board."""
    work = scratch_path(spark, "leaderboard_stream")
    board = board_table(spark, f"{work}/leaderboard")
    board.write(read_table(spark, root, "ranking_board"))
    start_leaderboard(scored_stream(_records(spark, root)), board,
                      f"{work}/checkpoints/leaderboard").awaitTermination()
    return current_board(board)


def leaderboard_processing_time(spark: SparkSession, root: str) -> DataFrame:
    """The live default: windows follow the arrival clock, the broker's append time."""
    work = scratch_path(spark, "leaderboard_processing_time")
    board = board_table(spark, f"{work}/leaderboard")
    start_leaderboard(decode_messages(_records(spark, root), keep=("timestamp",)), board,
                      f"{work}/checkpoints/leaderboard", time_col="timestamp").awaitTermination()
    return current_board(board)


def late_drop_peaks(spark: SparkSession, records: DataFrame, work: str) -> DataFrame:
    """Window peaks under a two-minute watermark, late rows dropped.

    Returns the final value of every emitted (window, id, title) peak.
    """
    target = f"{work}/peaks"
    start_peak_log(scored_stream(records), target, f"{work}/checkpoints/peaks").awaitTermination()
    log = spark.read.parquet(target)
    latest = log.groupBy("window_start", "id", "title").agg(
        F.max_by("score", "batch_id").alias("score"), F.max("window_end").alias("window_end"))
    return latest.select("window_start", "window_end", "id", "title", "score")


def arrivals_by_day(spark: SparkSession, records: DataFrame, work: str) -> DataFrame:
    """Stored ``records`` as a stream whose micro-batches are the days of arrival.

    The records are written once by day, then each day becomes the same
    number of files, which is what one trigger takes.
    """
    files = spark.sparkContext.defaultParallelism
    records.withColumn("day", F.to_date("timestamp")).hint("rebalance", "day").write.partitionBy("day").parquet(f"{work}/by-day")
    stored = spark.read.schema(records.schema.add("day", "date")).parquet(f"{work}/by-day")
    for n, row in enumerate(stored.select("day").distinct().orderBy("day").collect()):
        stored.where(F.col("day") == F.lit(row["day"])).drop("day").repartition(files).write.parquet(f"{work}/topic/{n:06d}")
    return read_topic_stream(spark, f"{work}/topic/*", max_files_per_trigger=files)


def late_drop_stream(spark: SparkSession, root: str) -> DataFrame:
    """Window peaks of the topic replayed day by day; rows later than the watermark are dropped."""
    use_utc(spark)
    work = scratch_path(spark, "late_drop_stream")
    return late_drop_peaks(spark, arrivals_by_day(spark, read_table(spark, root, "topic_records"), work), f"{work}/out")


def topic_to_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """History built from the topic stream, then loaded into an empty star schema."""
    work = scratch_path(spark, "topic_to_warehouse")
    history = replay_history(spark, _records(spark, root), work)
    wh = Warehouse(spark, f"{work}/warehouse")
    load_warehouse(wh, streamed_history(history))
    return facts_with_natural_keys(wh).select(*FIRST_LOAD_COLUMNS)


# --- Oracle SQL (DuckDB) -------------------------------------------------

def _oracles() -> dict[str, str]:
    from viewpulse.plans.topic import DECODED_TOPIC_SQL, TOPIC_LEADERBOARD_SQL
    history = f"""
WITH {DECODED_TOPIC_SQL}
SELECT "partition", "offset", id, title, platform, view_count, like_count, dislike_count,
       comment_count, country, locality, upload_date, duration, extraction_date, event_time,
       retention, engagement_score
FROM decoded
"""
    merged = f"""
WITH {DECODED_TOPIC_SQL},
peaks AS (
  SELECT date_trunc('minute', event_time) AS window_start, id, title, max(engagement_score) AS score
  FROM decoded WHERE event_time IS NOT NULL GROUP BY ALL
),
candidates AS (
  SELECT title, window_start, score FROM peaks
  UNION ALL SELECT title, window_start, score FROM ranking_board
),
ranked AS (
  SELECT title, window_start, score,
         row_number() OVER (PARTITION BY title ORDER BY window_start DESC, score DESC) AS rn
  FROM candidates WHERE title IS NOT NULL AND score IS NOT NULL
)
SELECT title, window_start, score FROM ranked WHERE rn = 1
"""
    arrivals = f"""
WITH {DECODED_TOPIC_SQL},
peaks AS (
  SELECT date_trunc('minute', t."timestamp") AS window_start, d.title, max(d.engagement_score) AS score
  FROM decoded d JOIN topic_records t USING ("partition", "offset") WHERE d.title IS NOT NULL GROUP BY ALL
)
SELECT title, max(window_start), arg_max(score, window_start) FROM peaks WHERE score IS NOT NULL GROUP BY title
"""
    warehouse = f"""
WITH {DECODED_TOPIC_SQL},
ordered AS (SELECT *, (event_time IS NULL, event_time, "partition", "offset") AS o FROM decoded),
snap AS (
  SELECT id, upload_date, platform,
         arg_min_null(view_count, o) AS view_count, arg_min_null(like_count, o) AS like_count,
         arg_min_null(comment_count, o) AS comment_count, arg_min_null(engagement_score, o) AS engagement_score
  FROM ordered WHERE id IS NOT NULL AND platform IS NOT NULL AND upload_date IS NOT NULL
  GROUP BY id, upload_date, platform
),
v AS (SELECT id, row_number() OVER (ORDER BY id) AS video_key FROM (SELECT DISTINCT id FROM decoded WHERE id IS NOT NULL)),
d AS (SELECT upload_date, row_number() OVER (ORDER BY upload_date) AS date_key
      FROM (SELECT DISTINCT upload_date FROM decoded WHERE upload_date IS NOT NULL)),
p AS (SELECT platform, row_number() OVER (ORDER BY platform) AS platform_key
      FROM (SELECT DISTINCT platform FROM decoded WHERE platform IS NOT NULL))
SELECT row_number() OVER (ORDER BY v.video_key, d.date_key, p.platform_key) AS fact_key,
       s.id, s.upload_date, s.platform, v.video_key, d.date_key, p.platform_key,
       s.view_count, s.like_count, s.comment_count, s.engagement_score
FROM snap s JOIN v USING (id) JOIN d USING (upload_date) JOIN p USING (platform)
"""
    return {"history": history, "stream_job": TOPIC_LEADERBOARD_SQL, "leaderboard_stream": merged, "arrivals": arrivals,
            "topic_to_warehouse": warehouse}


_ORACLES = _oracles()
HISTORY_STREAM_SQL = _ORACLES["history"]
STREAM_JOB_SQL = _ORACLES["stream_job"]
LEADERBOARD_STREAM_SQL = _ORACLES["leaderboard_stream"]
LEADERBOARD_PROCESSING_TIME_SQL = _ORACLES["arrivals"]
TOPIC_TO_WAREHOUSE_SQL = _ORACLES["topic_to_warehouse"]
