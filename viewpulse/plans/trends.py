"""How videos move: growth between snapshots, runs on the chart, restored durations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewpulse import schemas
from viewpulse.functions.json_fields import field_value, json_text
from viewpulse.operators.decode import decode_messages
from viewpulse.operators.history import without_replays
from viewpulse.operators.ingest import poll_outcomes
from viewpulse.operators.keys import earliest_per_key, with_sequence_keys
from viewpulse.operators.ordered import with_previous
from viewpulse.session import scratch_path, use_utc
from viewpulse.sources.tables import read_table
from viewpulse.sources.versioned import VersionedTable

# Polls of one region that a single window looks at.
POLL_BLOCK = 1 << 16
MICROS_PER_HOUR = 3_600_000_000

REPAIRED = T.StructType([*schemas.HISTORY_ROWS.fields, T.StructField("restored", T.BooleanType())])


def velocity(history: DataFrame) -> DataFrame:
    """Gains of each snapshot over the one before it of the same video.

    Snapshots are ordered by (timestamp, seq).  Rows without an id and rows
    with 0 views, which stand for a missing count, are no snapshots.  Each
    window holds one hour of one video; its first snapshot takes its
    predecessor from the last one of the video's hour before.
    """
    rows = without_replays(history.where(F.col("id").isNotNull() & (F.col("view_count") != 0)).select(
        "seq", "id", "timestamp", "view_count", "engagement_score"))
    paired = with_previous(rows, "id", "timestamp", ["timestamp", "seq"], ["view_count", "engagement_score"]).where(
        F.col("previous").isNotNull())

    def gained(name: str) -> Column:
        return F.try_subtract(F.col(name), F.col(f"previous.{name}"))

    elapsed = F.unix_micros("timestamp") - F.unix_micros("previous.timestamp")

    def hourly(name: str) -> Column:
        return F.when(elapsed > 0, F.col(name) / (elapsed / F.lit(MICROS_PER_HOUR)))

    return paired.withColumns({
        "views_gained": gained("view_count"), "score_gained": gained("engagement_score")}).select(
        "seq", "id", F.col("previous.seq").alias("previous_seq"), "views_gained", "score_gained",
        hourly("views_gained").alias("views_per_hour"), hourly("score_gained").alias("score_per_hour"))


def engagement_velocity(spark: SparkSession, root: str) -> DataFrame:
    """Views and score gained between a video's consecutive snapshots, also per hour."""
    use_utc(spark)
    return velocity(read_table(spark, root, "history_rows"))


def numbered_charts(polls: DataFrame) -> DataFrame:
    """The charts that polls brought, numbered by (region, time, poll): ``ids`` lists the videos by position.

    Failed and empty polls bring none.  An item without an id that is text
    keeps its position with an empty id.
    """
    ids = F.transform("_items", lambda item: F.coalesce(json_text(field_value(item, "id")), F.lit("")))
    charts = poll_outcomes(polls).where("not failed and n_items > 0").select("region", "polled_at", "poll_id", ids.alias("ids"))
    return with_sequence_keys(charts, ["region", "polled_at", "poll_id"], F.lit(0), "number")


def runs_on_chart(charts: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Unbroken series of a region's charts that list the same video.

    Charts are numbered in order, so a run is a series of consecutive
    numbers; series are found in blocks of charts and then joined where one
    block continues the one before.  ``keep`` names columns of ``charts``
    that a run takes from its last chart.
    """
    listed = charts.select("region", "number", "polled_at", "poll_id", *keep, "ids", F.explode(F.array_distinct("ids")).alias("id"))
    listed = listed.where("id != ''").withColumns({
        "position": F.array_position("ids", F.col("id")).cast("int"),
        "block": F.floor(F.col("number") / POLL_BLOCK)}).drop("ids")

    in_block = Window.partitionBy("region", "id", "block").orderBy("number")
    poll = F.struct("number", "polled_at", "poll_id", *keep)
    parts = listed.withColumn("series", F.col("number") - F.row_number().over(in_block)).groupBy(
        "region", "id", "block", "series").agg(
        F.min(poll).alias("first"), F.max(poll).alias("last"), F.count("*").alias("polls"), F.min("position").alias("position"))

    by_time = Window.partitionBy("region", "id").orderBy("first.number")
    starts = F.coalesce(F.col("first.number") != F.lag("last.number").over(by_time) + 1, F.lit(True))
    numbered = parts.withColumn("starts", starts.cast("int")).withColumn("run", F.sum("starts").over(by_time))
    runs = numbered.groupBy("region", "id", "run").agg(
        F.min("first").alias("first"), F.max("last").alias("last"),
        F.sum("polls").alias("polls"), F.min("position").alias("best_position"))
    return runs.select(
        "region", "id", F.col("first.poll_id").alias("first_poll_id"), F.col("last.poll_id").alias("last_poll_id"),
        F.col("first.polled_at").alias("entered_at"), F.col("last.polled_at").alias("last_seen_at"), "polls", "best_position",
        *[F.col(f"last.{name}").alias(name) for name in keep])


def chart_runs(spark: SparkSession, root: str) -> DataFrame:
    """How long each video stayed on the trending chart, with its best position."""
    use_utc(spark)
    return runs_on_chart(numbered_charts(read_table(spark, root, "trending_polls")))


def with_restored_durations(history: DataFrame, records: DataFrame) -> DataFrame:
    """History without replays, its missing durations taken from the topic.

    A video's duration is that of its earliest record that has one, by
    (event time, partition, offset), records without a time last.
    """
    known = F.col("duration").isNotNull()
    ranked = [~known, F.col("event_time").isNull(), F.col("event_time"), F.col("partition"), F.col("offset")]
    found = earliest_per_key(decode_messages(records), ["id"], ranked, ["duration"]).withColumnRenamed("duration", "found")
    found = found.checkpoint()  # only a join of stored tables is split where one video has many rows
    joined = without_replays(history).join(found, "id", "left")
    return joined.withColumns({
        "restored": F.col("duration").isNull() & F.col("found").isNotNull(),
        "duration": F.coalesce("duration", "found")}).select(*REPAIRED.fieldNames())


def history_duration_repair(spark: SparkSession, root: str) -> DataFrame:
    """Write history with its lost durations restored; each row's duration."""
    use_utc(spark)
    target = VersionedTable(spark, scratch_path(spark, "history_repaired"), REPAIRED)
    target.write(with_restored_durations(read_table(spark, root, "history_rows"), read_table(spark, root, "topic_records")))
    return target.read().select("seq", "id", "duration", "restored")


# --- The same results in DuckDB ------------------------------------------

ENGAGEMENT_VELOCITY_SQL = """
WITH rows AS (
  SELECT DISTINCT seq, id, "timestamp" AS t, view_count AS v, engagement_score AS s
  FROM history_rows WHERE id IS NOT NULL AND view_count <> 0
),
paired AS (
  SELECT *, lag(seq) OVER w AS previous_seq, v::HUGEINT - lag(v) OVER w AS dv, s::HUGEINT - lag(s) OVER w AS ds,
         epoch_us(t) - lag(epoch_us(t)) OVER w AS us
  FROM rows WINDOW w AS (PARTITION BY id ORDER BY t, seq)
),
gains AS (SELECT *, try_cast(dv AS BIGINT) AS views, try_cast(ds AS BIGINT) AS score FROM paired)
SELECT seq, id, previous_seq, views, score, CASE WHEN us > 0 THEN views / (us / 3600000000.0::DOUBLE) END,
       CASE WHEN us > 0 THEN score / (us / 3600000000.0::DOUBLE) END
FROM gains WHERE previous_seq IS NOT NULL
"""

CHART_RUNS_SQL = """
WITH charts AS (
  SELECT region, polled_at, poll_id, body, json_array_length(body, '$.items') AS n,
         row_number() OVER (PARTITION BY region ORDER BY polled_at, poll_id) AS number
  FROM trending_polls
  WHERE http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND json_type(body, '$.error') IS NULL
    AND json_type(body, '$.items') = 'ARRAY' AND json_array_length(body, '$.items') > 0 ELSE false END
),
items AS (
  SELECT region, polled_at, poll_id, number, i + 1 AS place, json_extract(body, '$.items[' || i || '].id') AS j
  FROM charts, range(CAST(n AS BIGINT)) AS r(i)
),
listed AS (
  SELECT region, polled_at, poll_id, number, json_extract_string(j, '$') AS id, min(place) AS place
  FROM items WHERE json_type(j) = 'VARCHAR' AND json_extract_string(j, '$') <> '' GROUP BY ALL
),
runs AS (SELECT *, number - row_number() OVER (PARTITION BY region, id ORDER BY number) AS run FROM listed)
SELECT region, id, arg_min(poll_id, number), arg_max(poll_id, number), arg_min(polled_at, number), arg_max(polled_at, number),
       count(*), CAST(min(place) AS INTEGER)
FROM runs GROUP BY region, id, run
"""


def _duration_repair_sql() -> str:
    from viewpulse.plans.topic import DECODED_TOPIC_SQL
    return f"""
WITH {DECODED_TOPIC_SQL},
found AS (
  SELECT id, duration AS found, row_number() OVER (
    PARTITION BY id ORDER BY event_time NULLS LAST, "partition", "offset") AS n
  FROM decoded WHERE duration IS NOT NULL AND id IS NOT NULL
)
SELECT DISTINCT h.seq, h.id, coalesce(h.duration, f.found), h.duration IS NULL AND f.found IS NOT NULL
FROM history_rows h LEFT JOIN found f ON f.id = h.id AND f.n = 1
"""


HISTORY_DURATION_REPAIR_SQL = _duration_repair_sql()
