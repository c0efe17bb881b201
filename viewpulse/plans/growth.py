"""What videos gain: views during their stays on the chart, and views to come."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewpulse.functions.json_fields import computed_once, field_value, json_text
from viewpulse.operators.decode import decode_messages
from viewpulse.operators.dedup import distinct_messages
from viewpulse.operators.history import without_replays
from viewpulse.operators.ingest import chart_items, item_values
from viewpulse.plans.polls import ITEMS_SQL
from viewpulse.plans.topic import DECODED_TOPIC_SQL
from viewpulse.plans.trends import CHART_RUNS_SQL, numbered_charts, runs_on_chart
from viewpulse.session import use_utc, work_root
from viewpulse.sources.tables import read_table

# A moment after every message, for runs that are still going on.
OPEN_END = "9999-12-31"


def runs_with_end(polls: DataFrame) -> DataFrame:
    """Chart runs with ``left_at``, the time of the first chart without the video; null if there is none yet."""
    charts = numbered_charts(polls)
    following = charts.select("region", (F.col("number") - 1).alias("number"), F.col("polled_at").alias("left_at"))
    return runs_on_chart(charts.join(following, ["region", "number"], "left"), keep=("left_at",))


def state_before(moments: DataFrame, messages: DataFrame) -> DataFrame:
    """Add to ``moments`` (``id, at``) what was known of the video just before.

    ``sent`` counts its earlier messages and ``seen`` has the last one with
    a view count.  Moments and messages of a video are sorted together one
    hour at a time; each hour starts with what the hours before it add up to.
    """
    counted = F.when(F.col("view_count") != 0, F.struct("event_time", "last", "view_count"))
    columns = [name for name in moments.columns if name != "id" and name != "at"]
    marks = moments.select("id", "at", F.lit(0).alias("sends"), F.struct(*columns).alias("moment"))
    sends = messages.select("id", F.col("event_time").alias("at"), F.lit(1).alias("sends"), counted.alias("view"))
    work_root(moments.sparkSession)
    # Both steps below start from a table, so that no message is decoded twice.
    timeline = marks.unionByName(sends, allowMissingColumns=True).withColumn("hour", F.date_trunc("hour", "at")).checkpoint()

    hours = timeline.groupBy("id", "hour").agg(F.sum("sends").alias("sends"), F.max("view").alias("view"))
    earlier = Window.partitionBy("id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select("id", "hour", F.sum("sends").over(earlier).alias("sent_earlier"),
                           F.max("view").over(earlier).alias("seen_earlier"))
    # At the same time the moment comes first, so that message isn't before it.
    so_far = Window.partitionBy("id", "hour").orderBy("at", "sends").rowsBetween(Window.unboundedPreceding, -1)
    scanned = timeline.withColumns({"sent_now": F.sum("sends").over(so_far), "seen_now": F.max("view").over(so_far)})
    return scanned.where(F.col("moment").isNotNull()).join(carried, ["id", "hour"]).select(
        "id", "at", "moment.*", (F.coalesce("sent_now", F.lit(0)) + F.coalesce("sent_earlier", F.lit(0))).alias("sent"),
        F.coalesce("seen_now", "seen_earlier").alias("seen"))


def growth_of_runs(polls: DataFrame, records: DataFrame) -> DataFrame:
    """Messages sent and views gained during each chart run; redelivered messages count once."""
    decoded = decode_messages(records.withColumn("digest", F.sha2("value", 256)), keep=("digest", "partition", "offset"))
    messages = distinct_messages(decoded, ["id", "event_time", "view_count"]).where(
        F.col("id").isNotNull() & F.col("event_time").isNotNull())
    edges = F.array(F.struct(F.col("entered_at").alias("at"), F.lit(True).alias("enters")),
                    F.struct(F.coalesce("left_at", F.lit(OPEN_END).cast("timestamp")).alias("at"), F.lit(False).alias("enters")))
    moments = runs_with_end(polls).select("region", "id", "first_poll_id", F.explode(edges).alias("edge")).select(
        "region", "id", "first_poll_id", "edge.*")

    def at(entering: bool, value: str) -> Column:
        return F.max(F.when(F.col("enters") == entering, F.col(value)))

    runs = state_before(moments, messages).groupBy("region", "id", "first_poll_id").agg(
        (at(False, "sent") - at(True, "sent")).alias("messages"),
        at(True, "seen.view_count").alias("views_before"), at(False, "seen.view_count").alias("views_after"))
    return runs.withColumn("views_gained", F.try_subtract("views_after", "views_before"))


def chart_run_growth(spark: SparkSession, root: str) -> DataFrame:
    """What each stay on the trending chart brought its video."""
    use_utc(spark)
    return growth_of_runs(read_table(spark, root, "trending_polls"), read_table(spark, root, "topic_records"))


def snapshots_at_polls(polls: DataFrame, records: DataFrame) -> DataFrame:
    """Each polled chart item with the video's last message before the poll that has a view count.

    ``views_since`` is what the chart shows beyond that message.  Items
    without an id that is text are left out; the message's columns are null
    if there was none yet.
    """
    item = item_values(F.col("item"))
    items = chart_items(polls).select("poll_id", F.col("item_index").cast("int").alias("item_index"), F.col("polled_at").alias("at"),
                                      json_text(field_value(F.col("item"), "id")).alias("id"), item["view_count"].alias("views"))
    messages = computed_once(decode_messages(records).select(
        "id", "event_time", "view_count", F.struct("partition", "offset").alias("last"))).where(
        F.col("id").isNotNull() & F.col("event_time").isNotNull())
    return state_before(items.where("id != ''"), messages).select(
        "poll_id", "item_index", "id", F.col("at").alias("polled_at"), "views", F.col("seen.event_time").alias("message_time"),
        F.col("seen.view_count").alias("message_views"), F.try_subtract("views", "seen.view_count").alias("views_since"))


def poll_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """How far the topic had come for each chart item when it was polled."""
    use_utc(spark)
    return snapshots_at_polls(read_table(spark, root, "trending_polls"), read_table(spark, root, "topic_records"))


def runs_of_messages(polls: DataFrame, records: DataFrame) -> DataFrame:
    """Each topic record with the chart run of its video that it was sent in; nulls if it was in none.

    A video on the charts of several regions gives a row for each.  Runs are
    cut into hours, so a record is compared only with the runs of its hour.
    """
    messages = decode_messages(records).select("partition", "offset", "id", "event_time").withColumn(
        "hour", F.date_trunc("hour", "event_time"))
    newest = messages.agg(F.max("event_time")).scalar()
    runs = runs_with_end(polls).select("region", "id", "first_poll_id", "entered_at", "left_at")
    until = F.greatest(F.coalesce("left_at", newest), F.col("entered_at"))
    hours = F.sequence(F.date_trunc("hour", "entered_at"), F.date_trunc("hour", until), F.expr("INTERVAL 1 HOUR"))
    # From a table, the join can be split where a video has very many records in an hour.
    spans = runs.withColumn("hour", F.explode(hours)).withColumnsRenamed({"id": "run_id", "hour": "run_hour"}).checkpoint()
    inside = (F.col("id") == F.col("run_id")) & (F.col("hour") == F.col("run_hour")) & (
        F.col("event_time") >= F.col("entered_at")) & (F.col("left_at").isNull() | (F.col("event_time") < F.col("left_at")))
    return messages.join(spans, inside, "left").select("partition", "offset", "id", "event_time", "region", "first_poll_id")


def message_chart_runs(spark: SparkSession, root: str) -> DataFrame:
    """Which stay on the chart each message belongs to."""
    use_utc(spark)
    return runs_of_messages(read_table(spark, root, "trending_polls"), read_table(spark, root, "topic_records"))


def forecast_views(history: DataFrame, days: int = 7) -> DataFrame:
    """Views of the newest ``days``, predicted from the snapshots before them: ``seq, id, predicted_views``.

    A video goes on from its last earlier count at the rate of a straight
    line through all its earlier ones, and never falls below zero.  One row
    for each snapshot of the newest days whose video was known before.
    """
    rows = without_replays(history.where(F.col("id").isNotNull() & (F.col("view_count") != 0)).select(
        "seq", "id", "timestamp", "view_count"))
    split = history.where(F.col("id").isNotNull() & (F.col("view_count") != 0)).agg(
        F.max("timestamp") - F.expr(f"INTERVAL {days} DAYS")).scalar()
    # Hours from the split keep the sums of the regression small.
    rows = rows.withColumn("hours", (F.unix_micros("timestamp") - F.unix_micros(split)) / F.lit(3_600_000_000))
    known = rows.where(F.col("hours") < 0).groupBy("id").agg(
        F.regr_slope("view_count", "hours").alias("rate"), F.max(F.struct("hours", "seq", "view_count")).alias("last"))
    expected = F.col("last.view_count") + F.coalesce("rate", F.lit(0.0)) * (F.col("hours") - F.col("last.hours"))
    return rows.where(F.col("hours") >= 0).join(known, "id").select(
        "seq", "id", F.greatest(expected, F.lit(0.0)).alias("predicted_views"))


def view_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Each video's view counts in the newest week of history, forecast from the time before."""
    use_utc(spark)
    return forecast_views(read_table(spark, root, "history_rows"))


# --- The same result in DuckDB -------------------------------------------

_SPANS_SQL = f"""runs AS ({CHART_RUNS_SQL}), {DECODED_TOPIC_SQL},
named AS (SELECT * FROM runs AS r(region, id, first_poll_id, last_poll_id, entered_at, last_seen_at, polls, best_position)),
charts AS (
  SELECT region, poll_id, lead(polled_at) OVER (PARTITION BY region ORDER BY polled_at, poll_id) AS left_at
  FROM trending_polls
  WHERE http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND json_type(body, '$.error') IS NULL
    AND json_type(body, '$.items') = 'ARRAY' AND json_array_length(body, '$.items') > 0 ELSE false END
),
spans AS (
  SELECT n.region, n.id, n.first_poll_id, n.entered_at, c.left_at
  FROM named n JOIN charts c ON c.region = n.region AND c.poll_id = n.last_poll_id
)"""

MESSAGE_CHART_RUNS_SQL = f"""
WITH {_SPANS_SQL}
SELECT d."partition", d."offset", d.id, d.event_time, s.region, s.first_poll_id
FROM decoded d LEFT JOIN spans s ON s.id = d.id AND d.event_time >= s.entered_at AND (s.left_at IS NULL OR d.event_time < s.left_at)
"""

POLL_SNAPSHOTS_SQL = f"""
WITH {DECODED_TOPIC_SQL}, {ITEMS_SQL},
listed AS (
  SELECT c.poll_id, CAST(c.item_index AS INTEGER) AS item_index, c.id, c.polled_at, c.view_count AS views
  FROM counted c JOIN items i USING (poll_id, item_index) WHERE json_type(i.item, '$.id') = 'VARCHAR' AND c.id <> ''
),
matched AS (
  SELECT l.poll_id, l.item_index, l.id, l.polled_at, l.views,
         last(struct_pack(d.event_time, d.view_count) ORDER BY d.event_time, d."partition", d."offset")
           FILTER (WHERE d.event_time IS NOT NULL) AS seen
  FROM listed l LEFT JOIN decoded d ON d.id = l.id AND d.event_time < l.polled_at AND d.view_count <> 0 GROUP BY ALL
)
SELECT poll_id, item_index, id, polled_at, views, seen.event_time, seen.view_count, try_cast(views::HUGEINT - seen.view_count AS BIGINT)
FROM matched
"""

CHART_RUN_GROWTH_SQL = f"""
WITH {_SPANS_SQL},
messages AS (
  SELECT t."value", d.id, d.event_time AS at, d.view_count AS views, (d."partition", d."offset") AS place
  FROM decoded d JOIN topic_records t USING ("partition", "offset") WHERE d.id IS NOT NULL AND d.event_time IS NOT NULL
),
measured AS (
  SELECT s.region, s.id, s.first_poll_id,
         count(DISTINCT m."value") FILTER (WHERE m.at >= s.entered_at AND (s.left_at IS NULL OR m.at < s.left_at)) AS messages,
         arg_max(m.views, (m.at, m.place)) FILTER (WHERE m.views <> 0 AND m.at < s.entered_at) AS views_before,
         arg_max(m.views, (m.at, m.place)) FILTER (WHERE m.views <> 0 AND (s.left_at IS NULL OR m.at < s.left_at)) AS views_after
  FROM spans s LEFT JOIN messages m ON m.id = s.id GROUP BY ALL
)
SELECT *, try_cast(views_after::HUGEINT - views_before AS BIGINT) FROM measured
"""
