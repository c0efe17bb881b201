"""Every dashboard output in one run, over stored tables or over what the consumer wrote."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewpulse.functions.labels import views_label, whole_average
from viewpulse.operators.peaks import top_entries
from viewpulse.plans import history, reports
from viewpulse.plans.warehouse import load_warehouse, streamed_history
from viewpulse.session import scratch_path, use_utc
from viewpulse.sources.tables import table_path
from viewpulse.sources.topic import read_topic_stream
from viewpulse.sources.versioned import VersionedTable
from viewpulse.sources.warehouse import Warehouse
from viewpulse.streaming.consumer import ConsumerPaths, run_consumer
from viewpulse.streaming.history import read_history
from viewpulse.streaming.leaderboard import board_table, current_board

OUTPUTS = {
    "live_top10": reports.live_top10,
    "period_winners": history.headline_labels,
    "top_videos": reports.top_videos,
    "average_engagement": reports.average_engagement,
    "observation_count": history.observation_count,
    "engagement_series": reports.engagement_series,
    "explorer": history.explore_history,
}


def refresh_dashboard(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Write each dashboard output as a new version under ``target``.

    Returns one row per output with the number of rows it now holds.
    """
    summary = None
    for name, query in OUTPUTS.items():
        table = VersionedTable(spark, f"{target.rstrip('/')}/{name}")
        table.write(query(spark, root))
        counted = table.read().agg(F.count("*").alias("rows")).select(
            F.lit(name).alias("output"), "rows")
        summary = counted if summary is None else summary.unionByName(counted)
    return summary


def dashboard_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the live top ten, period winners, reports and default explorer."""
    return refresh_dashboard(spark, root, scratch_path(spark, "dashboard"))


def explore_streamed(streamed: DataFrame) -> DataFrame:
    """The default explorer over history that the consumer wrote."""
    return history.explore(streamed.withColumn("parsed_date", F.col("upload_date")), *history.EVERY_DATE,
                           order=("partition", "offset"))


def dashboard_lines(board: DataFrame, streamed: DataFrame, wh: Warehouse) -> DataFrame:
    """Every report over the consumer's leaderboard and history and their warehouse.

    One row per line: ``report, position, label, value, value_label``.
    """
    facts = wh.read("fact_engagement")
    one = F.lit(1).alias("position")
    no_label = F.lit(None).cast("string").alias("label")
    time = F.unix_micros("event_time")
    winners = history.period_winners(
        streamed.withColumn("parsed_date", F.col("upload_date")),
        [-time, -F.col("partition"), -F.col("offset")], ["title", "view_count"])
    by_date = reports.engagement_by_date_of(facts, wh.read("dim_date"))
    lines = [
        top_entries(board).select(F.lit("live_top10").alias("report"), F.col("rank").alias("position"),
                                  F.col("title").alias("label"), F.col("score").alias("value")),
        winners.select(F.concat(F.lit("top_"), "period").alias("report"), one, F.col("title").alias("label"),
                       F.col("view_count").alias("value")),
        reports.top_titles(reports.engagement_by_title_of(facts, wh.read("dim_video"))).select(
            F.lit("top_videos").alias("report"), F.col("rank").alias("position"), F.col("title").alias("label"),
            F.col("total_engagement").alias("value")),
        facts.agg(F.sum(F.col("engagement_score").cast("decimal(20,0)")).alias("total"),
                  F.count("engagement_score").alias("n")).select(
            F.lit("average_engagement").alias("report"), one, no_label,
            whole_average(F.col("total"), F.col("n")).alias("value")),
        streamed.agg(F.count(F.lit(1)).alias("value")).select(
            F.lit("observation_count").alias("report"), one, no_label, "value"),
        by_date.select(F.lit("engagement_series").alias("report"),
                       F.row_number().over(Window.orderBy("date")).alias("position"),
                       F.col("date").cast("string").alias("label"), F.col("total_engagement").alias("value")),
    ]
    return reduce(DataFrame.unionByName, lines).withColumn("value_label", views_label(F.col("value")))


def topic_to_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """From the topic to the reports: consume it, load the warehouse, report on both."""
    use_utc(spark)
    work = scratch_path(spark, "topic_to_dashboard")
    paths = ConsumerPaths.under(work)
    run_consumer(spark, read_topic_stream(spark, table_path(root, "topic_records")), paths)
    streamed = read_history(spark, paths.history)
    wh = Warehouse(spark, f"{work}/warehouse")
    load_warehouse(wh, streamed_history(streamed))
    VersionedTable(spark, f"{work}/explorer").write(explore_streamed(streamed))
    lines = VersionedTable(spark, f"{work}/reports")
    lines.write(dashboard_lines(current_board(board_table(spark, paths.board)), streamed, wh))
    return lines.read()
