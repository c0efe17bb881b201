"""The dashboard over what the consumer wrote, against the same reports from DuckDB."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import duck_rows
from viewpulse.functions.labels import whole_average
from viewpulse.plans import dashboard, history, streams
from viewpulse.sources.tables import read_table


@pytest.fixture(scope="module")
def lines(spark, root):
    found = {}
    for row in dashboard.topic_to_dashboard(spark, root).orderBy("report", "position").collect():
        found.setdefault(row["report"], []).append(row)
    return found


def test_reports_follow_from_the_topic(lines, root, duck_for):
    con = duck_for(root)
    board = duck_rows(con, f"SELECT title, score FROM ({streams.STREAM_JOB_SQL}) ORDER BY score DESC, title DESC LIMIT 10")
    assert [(r["label"], r["value"]) for r in lines["live_top10"]] == board
    facts = f"({streams.TOPIC_TO_WAREHOUSE_SQL})"
    series = duck_rows(con, f"SELECT upload_date::VARCHAR, sum(engagement_score) FROM {facts} GROUP BY ALL ORDER BY 1")
    assert [(r["label"], r["value"]) for r in lines["engagement_series"]] == series
    average, = duck_rows(con, f"SELECT sum(engagement_score), count(engagement_score) FROM {facts}")
    assert lines["average_engagement"][0]["value"] == round(average[0] / average[1])
    assert lines["observation_count"][0]["value"] == duck_rows(con, "SELECT count(*) FROM topic_records")[0][0]
    winners = duck_rows(con, f"""
      WITH h AS ({streams.HISTORY_STREAM_SQL}), n AS (SELECT max(upload_date) AS d FROM h)
      SELECT arg_min(title, (-view_count::HUGEINT, event_time IS NULL, event_time, "partition", "offset")), max(view_count)
      FROM h, n, (VALUES (0), (7), (30)) AS p(days) WHERE upload_date >= d - days::INT GROUP BY days ORDER BY days""")
    assert [(lines[k][0]["label"], lines[k][0]["value"]) for k in ("top_day", "top_week", "top_month")] == winners
    assert all(r["value_label"] == (None if r["value"] is None else f"{r['value']:,}") for rows in lines.values() for r in rows)
    assert [r["position"] for r in lines["top_videos"]] == list(range(1, len(lines["top_videos"]) + 1))


def test_whole_average_rounds_halves_to_even(spark):
    rows = spark.createDataFrame([(5, 2), (7, 2), (-5, 2), (10, 3), (2**62, 1), (None, 0)], "total long, n long")
    found = [r[0] for r in rows.select(whole_average(F.col("total"), F.col("n"))).collect()]
    assert found == [2, 4, -2, 3, 2**62, None]


def test_arrival_days_are_micro_batches(spark, root, tmp_path):
    topic = read_table(spark, root, "topic_records")
    stream = streams.arrivals_by_day(spark, topic, str(tmp_path))
    target = f"{tmp_path}/seen"
    stream.writeStream.foreachBatch(lambda batch, n: batch.withColumn("batch", F.lit(n)).write.mode("append").parquet(target)).option(
        "checkpointLocation", f"{tmp_path}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    seen = spark.read.parquet(target)
    assert seen.count() == topic.count()
    assert seen.groupBy("batch").agg(F.countDistinct(F.to_date("timestamp")).alias("days")).where("days > 2").isEmpty()


def test_dashboard_refresh_counts_its_outputs(spark, root):
    rows = {r["output"]: r["rows"] for r in dashboard.dashboard_refresh(spark, root).collect()}
    assert set(rows) == set(dashboard.OUTPUTS)
    assert rows["explorer"] == history.explore_history(spark, root).count() and rows["observation_count"] == 1
