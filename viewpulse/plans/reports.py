"""Dashboard reports over the warehouse and the live leaderboard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewpulse.operators.peaks import top_entries
from viewpulse.session import use_utc
from viewpulse.sources.tables import read_table

TOP_K = 10


def total(scores: str) -> Column:
    """The exact sum of whole numbers; null if it leaves the 64-bit range."""
    return F.sum(F.col(scores).cast("decimal(20,0)")).try_cast("bigint")


def engagement_by_title_of(fact: DataFrame, dim_video: DataFrame) -> DataFrame:
    """Summed fact score per video title; videos sharing a title add up."""
    joined = fact.select("video_key", "engagement_score").join(
        dim_video.select("video_key", "title"), "video_key")
    return joined.groupBy("title").agg(total("engagement_score").alias("total_engagement"),
                                       F.count("*").alias("facts"))


def engagement_by_title(spark: SparkSession, root: str) -> DataFrame:
    """Total engagement score per title over the warehouse facts."""
    return engagement_by_title_of(read_table(spark, root, "fact_engagement"),
                                  read_table(spark, root, "dim_video"))


def top_titles(totals: DataFrame) -> DataFrame:
    """The ten titles with the highest total (ties: title ascending; null totals last)."""
    order = [F.col("total_engagement").desc(), F.col("title").asc_nulls_last()]
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return totals.orderBy(*order).limit(TOP_K).select(rank.alias("rank"), "title", "total_engagement")


def top_videos(spark: SparkSession, root: str) -> DataFrame:
    """The ten titles with the highest total fact score."""
    return top_titles(engagement_by_title(spark, root))


def average_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Mean fact score (null without facts) and the number of facts."""
    fact = read_table(spark, root, "fact_engagement")
    return fact.agg(F.avg("engagement_score").alias("average_score"),
                    F.count("*").alias("facts"))


def engagement_by_date_of(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Summed fact score per upload date (the date dimension is calendar-sized)."""
    joined = fact.select("date_key", "engagement_score").join(
        F.broadcast(dim_date.select("date_key", "date")), "date_key")
    return joined.groupBy("date").agg(total("engagement_score").alias("total_engagement"))


def engagement_by_upload_date(spark: SparkSession, root: str) -> DataFrame:
    """Total fact score per upload date."""
    use_utc(spark)
    return engagement_by_date_of(read_table(spark, root, "fact_engagement"),
                                 read_table(spark, root, "dim_date"))


def engagement_series(spark: SparkSession, root: str) -> DataFrame:
    """The daily series for charting: dates as UTC midnight, in date order."""
    daily = engagement_by_upload_date(spark, root)
    return daily.select(F.col("date").cast("timestamp").alias("day_start"),
                        "total_engagement").orderBy("day_start")


def live_top10(spark: SparkSession, root: str) -> DataFrame:
    """The ten highest leaderboard entries (ties: title descending)."""
    return top_entries(read_table(spark, root, "ranking_board"), TOP_K)


def engagement_cube_of(fact: DataFrame, dim_date: DataFrame, dim_platform: DataFrame) -> DataFrame:
    """Facts and their summed score by year, month, day and platform, with every subtotal, in one pass."""
    dates = dim_date.select("date_key", "year", "month", "day")
    joined = fact.join(F.broadcast(dates), "date_key").join(dim_platform, "platform_key")
    parts = ["year", "month", "day"]
    sets = [[*parts[:n], *platform] for n in range(4) for platform in ([], ["platform"])]
    cube = joined.groupingSets(sets, *parts, "platform").agg(
        F.grouping("year").alias("no_year"), F.grouping("month").alias("no_month"), F.grouping("day").alias("no_day"),
        (F.grouping("platform") == 1).alias("all_platforms"), F.count("*").alias("facts"),
        total("engagement_score").alias("total_engagement"))
    level = F.when(F.col("no_year") == 1, "all").when(F.col("no_month") == 1, "year").when(
        F.col("no_day") == 1, "month").otherwise("day")
    return cube.select(level.alias("date_level"), *parts, "all_platforms", "platform", "facts", "total_engagement")


def engagement_cube(spark: SparkSession, root: str) -> DataFrame:
    """Engagement totals of the warehouse with all subtotals and the grand total."""
    return engagement_cube_of(*[read_table(spark, root, name) for name in ("fact_engagement", "dim_date", "dim_platform")])


# --- Oracle SQL (DuckDB) -------------------------------------------------

ENGAGEMENT_BY_TITLE_SQL = """
SELECT v.title, CAST(sum(f.engagement_score) AS BIGINT) AS total_engagement, count(*) AS facts
FROM fact_engagement f JOIN dim_video v USING (video_key) GROUP BY v.title
"""
TOP_VIDEOS_SQL = f"""
WITH t AS ({ENGAGEMENT_BY_TITLE_SQL})
SELECT CAST(row_number() OVER (ORDER BY total_engagement DESC, title ASC NULLS LAST) AS INTEGER) AS rank,
       title, total_engagement
FROM t ORDER BY total_engagement DESC, title ASC NULLS LAST LIMIT 10
"""
AVERAGE_ENGAGEMENT_SQL = """
SELECT avg(engagement_score)::DOUBLE AS average_score, count(*) AS facts FROM fact_engagement
"""
ENGAGEMENT_BY_UPLOAD_DATE_SQL = """
SELECT d.date, CAST(sum(f.engagement_score) AS BIGINT) AS total_engagement
FROM fact_engagement f JOIN dim_date d USING (date_key) GROUP BY d.date
"""
ENGAGEMENT_SERIES_SQL = f"""
WITH t AS ({ENGAGEMENT_BY_UPLOAD_DATE_SQL})
SELECT CAST(date AS TIMESTAMP) AS day_start, total_engagement FROM t ORDER BY day_start
"""
LIVE_TOP10_SQL = """
SELECT CAST(row_number() OVER (ORDER BY score DESC, title DESC) AS INTEGER) AS rank, title, score
FROM ranking_board ORDER BY score DESC, title DESC LIMIT 10
"""

ENGAGEMENT_CUBE_SQL = """
WITH cube AS (
  SELECT d.year, d.month, d.day, p.platform, grouping(d.year) AS gy, grouping(d.month) AS gm, grouping(d.day) AS gd,
         grouping(p.platform) AS gp, count(*) AS facts, try_cast(sum(f.engagement_score) AS BIGINT) AS total_engagement
  FROM fact_engagement f JOIN dim_date d USING (date_key) JOIN dim_platform p USING (platform_key)
  GROUP BY GROUPING SETS ((), (d.year), (d.year, d.month), (d.year, d.month, d.day), (p.platform), (d.year, p.platform),
                          (d.year, d.month, p.platform), (d.year, d.month, d.day, p.platform))
)
SELECT CASE WHEN gy = 1 THEN 'all' WHEN gm = 1 THEN 'year' WHEN gd = 1 THEN 'month' ELSE 'day' END AS date_level,
       year, month, day, gp = 1 AS all_platforms, platform, facts, total_engagement
FROM cube
"""
