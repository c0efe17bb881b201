"""Queries over stored history: clean-up, validation and the dashboard reads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewpulse import schemas
from viewpulse.functions.dates import parse_upload_date
from viewpulse.functions.labels import title_label, views_label
from viewpulse.operators.history import date_bounds, newest_date, with_parsed_date, without_replays
from viewpulse.operators.peaks import latest_per_title, window_peaks
from viewpulse.plans.topic import sql_upload_date
from viewpulse.session import scratch_path, use_utc
from viewpulse.sources.tables import read_table
from viewpulse.sources.versioned import VersionedTable

# Trailing periods of the headline, in days before the newest upload date.
PERIODS = (("day", 0), ("week", 7), ("month", 30))
ROW_COLUMNS = ("seq", "id", "title", "platform", "view_count", "like_count", "comment_count")

COMPACTED = T.StructType(
    [T.StructField(f.name, T.DateType()) if f.name == "upload_date" else f
     for f in schemas.HISTORY_ROWS.fields] + [T.StructField("upload_month", T.DateType())])
COMPACTED_COLUMNS = COMPACTED.fieldNames()


def _history(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "history_rows")


def observation_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of stored observations (every row, copies included)."""
    return _history(spark, root).agg(F.count("*").alias("observations"))


def platform_options(spark: SparkSession, root: str) -> DataFrame:
    """Distinct platform values, null included, compared exactly."""
    return _history(spark, root).select("platform").distinct()


def upload_date_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Oldest and newest parsed upload date."""
    return date_bounds(with_parsed_date(_history(spark, root)))


def history_replay_dedup(spark: SparkSession, root: str) -> DataFrame:
    """History without the rows a replayed batch stored twice."""
    cols = ("seq", "id", "title", "platform", "view_count", "like_count", "comment_count",
            "upload_date", "timestamp", "engagement_score")
    return without_replays(_history(spark, root).select(*cols))


def history_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Compacted history, rewritten as a table partitioned by upload month."""
    target = VersionedTable(spark, scratch_path(spark, "history_compacted"), COMPACTED)
    write_compacted(_history(spark, root), target)
    return target.read().select(*COMPACTED_COLUMNS)


def write_compacted(history: DataFrame, target: VersionedTable) -> str:
    """De-duplicate, type the upload date, write partitioned by upload month.

    Each call writes a complete new version of ``target``, so a rerun
    replaces the output; rows without a date form their own partition.
    """
    typed = without_replays(history).withColumn(
        "upload_date", parse_upload_date(F.col("upload_date")))
    typed = typed.withColumn("upload_month", F.trunc("upload_date", "month"))
    # As many tasks for each month as its data needs, and so as many files.
    return target.write(typed.select(*COMPACTED_COLUMNS).hint("rebalance", "upload_month"), partition_by=("upload_month",))


def upload_date_validation(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose non-null upload date text does not parse (strict load rejects)."""
    dated = with_parsed_date(_history(spark, root).select("seq", "upload_date"))
    bad = dated.where(F.col("upload_date").isNotNull() & F.col("parsed_date").isNull())
    return bad.select("seq", "upload_date").distinct()


def unloadable_history_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per distinct seq, each reason the row cannot become a fact."""
    dated = with_parsed_date(_history(spark, root).select("seq", "id", "platform", "upload_date"))
    reasons = F.array(
        F.when(F.col("id").isNull(), F.lit("null_id")),
        F.when(F.col("platform").isNull(), F.lit("null_platform")),
        F.when(F.col("parsed_date").isNull(), F.lit("bad_upload_date")))
    listed = dated.select("seq", F.filter(reasons, lambda r: r.isNotNull()).alias("_r"))
    return listed.select("seq", F.explode("_r").alias("reason")).distinct()


def _dated_rows(spark: SparkSession, root: str) -> DataFrame:
    return with_parsed_date(_history(spark, root))


def latest_day_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every row uploaded on the newest upload date (copies included)."""
    dated = _dated_rows(spark, root)
    rows = dated.where(F.col("parsed_date") == newest_date(dated))
    return rows.select(*ROW_COLUMNS, F.col("parsed_date").alias("upload_date"))


def trailing_days_rows(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Every row uploaded within ``days`` days of the newest upload date."""
    dated = _dated_rows(spark, root)
    rows = dated.where(F.col("parsed_date") >= F.date_sub(newest_date(dated), days))
    return rows.select(*ROW_COLUMNS, F.col("parsed_date").alias("upload_date"))


def period_winners(dated: DataFrame, ties: list[Column], keep: list[str]) -> DataFrame:
    """The most viewed row of the latest day, week and month: ``period, keep...``.

    Periods are anchored on the newest ``parsed_date`` and inclusive; among
    equal views the largest ``ties`` win.  One pass: a conditional maximum
    per period over a struct led by the ordering, so only three partial
    results per task cross the shuffle whatever the skew.
    """
    newest = newest_date(dated)
    best = F.struct(F.col("view_count").alias("_v"), *[tie.alias(f"_t{n}") for n, tie in enumerate(ties)],
                    F.struct(*keep).alias("row"))
    aggs = [F.max(F.when(F.col("parsed_date") >= F.date_sub(newest, days), best)).alias(name)
            for name, days in PERIODS]
    rows = F.explode(F.array(*[F.struct(F.lit(name).alias("period"), F.col(f"{name}.row").alias("row"))
                               for name, _ in PERIODS]))
    return dated.agg(*aggs).select(rows.alias("_p")).where(F.col("_p.row").isNotNull()).select("_p.period", "_p.row.*")


def most_viewed_by_period(spark: SparkSession, root: str) -> DataFrame:
    """The period winners of stored history; ties go to the earliest (timestamp, seq)."""
    return period_winners(_dated_rows(spark, root), [-F.unix_micros("timestamp"), -F.col("seq")],
                          ["seq", "id", "title", "view_count", "parsed_date"]).withColumnRenamed("parsed_date", "upload_date")


def headline_labels(spark: SparkSession, root: str) -> DataFrame:
    """Shortened title and formatted view count of each period winner."""
    winners = most_viewed_by_period(spark, root)
    return winners.select("period", title_label(F.col("title")).alias("title_label"),
                          views_label(F.col("view_count")).alias("views_label"))


# The explorer's default range: any row that has an upload date.
EVERY_DATE = (dt.date.min, dt.date.max)


def explore(dated: DataFrame, start: dt.date | None = None, end: dt.date | None = None,
            platforms: list[str | None] | None = None, order: tuple[str, ...] = ("seq",)) -> DataFrame:
    """The explorer: filter by inclusive date range and platforms, sort by views.

    ``dated`` is history with its ``parsed_date``.  The range counts only if
    both its ends are given; rows without a date are then left out.  An
    empty or missing platform list keeps every row; a listed ``None`` keeps
    rows without a platform.  Equal views are sorted by ``order``.  No
    limit, no de-dup.
    """
    if start is not None and end is not None:
        first, last = (F.lit(day.isoformat()).cast("date") for day in (start, end))
        dated = dated.where(F.col("parsed_date").between(first, last))
    if platforms:
        named = [p for p in platforms if p is not None]
        keep = F.col("platform").isin(named) if named else F.lit(False)
        if any(p is None for p in platforms):
            keep = keep | F.col("platform").isNull()
        dated = dated.where(keep)
    return dated.orderBy(F.col("view_count").desc(), *order).select(
        F.col("parsed_date").alias("upload_date"), "title", "platform", F.col("view_count").alias("views"),
        F.col("like_count").alias("likes"), F.col("comment_count").alias("comments"))


def explore_history(spark: SparkSession, root: str) -> DataFrame:
    """The explorer with its defaults: every date and every platform."""
    return explore(_dated_rows(spark, root), *EVERY_DATE)


def explore_history_filtered(spark: SparkSession, root: str) -> DataFrame:
    """The explorer for February 2026 on 'clips' and on rows without a platform."""
    return explore(_dated_rows(spark, root), dt.date(2026, 2, 1), dt.date(2026, 2, 28),
                   ["clips", None])


def leaderboard_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """The per-title leaderboard rebuilt in batch from stored history."""
    peaks = window_peaks(_history(spark, root), time_col="timestamp")
    return latest_per_title(peaks)


# --- Oracle SQL (DuckDB) -------------------------------------------------

_DATED_SQL = f"dated AS (SELECT *, {sql_upload_date('upload_date')} AS parsed_date FROM history_rows)"

OBSERVATION_COUNT_SQL = "SELECT count(*) AS observations FROM history_rows"
PLATFORM_OPTIONS_SQL = "SELECT DISTINCT platform FROM history_rows"
UPLOAD_DATE_BOUNDS_SQL = f"WITH {_DATED_SQL} SELECT min(parsed_date) AS oldest, max(parsed_date) AS newest FROM dated"
HISTORY_REPLAY_DEDUP_SQL = """
SELECT DISTINCT seq, id, title, platform, view_count, like_count, comment_count, upload_date,
       "timestamp", engagement_score FROM history_rows
"""
HISTORY_COMPACTION_SQL = f"""
WITH {_DATED_SQL}
SELECT DISTINCT seq, id, title, platform, view_count, like_count, dislike_count, comment_count,
       country, locality, parsed_date AS upload_date, duration, extraction_date, "timestamp",
       retention, engagement_score, date_trunc('month', parsed_date)::DATE AS upload_month
FROM dated
"""
UPLOAD_DATE_VALIDATION_SQL = f"""
WITH {_DATED_SQL}
SELECT DISTINCT seq, upload_date FROM dated WHERE upload_date IS NOT NULL AND parsed_date IS NULL
"""
UNLOADABLE_HISTORY_ROWS_SQL = f"""
WITH {_DATED_SQL}
SELECT DISTINCT seq, 'null_id' AS reason FROM dated WHERE id IS NULL
UNION SELECT DISTINCT seq, 'null_platform' FROM dated WHERE platform IS NULL
UNION SELECT DISTINCT seq, 'bad_upload_date' FROM dated WHERE parsed_date IS NULL
"""
LATEST_DAY_ROWS_SQL = f"""
WITH {_DATED_SQL}
SELECT seq, id, title, platform, view_count, like_count, comment_count, parsed_date AS upload_date
FROM dated WHERE parsed_date = (SELECT max(parsed_date) FROM dated)
"""
TRAILING_DAYS_ROWS_SQL = f"""
WITH {_DATED_SQL}
SELECT seq, id, title, platform, view_count, like_count, comment_count, parsed_date AS upload_date
FROM dated WHERE parsed_date >= (SELECT max(parsed_date) FROM dated) - INTERVAL 7 DAY
"""
MOST_VIEWED_BY_PERIOD_SQL = f"""
WITH {_DATED_SQL},
periods(period, days, ord) AS (VALUES ('day', 0, 1), ('week', 7, 2), ('month', 30, 3)),
ranked AS (
  SELECT p.period, p.ord, d.seq, d.id, d.title, d.view_count, d.parsed_date AS upload_date,
         row_number() OVER (PARTITION BY p.period ORDER BY d.view_count DESC, d."timestamp", d.seq) AS rn
  FROM dated d JOIN periods p
    ON d.parsed_date >= (SELECT max(parsed_date) FROM dated) - CAST(p.days AS INTEGER)
)
SELECT period, seq, id, title, view_count, upload_date FROM ranked WHERE rn = 1
"""
HEADLINE_LABELS_SQL = f"""
WITH winners AS ({MOST_VIEWED_BY_PERIOD_SQL})
SELECT period, substr(title, 1, 30) || '...' AS title_label,
       format('{{:,}}', view_count) AS views_label
FROM winners
"""
EXPLORE_HISTORY_SQL = f"""
WITH {_DATED_SQL}
SELECT parsed_date AS upload_date, title, platform, view_count AS views, like_count AS likes,
       comment_count AS comments
FROM dated WHERE parsed_date IS NOT NULL ORDER BY view_count DESC, seq
"""
EXPLORE_HISTORY_FILTERED_SQL = f"""
WITH {_DATED_SQL}
SELECT parsed_date AS upload_date, title, platform, view_count AS views, like_count AS likes,
       comment_count AS comments
FROM dated
WHERE parsed_date BETWEEN DATE '2026-02-01' AND DATE '2026-02-28'
  AND (platform = 'clips' OR platform IS NULL)
ORDER BY view_count DESC, seq
"""
LEADERBOARD_REBUILD_SQL = """
WITH peaks AS (
  SELECT date_trunc('minute', "timestamp") AS window_start, id, title, max(engagement_score) AS score
  FROM history_rows GROUP BY ALL
),
ranked AS (
  SELECT title, window_start, score,
         row_number() OVER (PARTITION BY title ORDER BY window_start DESC, score DESC) AS rn
  FROM peaks WHERE title IS NOT NULL AND score IS NOT NULL
)
SELECT title, window_start, score FROM ranked WHERE rn = 1
"""
