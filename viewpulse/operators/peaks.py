"""Window peaks, the per-title leaderboard and its top entries.

A window peak is the highest score of one video id and title within a
one-minute tumbling window.  The leaderboard keeps, per title, the peak of
the latest window (the higher score on equal windows), so a score may fall
when a later window is lower; entries never expire.  Keeping the latest
peak is a maximum over ``(window_start, score)``: merging a batch twice, or
in any order, gives the same board.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WINDOW = "1 minute"
WATERMARK_DELAY = "2 minutes"
TOP_K = 10


def _minute_floor(ts: Column, seconds: int) -> Column:
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(seconds * 1_000_000)))


def window_peaks(observations: DataFrame, time_col: str = "event_time",
                 size_seconds: int = 60) -> DataFrame:
    """Highest non-null score per (tumbling window, id, title), in batch.

    Windows are aligned to the epoch (so to the UTC minute).  Rows without
    a time join no window; their group is dropped after aggregating, which
    keeps the filter from being pushed below a message decode.
    """
    start = _minute_floor(F.col(time_col), size_seconds)
    peaks = (observations.groupBy(start.alias("window_start"), "id", "title")
             .agg(F.max("engagement_score").alias("score"),
                  F.count(time_col).alias("_timed")))
    return peaks.where(F.col("_timed") > 0).select(
        "window_start",
        (F.col("window_start") + F.expr(f"INTERVAL {size_seconds} SECONDS")).alias("window_end"),
        "id", "title", "score")


def streaming_window_peaks(observations: DataFrame, time_col: str = "event_time",
                           size: str = WINDOW, watermark: str | None = WATERMARK_DELAY) -> DataFrame:
    """Window peaks of a stream, with an event-time watermark bounding state."""
    rows = observations
    if watermark:
        rows = rows.withWatermark(time_col, watermark)
    peaks = (rows.groupBy(F.window(time_col, size).alias("window"), "id", "title")
             .agg(F.max("engagement_score").alias("score")))
    return peaks.select(F.col("window.start").alias("window_start"),
                        F.col("window.end").alias("window_end"), "id", "title", "score")


def latest_per_title(peaks: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """Merge peaks into a board of one row per non-null title.

    ``previous`` is an existing board ``(title, window_start, score)``.
    A title keeps the candidate with the latest ``window_start``; equal
    windows keep the higher score.  Null titles and null scores are skipped
    (the null-title group is dropped after aggregating).
    """
    candidates = peaks.select("title", "window_start", "score")
    if previous is not None:
        candidates = candidates.unionByName(previous.select("title", "window_start", "score"))
    scored = F.when(F.col("score").isNotNull(), F.struct("window_start", "score"))
    best = (candidates.groupBy("title")
            .agg(F.max(scored).alias("best"), F.count("title").alias("_titled")))
    return best.where((F.col("_titled") > 0) & F.col("best").isNotNull()).select(
        "title", F.col("best.window_start").alias("window_start"),
        F.col("best.score").alias("score"))


def ranking_order() -> list[Column]:
    """Board order: score descending, then title in descending byte order."""
    return [F.col("score").desc(), F.col("title").desc()]


def top_entries(board: DataFrame, k: int = TOP_K, columns: tuple[str, ...] = ("title", "score")) -> DataFrame:
    """The ``k`` highest entries with their rank 1..k (a top-k, not a sort)."""
    top = board.orderBy(*ranking_order()).limit(k)
    rank = F.row_number().over(Window.orderBy(*ranking_order())).cast("int")
    return top.select(rank.alias("rank"), *columns)
