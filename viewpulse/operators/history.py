"""Stored history: typed dates, replay de-duplication and period anchors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewpulse.functions.dates import parse_upload_date


def with_parsed_date(history: DataFrame, name: str = "parsed_date") -> DataFrame:
    """Add the leniently parsed upload date (null when unparsable)."""
    return history.withColumn(name, parse_upload_date(F.col("upload_date")))


def without_replays(history: DataFrame) -> DataFrame:
    """One row per source sequence number.

    Rows that share ``seq`` are identical copies from a replayed batch, so a
    plain ``distinct`` removes them.  It groups on whole rows with hashing
    and map-side partial aggregation, so a video that fills a large share
    of the history causes no skew.
    """
    return history.distinct()


def newest_date(history_with_dates: DataFrame, col: str = "parsed_date") -> Column:
    """Scalar subquery: the newest parsed upload date (null for no dates)."""
    return history_with_dates.agg(F.max(col)).scalar()


def date_bounds(history_with_dates: DataFrame, col: str = "parsed_date") -> DataFrame:
    return history_with_dates.agg(F.min(col).alias("oldest"), F.max(col).alias("newest"))
