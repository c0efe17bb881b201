"""Order-dependent scans over a partitioned log, without one task per partition.

A topic partition can hold a large share of all records, so a window that
is partitioned only by topic partition would send all of them to a single
task.  ``running_max_before`` splits each partition's offsets into blocks:
block summaries give the maximum of all earlier blocks, and a window over
one block at a time finishes the scan.  Every task then sees at most one
block of rows (plus one summary row per block).  ``with_previous`` finds the
row before each row in the same way, with an hour of one key as the block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_SIZE = 1 << 20


def running_max_before(df: DataFrame, group_col: str, order_col: str, value_col: str,
                       out_col: str, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Add ``out_col``: the maximum ``value_col`` over earlier rows of the group.

    Earlier means a smaller ``order_col`` (an integer such as an offset);
    the first row of a group, or one with only null values before it, gets
    null.  Exact for any block size.
    """
    blocked = df.withColumn("_block", F.floor(F.col(order_col) / F.lit(block_size)))
    summary = blocked.groupBy(group_col, "_block").agg(F.max(value_col).alias("_block_max"))
    earlier_blocks = Window.partitionBy(group_col).orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    prefix = summary.select(group_col, "_block",
                            F.max("_block_max").over(earlier_blocks).alias("_prefix_max"))
    within = Window.partitionBy(group_col, "_block").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, -1)
    scanned = blocked.withColumn("_within_max", F.max(value_col).over(within))
    joined = scanned.join(prefix, [group_col, "_block"], "left")
    return joined.withColumn(out_col, F.greatest("_prefix_max", "_within_max")).drop(
        "_block", "_prefix_max", "_within_max")


def with_previous(rows: DataFrame, key: str, time: str, order: list[str], values: list[str]) -> DataFrame:
    """Add ``previous``: ``order`` and ``values`` of the key's row just before, null for its first.

    ``order`` starts with ``time`` and identifies a row of a key.
    """
    rows = rows.withColumn("_hour", F.date_trunc("hour", time))
    row = F.struct(*order, *values)
    last = rows.groupBy(key, "_hour").agg(F.max(row).alias("_last"))
    by_hour = Window.partitionBy(key).orderBy("_hour")
    carried = last.select(key, "_hour", F.lag("_last").over(by_hour).alias("_carried"))
    within = F.lag(row).over(Window.partitionBy(key, "_hour").orderBy(*order))
    return rows.withColumn("_within", within).join(carried, [key, "_hour"]).withColumn(
        "previous", F.coalesce("_within", "_carried")).drop("_hour", "_within", "_carried")
