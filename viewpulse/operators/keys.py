"""Natural-key de-duplication and stable surrogate keys.

``earliest_per_key`` keeps one row per key, the first by an ordering, as an
aggregation (minimum of a struct led by the ordering) rather than a ranking
window: map-side partial aggregation then shrinks a key that holds a large
share of the rows before anything is shuffled.

``with_sequence_keys`` numbers new rows ``start + 1, start + 2, ...`` in key
order without a global single-task window: the rows are range-partitioned
and sorted, materialized (range bounds are sampled, so a recomputation
could move rows), and each partition adds the row counts of the partitions
before it.  Only one count per partition reaches a broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def earliest_per_key(df: DataFrame, keys: list[str], order: list[Column],
                     values: list[str]) -> DataFrame:
    """One row per ``keys``: the ``values`` of the row first by ``order``."""
    ordering = [c.alias(f"_o{i}") for i, c in enumerate(order)]
    first = F.min(F.struct(*ordering, *[F.col(v) for v in values])).alias("_first")
    picked = df.groupBy(*keys).agg(first)
    return picked.select(*keys, *[F.col(f"_first.{v}").alias(v) for v in values])


def absent_rows(incoming: DataFrame, existing: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``incoming`` whose key is not stored yet (insert-if-absent).

    An anti-join reading only the key columns of the stored table; a null
    key never matches, as in a unique index.
    """
    return incoming.join(existing.select(*keys), keys, "left_anti")


def next_key(existing: DataFrame, key_col: str) -> Column:
    """Scalar subquery: the current maximum key, 0 for an empty table."""
    return existing.agg(F.coalesce(F.max(key_col), F.lit(0)).cast("bigint")).scalar()


def with_sequence_keys(rows: DataFrame, order: list[str], start: Column, key_col: str) -> DataFrame:
    """Add ``key_col`` = ``start`` + rank of the row by ``order`` (1-based, dense).

    ``order`` must identify rows uniquely.  The result is materialized
    with a reliable checkpoint, so keys do not change if tasks are rerun.
    """
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()
    if ranged.isEmpty():
        return ranged.withColumn(key_col, F.lit(None).cast("bigint"))
    numbered = ranged.withColumns({"_part": F.spark_partition_id(),
                                   "_row": F.monotonically_increasing_id()})
    counts = numbered.groupBy("_part").agg(F.count("*").alias("_n"), F.min("_row").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", "_first",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    keyed = numbered.join(F.broadcast(offsets), "_part")
    key = start + F.col("_before") + (F.col("_row") - F.col("_first")) + F.lit(1)
    return keyed.withColumn(key_col, key.cast("bigint")).drop("_part", "_row", "_first", "_before")
