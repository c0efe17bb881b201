"""Relational history over JDBC: micro-batch appends and partitioned scans.

The database driver jar must be on the classpath; credentials come from
the caller's ``properties``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Append ``df`` to ``table``; each task writes its partition in batches."""
    df.write.mode("append").jdbc(url, table, properties=properties)


def append_batches(url: str, table: str, properties: dict[str, str]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` callback appending each micro-batch (at least once)."""
    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        jdbc_append(batch, url, table, properties)
    return each_batch


def start_history_jdbc(scored: DataFrame, url: str, table: str, properties: dict[str, str],
                       checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Stream scored observations into a relational history table."""
    writer = (scored.writeStream.foreachBatch(append_batches(url, table, properties))
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def jdbc_scan(spark: SparkSession, url: str, table: str, properties: dict[str, str],
              partition_column: str, lower: int, upper: int, partitions: int) -> DataFrame:
    """Read ``table`` in ``partitions`` parallel range queries on a numeric column."""
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower,
                           upperBound=upper, numPartitions=partitions, properties=properties)
