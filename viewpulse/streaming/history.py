"""Appending every scored topic record to the observation history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from viewpulse import schemas
from viewpulse.operators.decode import decode_messages


def scored_stream(records: DataFrame) -> DataFrame:
    """Topic records -> scored observations stamped with processing time."""
    return decode_messages(records, processing_time=True)


def start_history(records: DataFrame, target: str, checkpoint: str,
                  available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Append every scored record, unaggregated, to the Parquet folder ``target``.

    The file sink and its checkpoint make the append exactly-once: a
    restart resumes after the last committed batch.  Bad records are kept
    (their fields are null), so no record can stop the stream.
    """
    writer = (scored_stream(records).writeStream.format("parquet")
              .option("path", target).option("checkpointLocation", checkpoint)
              .outputMode("append"))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def read_history(spark: SparkSession, target: str) -> DataFrame:
    """History written by ``start_history``."""
    return spark.read.schema(schemas.HISTORY).parquet(target)


def history_as_stream(spark: SparkSession, target: str) -> DataFrame:
    """The history folder as a stream (for consumers fed from history)."""
    return spark.readStream.schema(schemas.HISTORY).parquet(target)
