"""The live leaderboard: window peaks merged into a versioned board.

Peaks come from a streaming aggregation in update mode, so each micro-batch
carries only the windows it changed.  ``foreachBatch`` appends the changed
titles to the board as one commit, and rewrites the whole board only once in
``COMPACT_EVERY`` batches; readers merge the last whole board with the
changes since and never see half a batch.  The merge keeps the latest window
per title (the higher score on equal windows), so replaying a batch changes
nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewpulse import schemas
from viewpulse.operators.peaks import WATERMARK_DELAY, WINDOW, latest_per_title, streaming_window_peaks
from viewpulse.sources.versioned import VersionedTable

# Batches between two complete versions of the board.
COMPACT_EVERY = 60


def board_table(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, root, schemas.RANKING_BOARD)


def current_board(table: VersionedTable) -> DataFrame:
    """One row per title: its latest peak."""
    board = table.read()
    if board is None:
        return table.spark.createDataFrame([], schemas.RANKING_BOARD)
    return latest_per_title(board)


def merge_peaks(table: VersionedTable, peaks: DataFrame) -> None:
    """Merge a batch of changed window peaks into the board."""
    columns = schemas.RANKING_BOARD.fieldNames()
    if table.pending_changes() + 1 < COMPACT_EVERY:
        table.write(latest_per_title(peaks).select(*columns), changes_only=True)
    else:
        table.write(latest_per_title(peaks, previous=current_board(table)).select(*columns))


def start_leaderboard(observations: DataFrame, table: VersionedTable, checkpoint: str,
                      time_col: str = "event_time", watermark: str | None = WATERMARK_DELAY,
                      size: str = WINDOW, available_now: bool = True,
                      publish: Callable[[DataFrame, int], None] | None = None,
                      name: str | None = None) -> StreamingQuery:
    """Run window peaks of a scored stream into the versioned board ``table``.

    ``publish``, if given, also receives the board's rows of the titles that
    a batch touched (for example ``sorted_set.publisher``), so a late change
    to an old window never replaces a newer score.
    """
    peaks = streaming_window_peaks(observations, time_col, size, watermark)

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        try:
            if batch.isEmpty():
                return
            merge_peaks(table, batch)
            if publish is not None:
                touched = batch.select("title").distinct()
                publish(current_board(table).join(touched, "title", "left_semi"), epoch_id)
        finally:
            batch.unpersist()

    writer = (peaks.writeStream.outputMode("update").foreachBatch(each_batch)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def start_peak_log(observations: DataFrame, target: str, checkpoint: str,
                   time_col: str = "event_time", watermark: str | None = WATERMARK_DELAY,
                   available_now: bool = True) -> StreamingQuery:
    """Append every emitted window-peak update, with its batch id, to ``target``."""
    peaks = streaming_window_peaks(observations, time_col, WINDOW, watermark)

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(epoch_id).cast("long")).write.mode("append").parquet(target)

    writer = (peaks.writeStream.outputMode("update").foreachBatch(each_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()
