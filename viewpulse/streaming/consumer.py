"""The streaming consumer: history and leaderboard from one topic stream.

The history query decodes, stamps and appends every record; the
leaderboard query reads the history folder as a stream, so both outputs
see the same processing time for a row.  Each query has its own
checkpoint and resumes without loss or repeats; the job ends when either
query ends.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from viewpulse.operators.peaks import WATERMARK_DELAY
from viewpulse.streaming.history import history_as_stream, start_history
from viewpulse.streaming.leaderboard import board_table, start_leaderboard


@dataclass
class ConsumerPaths:
    history: str
    board: str
    checkpoints: str

    @classmethod
    def under(cls, root: str) -> "ConsumerPaths":
        root = root.rstrip("/")
        return cls(f"{root}/history", f"{root}/leaderboard", f"{root}/checkpoints")


def run_consumer(spark: SparkSession, records: DataFrame, paths: ConsumerPaths,
                 available_now: bool = True, watermark: str | None = WATERMARK_DELAY) -> None:
    """Run both queries.

    With ``available_now`` the history query first drains what the topic
    holds, then the leaderboard drains the new history; otherwise both run
    continuously until either stops, and the other is then stopped.
    """
    board = board_table(spark, paths.board)
    if available_now:
        start_history(records, paths.history, f"{paths.checkpoints}/history").awaitTermination()
        start_leaderboard(history_as_stream(spark, paths.history), board,
                          f"{paths.checkpoints}/leaderboard", watermark=watermark).awaitTermination()
        return
    history = start_history(records, paths.history, f"{paths.checkpoints}/history",
                            available_now=False)
    leaderboard = start_leaderboard(history_as_stream(spark, paths.history), board,
                                    f"{paths.checkpoints}/leaderboard", watermark=watermark,
                                    available_now=False)
    wait_for_either(history, leaderboard)


def wait_for_either(*queries: StreamingQuery, seconds: int = 2) -> None:
    """Wait until one of ``queries`` ends, stop the others, and raise its error if it had one.

    Other streams of the session may come and go meanwhile.
    """
    try:
        while all(query.isActive for query in queries):
            queries[0].awaitTermination(seconds)
    finally:
        for query in queries:
            if query.isActive:
                query.stop()
    for query in queries:
        query.awaitTermination()
