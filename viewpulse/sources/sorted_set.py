"""Publishing leaderboard scores to an external sorted-set store.

The store client is created on the executors by ``client_factory`` (for
example ``lambda: redis.Redis(host=...)``); it needs a ``zadd(key,
{member: score})`` method.  Each batch is first reduced to one row per
title, so a store write never races with another write of the same title
in the same batch, and is sent in chunks per partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, Row

from viewpulse.operators.peaks import latest_per_title

# Sorted-set key that the live dashboard reads its top ten from.
BOARD_KEY = "ranking_viralidad"
CHUNK = 500


def _send(client_factory: Callable[[], object], key: str, rows: Iterable[Row]) -> None:
    client = None
    chunk: dict[str, int] = {}
    for row in rows:
        chunk[row["title"]] = row["score"]
        if len(chunk) >= CHUNK:
            client = client or client_factory()
            client.zadd(key, chunk)
            chunk = {}
    if chunk:
        client = client or client_factory()
        client.zadd(key, chunk)


def publish_scores(peaks: DataFrame, client_factory: Callable[[], object], key: str = BOARD_KEY) -> None:
    """Write each title's latest peak of ``peaks`` to the sorted set ``key``."""
    per_title = latest_per_title(peaks).select("title", "score")
    per_title.foreachPartition(lambda rows: _send(client_factory, key, rows))


def publisher(client_factory: Callable[[], object], key: str = BOARD_KEY) -> Callable[[DataFrame, int], None]:
    """A per-batch callback for ``start_leaderboard(publish=...)``."""
    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        if not batch.isEmpty():
            publish_scores(batch, client_factory, key)
    return each_batch
