"""Packing documents into training sequences with next to no padding.

Every task packs its own documents.  What is longer than a sequence fills
whole sequences; the remainders go through Karmarkar-Karp differencing,
which merges partial partitions largest against smallest until the windows
are nearly equal.  What a window then holds beyond its capacity is cut off
and fills the others; what is left over opens further windows.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.llm.common import slices, text_or_empty
from viewpulse.llm.tokens import encoder_for

END_ID = 1
# Remainders that are balanced together; bounds a task's memory and time.
BATCH = 1024

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")


def near_equal(sizes: list[int], windows: int) -> list[list[int]]:
    """Deal item numbers to ``windows`` groups of nearly equal total size.

    Multiway differencing: a partial partition lists the loads of its
    windows, largest first and without the windows that are level with its
    smallest.  The two with the widest spread are merged, largest load
    against smallest.
    """
    order = [(-size, n, [(size, [n])]) for n, size in enumerate(sizes)]
    heapq.heapify(order)
    n = len(sizes)
    while len(order) > 1:
        _, _, one = heapq.heappop(order)
        _, _, two = heapq.heappop(order)
        over = max(0, len(one) + len(two) - windows)
        met = [(a[0] + b[0], a[1] + b[1]) for a, b in zip(one[len(one) - over:], reversed(two[len(two) - over:]))]
        merged = sorted(one[:len(one) - over] + two[:len(two) - over] + met, key=lambda load: -load[0])
        if len(merged) == windows:
            level = merged[-1][0]
            merged = [(load - level, items) for load, items in merged]
        n += 1
        heapq.heappush(order, (-merged[0][0] + (merged[-1][0] if len(merged) == windows else 0), n, merged))
    dealt = [items for _, items in order[0][2]] if order else []
    return dealt + [[] for _ in range(windows - len(dealt))]


def pack_batch(sizes: list[int], capacity: int) -> tuple[list[list[tuple[int, int, int]]], list[tuple[int, int, int]]]:
    """Full windows of (item, start, length) pieces, and the pieces left over.

    What is left over is less than one window.
    """
    windows, spare, room = [], [], []
    for items in near_equal(sizes, sum(sizes) // capacity) if sum(sizes) >= capacity else []:
        window, free = [], capacity
        for item in items:
            fits = min(free, sizes[item])
            if fits:
                window.append((item, 0, fits))
            if fits < sizes[item]:
                spare.append((item, fits, sizes[item] - fits))
            free -= fits
        windows.append(window)
        if free:
            room.append((window, free))
    if not windows:
        spare = [(item, 0, size) for item, size in enumerate(sizes) if size]
    for window, free in room:
        while free:
            item, start, length = spare.pop()
            fits = min(free, length)
            window.append((item, start, fits))
            if fits < length:
                spare.append((item, start + fits, length - fits))
            free -= fits
    return windows, spare


def split_to_powers(pieces: list[tuple[int, int, int]]) -> list[list[tuple[int, int, int]]]:
    """Sequences whose lengths are powers of two, which need no padding."""
    left, sequences = sum(length for _, _, length in pieces), []
    pieces = pieces[::-1]
    while left:
        free = 1 << (left.bit_length() - 1)
        left -= free
        sequence = []
        while free:
            item, start, length = pieces.pop()
            fits = min(free, length)
            sequence.append((item, start, fits))
            if fits < length:
                pieces.append((item, start + fits, length - fits))
            free -= fits
        sequences.append(sequence)
    return sequences


class Packer:
    """Packs one task's documents; sequence numbers start with the task's."""

    def __init__(self, task: int, capacity: int):
        self.capacity, self.next_id = capacity, task << 33
        self.rest: list[tuple[int, int, int, bytes]] = []  # doc_id, start, doc_tokens, ids
        self.rows: list[tuple] = []

    def _emit(self, pieces: list[tuple[tuple[int, int, int, bytes], int, int]]) -> None:
        offset = 0
        for (doc_id, at, tokens, ids), start, length in pieces:
            self.rows.append((doc_id, at + start, length, ids[4 * start:4 * (start + length)], tokens,
                              self.next_id, offset))
            offset += length
        self.next_id += 1

    def add(self, doc_id: int, ids: bytes) -> None:
        tokens = len(ids) // 4
        full = tokens - tokens % self.capacity
        for start in range(0, full, self.capacity):
            self._emit([((doc_id, 0, tokens, ids), start, self.capacity)])
        if full < tokens:
            self.rest.append((doc_id, full, tokens, ids[4 * full:]))
        if len(self.rest) >= BATCH:
            self.balance()

    def balance(self) -> None:
        windows, spare = pack_batch([len(piece[3]) // 4 for piece in self.rest], self.capacity)
        for window in windows:
            self._emit([(self.rest[item], start, length) for item, start, length in window])
        self.rest = [(doc_id, at + start, tokens, ids[4 * start:4 * (start + length)])
                     for item, start, length in spare for doc_id, at, tokens, ids in [self.rest[item]]]

    def finish(self) -> None:
        self.balance()
        for sequence in split_to_powers([(n, 0, len(piece[3]) // 4) for n, piece in enumerate(self.rest)]):
            self._emit([(self.rest[item], start, length) for item, start, length in sequence])
        self.rest = []

    def take(self) -> pa.RecordBatch:
        rows, self.rows = self.rows, []
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        names = [field.split()[0] for field in PIECES.split(", ")]
        columns = list(zip(*rows)) if rows else [[]] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Cut and pack the token ids of all documents into sequences.

    A document is its ids and one ``END_ID``; a null text is empty, so it
    still has that id.  Returns a row per piece: ``doc_id``, ``start`` (its
    document's ids before it), ``length``, ``ids`` (little-endian 32-bit),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence.  Each
    sequence holds ``capacity`` ids or a power of two.  Rows that repeat an
    id are packed each; other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(tokenizer_path)
        packer = Packer(TaskContext.get().partitionId(), capacity)
        end = END_ID.to_bytes(4, "little")
        for batch in slices(batches):
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                packer.add(doc_id, encoder.encode(text) + end)
            yield packer.take()
        packer.finish()
        yield packer.take()

    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), text_or_empty(text_column).alias("text"))
    return texts.mapInArrow(pack, PIECES)
