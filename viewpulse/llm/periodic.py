"""Stretches of a text that repeat the same words over and over.

A run of period q covers a grid whose step grows with q, so it is enough to
compare each grid position with the word q later.  Where they agree, exact
extensions to both sides (see ``recompression``) give the whole run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.llm.common import slices_by_size, text_or_empty
from viewpulse.llm.recompression import Recompression

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def find_runs(words: np.ndarray, ends: np.ndarray, min_length: int, min_periods: int) -> np.ndarray:
    """All runs in texts of numbered words: rows of text, start, length and period, in this order.

    Text n has the words up to ``ends[n]``.  Every run has its smallest
    period, at least ``min_length`` words and ``min_periods`` periods, and
    cannot be extended.
    """
    starts, sizes = np.append(0, ends[:-1]), np.diff(ends, prepend=0)
    order = np.argsort(-sizes, kind="stable")
    order = order[sizes[order] >= min_length]
    if not len(order):
        return np.empty((0, 4), np.int64)
    # Longest texts first, a mark of its own before each and at the end.
    top = int(words.max()) + 1
    parts = [part for n, text in enumerate(order) for part in ([top + n], words[starts[text]:starts[text] + sizes[text]])]
    sequence = np.concatenate([*parts, [top + len(order)]])
    text_ends = np.cumsum(sizes[order] + 1)
    owner = np.repeat(np.arange(len(order)), sizes[order] + 1)

    seeds, periods = [], []
    for period in range(1, int(sizes[order[0]]) // min_periods + 1):
        # The words of a run that have an equal one a period later are at least so many.
        step = max(min_length - period, (min_periods - 1) * period)
        end = text_ends[np.searchsorted(-sizes[order], -min_periods * period, "right") - 1]
        hits = np.flatnonzero(sequence[:end - period:step] == sequence[period:end:step])
        if len(hits):
            seeds.append(hits * step)
            periods.append(np.full(len(hits), period))
    if not seeds:
        return np.empty((0, 4), np.int64)
    seed, period = np.concatenate(seeds), np.concatenate(periods)
    inside = owner[seed] == owner[seed + period]
    seed, period = seed[inside], period[inside]
    grammar = Recompression(sequence)
    stop = seed + period + grammar.extend(seed, seed + period)
    start = seed + 1 - grammar.extend(seed, seed + period, backward=True)
    long = stop - start >= np.maximum(min_length, min_periods * period)
    start, stop, period = start[long], stop[long], period[long]
    by_place = np.lexsort((period, stop, start))
    start, stop, period = start[by_place], stop[by_place], period[by_place]
    smallest = np.append(True, (np.diff(start) != 0) | (np.diff(stop) != 0))[:len(start)]
    start, stop, period = start[smallest], stop[smallest], period[smallest]
    text = owner[start]
    found = np.stack([order[text], start - (text_ends - sizes[order])[text], stop - start, period], 1)
    return found[np.lexsort((found[:, 3], found[:, 1], found[:, 0]))]


def _collapse(batch: pa.RecordBatch, min_length: int, min_periods: int) -> pa.RecordBatch:
    split = pc.ascii_split_whitespace(batch["text"])
    real = pc.not_equal(split.flatten(), "")
    words = split.flatten().filter(real)
    counted = np.append(0, np.cumsum(real.to_numpy(zero_copy_only=False)))
    ends = counted[split.offsets.to_numpy()[1:] - split.offsets[0].as_py()]
    numbers = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    runs = find_runs(numbers, ends, min_length, min_periods) if len(words) else np.empty((0, 4), np.int64)

    text, start, length, period = runs.T
    place = start + np.append(0, ends)[text]
    depth = np.zeros(len(words) + 1, np.int64)
    np.add.at(depth, place + period, 1)
    np.add.at(depth, place + length, -1)
    kept = np.cumsum(depth)[:-1] == 0
    kept_ends = np.append(0, np.cumsum(kept))[np.append(0, ends)]
    texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(kept_ends.astype(np.int32)), words.filter(pa.array(kept))), " ")
    run_ends = np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32)
    spans = pa.StructArray.from_arrays([pa.array(part) for part in (start, length, period)], fields=list(RUN))
    return pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(ends - np.append(0, ends[:-1])),
                                       pa.ListArray.from_arrays(pa.array(run_ends), spans), texts],
                                      ["doc_id", "n_words", "runs", "collapsed"])


def collapse_runs(docs: DataFrame, min_length: int = 24, min_periods: int = 3, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` of every whole text.

    Words are separated by ASCII white space and compared exactly.  A run is
    a stretch with a smallest period q that is at least ``min_length`` words
    and ``min_periods`` periods long and that no word beside it continues.
    ``runs`` has each one's ``start`` (a word number from 0), ``length`` and
    ``period``, by start, then period.  ``collapsed`` is the text without the
    words that a run repeats: all but its first q, its other words joined by
    one space.  A null, empty or blank text has no words.  One row per input
    row, repeated ones included; other columns are ignored.
    """
    if min_periods < 2 or min_length < 2:
        raise ValueError("a run needs at least two words and two periods")

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices_by_size(batches, "text", 1 << 23):
            yield _collapse(batch, min_length, min_periods)

    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), text_or_empty(text_column).alias("text"))
    return texts.mapInArrow(collapse, "doc_id long, n_words long, runs array<struct<start: long, length: long, "
                                      "period: long>>, collapsed string")
