"""Exact token counts of every prefix of a text, worked out once.

How many tokens a text has when it is cut after any of its characters
answers two questions without encoding again: what a cut costs, and how much
of a text fits a budget.  The counts come from dynamic programming over the
prefixes of a piece: the encoding of a prefix ends in the one token that
stays apart from the last token of what stands before it, so each count is
an earlier count and one.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from operator import sub

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewpulse.llm.common import slices, text_or_empty
from viewpulse.llm.tokens import SPACE, SPACED_WORD, SPLIT_PATTERN, WordCache, WordEncoder, encoder_for

# Pairs of tokens whose verdict is remembered in a worker.
MAX_PAIRS = 1_000_000
_PIECES = regex.compile(SPLIT_PATTERN.replace(r"[^\s", f"[^{SPACE}").replace(r"\S", f"[^{SPACE}]").replace(r"\s", f"[{SPACE}]"))
# A piece with all white space before it; only so far back does a prefix depend on what follows.
_SPACED_PIECE = regex.compile(
    rf"(?:[{SPACE}]*[{SPACE.replace(' ', '', 1)}])?'(?:[stmd]|re|ve|ll)"
    rf"|[{SPACE}]*(?:\p{{L}}+|\p{{N}}+|[^{SPACE}\p{{L}}\p{{N}}]+)|[{SPACE}]+")
_WIDE_SPACE = regex.compile(f"[{SPACE}] ")
_BLANK = regex.compile(f"[{SPACE}]*")


class PieceSteps(WordCache):
    """How the token count changes from each character of a piece to the next.

    It maps a piece with the white space before it to 16-bit steps.
    """

    def __init__(self, ranks: dict[bytes, int], max_bytes: int):
        super().__init__(max_bytes)
        self.ranks, self.tokens = ranks, {rank: token for token, rank in ranks.items()}
        self.ends = ahocorasick.Automaton()  # finds all tokens that end at a byte, the longest first
        for token, rank in ranks.items():
            self.ends.add_word(token.decode("latin-1"), (len(token), rank))
        self.ends.make_automaton()
        self.apart: dict[tuple[int, int], bool] = {}

    def _stay_apart(self, pair: tuple[int, int]) -> bool:
        """Whether merging the bytes of two tokens, lowest rank first, gives these two again."""
        data = self.tokens[pair[0]] + self.tokens[pair[1]]
        parts, never = [data[i:i + 1] for i in range(len(data))], len(self.ranks) + 1
        while len(parts) > 1:
            ranks = [self.ranks.get(a + b, never) for a, b in zip(parts, parts[1:])]
            lowest = min(ranks)
            if lowest == never:
                break
            at = ranks.index(lowest)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        if len(self.apart) >= MAX_PAIRS:
            self.apart.clear()
        apart = self.apart[pair] = [self.ranks[part] for part in parts] == [*pair]
        return apart

    def _counts(self, text: str) -> list[int]:
        """Token counts after each character of a piece that is encoded as a whole."""
        data = text.encode()
        counts, last, known = [0], [-1], self.apart
        for end, (size, rank) in self.ends.iter(data.decode("latin-1")):
            if end + 1 < len(counts):
                continue  # this prefix has its last token
            start = end + 1 - size
            if start:
                apart = known.get((last[start], rank))
                if not (self._stay_apart((last[start], rank)) if apart is None else apart):
                    continue
            counts.append(counts[start] + 1)
            last.append(rank)
        if len(data) == len(text):
            return counts[1:]
        return [counts[i] for i in range(1, len(data) + 1) if i == len(data) or data[i] & 0xC0 != 0x80]

    def __missing__(self, spaced: str) -> bytes:
        blank, counts, before = _BLANK.match(spaced).end(), [], 0
        for piece in _PIECES.findall(spaced):
            inside = self._counts(piece)
            if piece in ("'re", "'ve", "'ll"):
                inside[1] = 2  # not a contraction yet
            counts += [before + count for count in inside]
            before = counts[-1]
        if blank > 1:
            counts[:blank] = self._counts(spaced[:blank])  # white space at the end of a text is one piece
        return self.keep(spaced, array("h", map(sub, counts, [0, *counts])).tobytes())


class PrefixCounter(WordCache):
    """The steps of whole texts: those of their words in a row."""

    def __init__(self, encoder: WordEncoder):
        super().__init__(encoder.max_bytes)
        self.pieces, self.special = PieceSteps(encoder.ranks, encoder.max_bytes), encoder.special

    def __missing__(self, word: str) -> bytes:
        return self.keep(word, b"".join(map(self.pieces.__getitem__, _SPACED_PIECE.findall(word))))

    def _plain(self, text: str) -> bytes:
        if "\0" in text or _WIDE_SPACE.search(text):
            return b"".join(map(self.__getitem__, SPACED_WORD.findall(text)))
        return b"".join(map(self.__getitem__, text.replace(" ", "\0 ").split("\0")))

    def steps(self, text: str) -> bytes:
        """The steps of a whole text; a special token in it counts as one token."""
        found, at = [], 0
        for special in self.special.finditer(text):
            plain = self._plain(text[at:special.end() - 1])  # until its last character it is plain text
            behind = np.frombuffer(plain, np.int16)[special.start() - at:].sum(dtype=np.int64)
            found += [plain, array("h", [1 - behind]).tobytes()]
            at = special.end()
        return b"".join([*found, self._plain(text[at:])])


_COUNTERS: dict[str, PrefixCounter] = {}


def counter_for(path: str) -> PrefixCounter:
    """The counter of this Python worker, kept between its tasks."""
    if path not in _COUNTERS:
        _COUNTERS[path] = PrefixCounter(encoder_for(path))
    return _COUNTERS[path]


def count_tokens(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_tokens, steps`` of every whole text.

    ``n_tokens`` counts the ids that the tokenizer file gives without added
    special tokens; the text of a special token counts as one.  ``steps``
    has, for each character, by how much the count of the text up to there
    exceeds that up to the character before; it can be negative.  A null
    text counts as empty and has no steps.  One row per input row, repeated
    ones included; other columns are ignored.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = counter_for(tokenizer_path)
        for batch in slices(batches):
            found = [np.frombuffer(counter.steps(text), np.int16) for text in batch["text"].to_pylist()]
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            steps = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))
            totals = pa.array([int(each.sum(dtype=np.int64)) for each in found], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], totals, steps],
                                             ["doc_id", "n_bytes", "n_tokens", "steps"])

    text = text_or_empty(text_column)
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"),
                        F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    return texts.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, steps array<smallint>")


def tokens_of_prefix(steps: Column, n_chars: Column | int) -> Column:
    """How many tokens the first ``n_chars`` characters have; all, if there are fewer."""
    n_chars = n_chars if isinstance(n_chars, Column) else F.lit(n_chars)
    return F.aggregate(F.slice(steps, 1, n_chars), F.lit(0), lambda total, step: total + step)


def longest_prefix(steps: Column, budget: Column | int) -> Column:
    """The most characters from the start of a text that give no more than ``budget`` tokens."""
    budget = budget if isinstance(budget, Column) else F.lit(budget)
    start = F.struct(F.lit(0).alias("at"), F.lit(0).alias("tokens"), F.lit(0).alias("fits"))

    def add(state: Column, step: Column) -> Column:
        at, tokens = state["at"] + 1, state["tokens"] + step
        return F.struct(at.alias("at"), tokens.alias("tokens"),
                        F.when(tokens <= budget, at).otherwise(state["fits"]).alias("fits"))

    return F.aggregate(steps, start, add, lambda state: state["fits"])
