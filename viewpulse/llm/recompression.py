"""Longest common extensions inside a sequence, by recompression.

The sequence is rewritten level by level.  Equal neighbours become one
symbol, then chosen pairs of neighbours do, and the same neighbours always
get the same symbol.  The rules make a grammar with run lengths in which
equal stretches have nearly equal derivations, so two positions are extended
by climbing while their symbols agree and going down where they differ.
Many positions are extended at once, and only as many levels are built as
some extension needs.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd

_MIXERS = np.random.default_rng(11).integers(1, 2**62, 64, dtype=np.int64) | 1


class Level(NamedTuple):
    """A rewritten sequence and how its symbols group into those of the next level."""

    symbols: np.ndarray
    group: np.ndarray   # the next level's symbol that each symbol belongs to
    starts: np.ndarray  # the first symbol of each group, and the end
    pairs: bool         # groups are pairs, not repetitions

    def mirrored(self) -> Level:
        return Level(self.symbols[::-1], (len(self.starts) - 2 - self.group)[::-1],
                     len(self.symbols) - self.starts[::-1], self.pairs)


class Recompression:
    """Extends pairs of positions in ``symbols`` (whole numbers from 0) for as long as they agree.

    The first and the last symbol must occur nowhere else.
    """

    def __init__(self, symbols: np.ndarray):
        self.levels: list[tuple[Level, Level]] = []
        self._next, self._names = symbols.astype(np.int64), int(symbols.max()) + 1

    def _level(self, number: int, backward: bool) -> Level:
        while len(self.levels) <= number:
            symbols = self._next
            same = symbols[1:] == symbols[:-1]
            pairs = not same.any()
            if pairs:
                left = (symbols * _MIXERS[len(self.levels) % 64]) >> 33 & 1 == 1
                same = left[:-1] & ~left[1:]
            first = np.concatenate([[True], ~same])
            starts = np.append(np.flatnonzero(first), len(symbols))
            names, lengths = symbols[starts[:-1]], np.diff(starts)
            joined = np.flatnonzero(lengths > 1)
            second = symbols[starts[joined] + 1] if pairs else lengths[joined]
            bound = max(self._names, len(symbols) + 1)
            rules, known = pd.factorize(names[joined] * bound + second)
            names[joined] = self._names + rules
            self._next, self._names = names, self._names + len(known)
            level = Level(symbols, np.cumsum(first) - 1, starts, pairs)
            self.levels.append((level, level.mirrored()))
        return self.levels[number][backward]

    def extend(self, one: np.ndarray, other: np.ndarray, backward: bool = False) -> np.ndarray:
        """How many symbols from ``one`` on equal those from ``other`` on; the two always differ.

        ``backward`` counts to the left, from the two positions themselves.
        """
        if backward:
            last = len(self._level(0, False).symbols) - 1
            one, other = last - one, last - other
        query, i, j, number = np.arange(len(one)), one, other, 0
        differing = []  # for each level, the queries whose extension ends there
        while len(query):
            symbols, group, starts, _ = self._level(number, backward)
            agree = symbols[i] == symbols[j]
            ended = [(query[~agree], i[~agree], j[~agree])]
            query, i, j = query[agree], i[agree], j[agree]
            above_i, above_j = group[i], group[j]
            # Positions that do not both open a group first finish the one they are in.
            inside = (starts[above_i] != i) | (starts[above_j] != j)
            left_i, left_j = starts[above_i + 1] - i, starts[above_j + 1] - j
            uneven = inside & (left_i != left_j)
            step = np.minimum(left_i, left_j)[uneven]
            ended.append((query[uneven], i[uneven] + step, j[uneven] + step))
            differing.append([np.concatenate(parts) for parts in zip(*ended)])
            query, i, j = query[~uneven], (above_i + inside)[~uneven], (above_j + inside)[~uneven]
            number += 1
        found = np.zeros(len(one), np.int64)
        while differing:
            query, i, j = (np.concatenate(parts) for parts in zip((query, i, j), differing.pop()))
            if not differing:
                found[query] = i - one[query]
                break
            symbols, _, starts, pairs = self._level(len(differing) - 1, backward)
            lengths = 1 if pairs else np.minimum(starts[i + 1] - starts[i], starts[j + 1] - starts[j])
            i, j = starts[i], starts[j]
            step = np.where(symbols[i] == symbols[j], lengths, 0)
            i, j = i + step, j + step
        return found
