"""Runs of repeated words against a search through all stretches."""

import random

import numpy as np
import pytest

from tests.llm.conftest import ODD_TEXTS
from viewpulse.llm.periodic import collapse_runs, find_runs
from viewpulse.llm.recompression import Recompression


def plain_runs(words, min_length, min_periods):
    found = {}
    for period in range(1, len(words) // min_periods + 1):
        start = 0
        while start + period < len(words):
            stop = start + period
            while stop < len(words) and words[stop] == words[stop - period]:
                stop += 1
            if stop - start >= max(min_length, min_periods * period):
                found.setdefault((start, stop - start), period)
            start = stop - period + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def odd_sequence(rng):
    words = [rng.randint(0, rng.choice([1, 2, 9])) for _ in range(rng.randint(0, 40))]
    for _ in range(rng.randint(0, 3)):
        block = [rng.randint(0, 3) for _ in range(rng.randint(1, 9))]
        words += (block * 12)[:rng.randint(1, 60)] + [rng.randint(0, 9) for _ in range(rng.randint(0, 5))]
    return words


def test_extensions_are_exact():
    rng = random.Random(5)
    for _ in range(150):
        words = odd_sequence(rng) + odd_sequence(rng)
        sequence = np.array([100, *words, 101])
        pairs = [(i, j) for i in range(len(sequence)) for j in range(len(sequence)) if i != j]
        pairs = np.array(rng.sample(pairs, min(len(pairs), 300))).T.reshape(2, -1)
        grammar = Recompression(sequence)
        for backward in (False, True):
            step = -1 if backward else 1
            expected = []
            for i, j in pairs.T:
                n = 0
                while 0 <= min(i, j) + step * n and max(i, j) + step * n < len(sequence) and \
                        sequence[i + step * n] == sequence[j + step * n]:
                    n += 1
                expected.append(n)
            assert grammar.extend(*pairs, backward=backward).tolist() == expected


@pytest.mark.parametrize("min_length, min_periods", [(24, 3), (6, 3), (4, 2)])
def test_runs_equal_a_plain_search(min_length, min_periods):
    rng = random.Random(min_length)
    for _ in range(60):
        texts = [odd_sequence(rng) for _ in range(rng.randint(1, 12))]
        ends = np.cumsum([len(text) for text in texts])
        words = np.array([word for text in texts for word in text], np.int64)
        if not len(words):
            continue
        expected = [[n, *run] for n, text in enumerate(texts) for run in plain_runs(text, min_length, min_periods)]
        assert find_runs(words, ends, min_length, min_periods).tolist() == expected


def test_documents_lose_what_runs_repeat(spark, odd_docs):
    # Texts made up for the test: a refrain of three words, and two runs that overlap.
    made = ["go " + "la di da " * 9 + "la end", "a b " * 12 + "a a " * 20, "é\xa0x " * 24 + "\x0b\x0cé"]
    extra = spark.createDataFrame([(100 + n, text) for n, text in enumerate([*made, made[0]])], "doc_id long, text string")
    rows = collapse_runs(odd_docs.unionByName(extra, allowMissingColumns=True)).collect()
    texts = dict(enumerate(ODD_TEXTS)) | {100 + n: text for n, text in enumerate([*made, made[0]])}
    assert len(rows) == len(texts)
    for row in rows:
        words = [word.decode() for word in (texts[row["doc_id"]] or "").encode().split()]
        runs = plain_runs(words, 24, 3)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row["n_words"] == len(words)
        assert [tuple(run) for run in row["runs"]] == runs
        assert row["collapsed"] == " ".join(word for i, word in enumerate(words) if i not in dropped)
    assert {row["collapsed"] for row in rows if row["doc_id"] in (100, 103)} == {"go la di da end"}
