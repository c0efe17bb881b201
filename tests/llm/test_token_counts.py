"""Token counts of prefixes against encoding every prefix."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.conftest import ODD_TEXTS
from tests.llm.test_tokens import PARTS
from viewpulse.llm.token_counts import PrefixCounter, count_tokens, longest_prefix, tokens_of_prefix
from viewpulse.llm.tokens import WordEncoder


@pytest.fixture(scope="module")
def library(tokenizer):
    return Tokenizer.from_file(tokenizer)


def test_every_prefix_has_its_own_count(tokenizer, library):
    counter = PrefixCounter(WordEncoder(tokenizer))
    rng = random.Random(3)
    parts = [*PARTS, "'r", "'re", "'ll", "hello", "ing", "----", "北京", "xqzj", " 's"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 12))) for _ in range(2500)]
    texts += ["the unbelievable internationalisation of donaudampfschifffahrt", "a" * 60, "   \n\n  x", "ab" * 40]
    for text in texts:
        prefixes = [text[:n] for n in range(1, len(text) + 1)]
        expected = [len(whole.ids) for whole in library.encode_batch(prefixes, add_special_tokens=False)]
        assert np.cumsum(np.frombuffer(counter.steps(text), np.int16)).tolist() == expected, repr(text)


def test_counts_and_budgets_of_documents(odd_docs, tokenizer, library):
    counted = count_tokens(odd_docs, tokenizer).withColumns({
        "of_ten": tokens_of_prefix(F.col("steps"), 10), "fits_seven": longest_prefix(F.col("steps"), 7)})
    rows = counted.collect()
    assert len(rows) == len(ODD_TEXTS)

    def tokens(text):
        return len(library.encode(text, add_special_tokens=False).ids)

    for row in rows:
        text = ODD_TEXTS[row["doc_id"]] or ""
        assert (row["n_bytes"], row["n_tokens"], len(row["steps"])) == (len(text.encode()), tokens(text), len(text))
        assert row["of_ten"] == tokens(text[:10])
        assert row["fits_seven"] == max(n for n in range(min(len(text), 60) + 1) if tokens(text[:n]) <= 7)


def test_caches_stay_within_their_bound(tokenizer, library):
    encoder = WordEncoder(tokenizer, max_bytes=200_000)
    counter = PrefixCounter(encoder)
    rng = random.Random(4)
    for n in range(300):
        text = "".join(chr(rng.randint(0x4E00, 0x9000)) for _ in range(400)) + " " + " ".join(
            str(rng.randint(0, 10**9)) for _ in range(20))
        expected = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == expected
        assert np.frombuffer(counter.steps(text), np.int16).sum() == len(expected)
        for cache in (encoder, counter, counter.pieces):
            assert cache.held_bytes == sum(cache._size(word, value) for word, value in cache.items()) <= 200_000
            assert all(len(word) <= cache.LONGEST for word in cache)
