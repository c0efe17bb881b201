"""The language model: exact counts, and held-out texts that it predicts better than single words do."""

import math
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F

from tests.llm.conftest import ODD_TEXTS
from viewpulse.llm import pitman_yor
from viewpulse.session import work_root


def tokens_of(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), ""]


def check_counts(texts, rows, held_out):
    counts = Counter(t for i, text in texts.items() if not held_out(i) for t in tokens_of(text))
    total = sum(counts.values())
    assert {r["doc_id"] for r in rows} == set(texts) and len(rows) == len(texts)
    for r in rows:
        own = tokens_of(texts[r["doc_id"]])
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in own)
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (
            held_out(r["doc_id"]), len(own), sum(t in counts for t in own), total)
        assert math.isclose(r["base_score"], base, rel_tol=1e-9)
        assert r["score"] <= 0 and math.isfinite(r["score"])


def test_held_out_texts_are_more_likely_than_by_single_words(spark, monkeypatch):
    monkeypatch.setattr(pitman_yor, "BLOCK_TOKENS", 3000)
    rng = random.Random(4)
    after = {w: rng.choices(range(80), k=4) for w in range(80)}

    def text():
        words = [rng.randrange(80)]
        while len(words) < 60:
            words.append(rng.choice(after[words[-1]]))
        return " ".join(f"{'abcdefgh'[w % 8]}{w}" for w in words) + f" rare{rng.randrange(10**6)}"

    texts = {i: text() for i in range(600)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    rows = pitman_yor.score_texts(docs, F.col("doc_id") % 10 != 0).collect()
    check_counts(texts, rows, lambda i: i % 10 == 0)
    unseen = [r for r in rows if r["held_out"]]
    assert sum(r["score"] for r in unseen) > sum(r["base_score"] for r in unseen)


def test_every_word_is_a_context_of_its_own(spark):
    # All words end alike; each is followed by one of its own, and all are equally frequent.
    words = [f"w{i}xx" for i in range(200)]
    texts = {i: " ".join(f"{words[(i + 7 * k) % 200]} {words[(i + 7 * k) % 200][:-2]}yy" for k in range(20)) for i in range(400)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = pitman_yor.score_texts(docs, F.col("doc_id") % 10 != 0).where("held_out").collect()
    swapped = {i: " ".join(f"{words[(i + 7 * k) % 200]} {words[(i + 7 * k + 1) % 200][:-2]}yy" for k in range(20)) for i in range(0, 400, 10)}
    wrong = pitman_yor.score_texts(
        docs.where("doc_id % 10 != 0").union(spark.createDataFrame(list(swapped.items()), docs.schema)),
        F.col("doc_id") % 10 != 0).where("held_out").collect()
    assert sum(r["score"] for r in rows) > sum(r["score"] for r in wrong) + 20 * len(rows)


def test_tables_are_smaller_than_the_texts_and_scores_do_not_depend_on_partitions(spark):
    rng = random.Random(9)
    words = [f"word{n}" for n in range(20_000)]
    weights = [1 / (n + 10) for n in range(20_000)]
    texts = {i: " ".join(rng.choices(words, weights, k=200)) for i in range(1500)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    work = Path(work_root(spark), "viewpulse")
    before, scores = set(work.glob("*")), []
    for partitions in (1, 5):
        rows = pitman_yor.score_texts(docs.repartition(partitions), F.col("doc_id") % 10 != 0).orderBy("doc_id").collect()
        scores.append(np.array([r["score"] for r in rows]))
        written = sum(part.stat().st_size for table in set(work.glob("*")) - before for part in table.glob("*.parquet"))
        before = set(work.glob("*"))
        assert written < sum(map(len, texts.values()))
    assert np.allclose(*scores, rtol=1e-9)


def test_packed_numbers_come_back():
    for numbers in ([], [0], [5, -3, 2**62, 0], range(1000)):
        assert pitman_yor.unpack(pitman_yor.pack(np.array(numbers, np.int64))).tolist() == list(numbers)
        assert pitman_yor.unpack_rising(pitman_yor.pack_rising(np.array(numbers, np.int64))).tolist() == list(numbers)


def test_odd_texts(odd_docs):
    rows = pitman_yor.score_texts(odd_docs, F.col("doc_id") % 2 == 0).collect()
    check_counts(dict(enumerate(ODD_TEXTS)), rows, lambda i: i % 2 == 1)
    assert len(pitman_yor.score_texts(odd_docs, F.lit(False)).collect()) == len(ODD_TEXTS)
    assert pitman_yor.score_texts(odd_docs.limit(0), F.lit(True)).count() == 0


def test_seating_follows_the_restaurant():
    rng = np.random.default_rng(1)
    others, likely, discount, customers = 6.0, 0.4, 0.5, 400
    plain = []
    for _ in range(600):
        tables = [1]  # the customers at each of the dish's tables
        for _ in range(1, customers):
            weights = [(others + discount * len(tables)) * likely, *(at - discount for at in tables)]
            chosen = rng.choice(len(weights), p=np.array(weights) / sum(weights))
            if chosen:
                tables[chosen - 1] += 1
            else:
                tables.append(1)
        plain.append(len(tables))
    fast = pitman_yor.seat(np.full(4000, float(customers)), np.full(4000, others), np.full(4000, likely), discount, rng)
    assert abs(fast.mean() - np.mean(plain)) < 4 * np.std(plain) / len(plain) ** 0.5
