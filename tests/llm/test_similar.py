"""Near-duplicate groups against comparing all pairs."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import ODD_TEXTS
from viewpulse.llm import similar
from viewpulse.llm.components import connected_components
from viewpulse.llm.similar import rare_grams, similar_groups


def groups_plainly(texts, size, percent):
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
        runs = {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
        sets[i] = runs
    root = {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sorted(texts):
        for j in sorted(texts):
            if i < j and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(sets[i]), find(i)) for i in texts}


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80)])
def test_groups_match_all_pairs(spark, size, percent):
    rng = random.Random(size)
    texts = dict(enumerate(ODD_TEXTS))
    for start in (100, 200, 300):
        words = [f"w{rng.randint(0, 5000)}" for _ in range(rng.randint(60, 400))]
        for i in range(start, start + 60):
            edited = words[:]
            for _ in range(rng.randint(0, len(words) // 25)):
                edited[rng.randrange(len(words))] = f"w{rng.randint(0, 5000)}"
            texts[i] = " ".join(edited)
            if rng.random() < 0.2:  # drift, so that groups become chains
                words = edited
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_groups(docs, size, percent).collect()}
    assert got == groups_plainly(texts, size, percent)


def test_copies_of_a_template_are_not_all_compared(spark):
    rng = random.Random(6)
    template = [f"t{n}" for n in range(200)]

    def filled_in(copies):
        texts = {}
        for i in range(copies):
            words = template[:]
            for place in range(5, 200, 25):
                words[place] = f"own{rng.getrandbits(60)}"
            texts[i] = " ".join(words)
        texts[copies] = texts[0].replace("t1 ", "changed ")
        return texts, spark.createDataFrame(list(texts.items()), "doc_id long, text string")

    texts, docs = filled_in(60)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_groups(docs, 3, 90).collect()}
    assert got == groups_plainly(texts, 3, 90) and got[60][1] == 0
    for copies in (60, 240):  # only the document and its near copy meet
        _, docs = filled_in(copies)
        rare = rare_grams(docs, docs, 3, 90)
        pairs = rare.alias("x").join(rare.alias("y"), F.expr("x.gram = y.gram and x.doc_id < y.doc_id"))
        assert pairs.select("x.doc_id", "y.doc_id").distinct().count() == 1


def test_a_large_group_is_joined_once_with_what_lies_outside(spark, monkeypatch):
    rng = random.Random(8)
    common = [f"t{n}" for n in range(200)]
    met = []
    whole = similar.rare_pairs

    def watched(rare, possible, percent):
        pairs = whole(rare, possible, percent)
        met.append(pairs.count())
        return pairs

    monkeypatch.setattr(similar, "rare_pairs", watched)
    texts = {}
    for i in range(150):  # near copies, and every tenth text has only three quarters in common with them
        words = common[:]
        start = rng.randrange(150) if i % 10 else 0
        for place in range(start, start + (4 if i % 10 else 50)):
            words[place] = f"own{rng.getrandbits(60)}"
        texts[i] = " ".join(words)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_groups(docs, 5, 80).collect()}
    assert got == groups_plainly(texts, 5, 80)
    assert met and met[0] < 150


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(10, 40)] + [(3, 3)]
    got = dict(tuple(r) for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 7 for i in (7, *range(10, 40))}}


def test_empty_table(spark):
    assert similar_groups(spark.createDataFrame([], "doc_id long, text string, tile string")).count() == 0
