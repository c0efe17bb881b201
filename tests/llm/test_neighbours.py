"""Neighbour search against comparing everything."""

import numpy as np
from pyspark.sql import functions as F

from viewpulse.llm import neighbours
from viewpulse.llm.neighbours import search


def plainly(ids, vectors, count=5):
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    out = {}
    for n in np.flatnonzero(ids % 50 == 0):
        near = (units * units[n]).sum(axis=1)
        out[int(ids[n])] = [int(ids[k]) for k in np.lexsort((ids, -near.round(12))) if k != n][:count]
    return out


def test_recall_on_clustered_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((40, 24))[rng.integers(0, 40, 12_000)] + 0.5 * rng.standard_normal((12_000, 24))
    vectors[::3] = vectors[0]  # a third are copies of one vector
    docs = spark.createDataFrame([(i, v) for i, v in enumerate(vectors.tolist())], "vec_id long, embedding array<double>")
    got = {}
    for r in search(docs, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    want = plainly(np.arange(12_000), vectors)
    assert got.keys() == want.keys() and all(len(found) == 5 for found in got.values())
    assert sum(len(set(got[q]) & set(want[q])) for q in want) / (5 * len(want)) >= 0.9
    assert got[0] == want[0] == [3, 6, 9, 12, 15]


def test_a_query_in_a_nearly_empty_part_finds_enough(spark, monkeypatch):
    # The classifier tells the two directions apart for certain; one of them has two vectors.
    monkeypatch.setattr(neighbours, "learn_partitions", lambda vectors, parts: neighbours.Partitions(1000 * np.eye(2), np.zeros(2)))
    rows = [(0, [0.0, 1.0]), (1, [0.1, 1.0]), *((n, [1.0, n / 100]) for n in range(2, 30))]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = search(docs, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [r["vec_id"] for r in found] == [1, 29, 28, 27, 26]


def test_odd_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [0.0, 3.0]), (3, None), (4, []), (5, [0.0, 0.0]), (6, [nan, 1.0]),
            (7, [inf, 1.0]), (8, [None, 1.0]), (9, [1.0, 1.0, 1.0]), (50, None), (100, [-1e-200, 0.0])]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = [tuple(r) for r in search(docs, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect()]
    assert got == [(0, 1, 1, 1.0), (0, 2, 2, 0.0), (0, 3, 100, -1.0), (100, 1, 2, 0.0), (100, 2, 0, -1.0), (100, 3, 1, -1.0)]
    assert search(docs.limit(0), F.col("vec_id") % 50 == 0).count() == 0
