"""The manifest against a tree built one node at a time."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from viewpulse.llm.manifest import dataset_manifest, fold_proof, proof_text

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, pos int"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if value is None else f"{len(str(value).encode())}:{value}" for value in row])


def climb(nodes):
    """The root, and for each node the digests beside its way there."""
    proofs, spans = [[] for _ in nodes], [[n] for n in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(start, min(start + 3, len(nodes))) for start in range(0, len(nodes), 3)]
        for run in runs:
            for node in run:
                for under in spans[node]:
                    proofs[under] += [nodes[other] for other in run if other != node]
        nodes = [digest(*[nodes[n] for n in run]) for run in runs]
        spans = [[under for n in run for under in spans[n]] for run in runs]
    return nodes[0], proofs


def expected(rows):
    sources = {}
    for row in rows:
        sources.setdefault(row[1], []).append(row)
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for source in order:
        ordered = sorted(sources[source], key=lambda row: (row[0] is not None, row[0] or 0, leaf(row)))
        leaves = [leaf(row) for row in ordered]
        trees[source] = [row[0] for row in ordered], leaves, *climb(leaves)
    root, upper = climb([trees[source][2] for source in order])
    return sorted((str(doc_id), digest_, subroot, root, "".join([*proof, *above]))
                  for (ids, leaves, subroot, proofs), above in zip(trees.values(), upper)
                  for doc_id, digest_, proof in zip(ids, leaves, proofs))


def manifest_rows(spark, rows, levels):
    docs = spark.createDataFrame([(*row, "clash", 7) for row in rows], SCHEMA).repartition(5)
    manifest = dataset_manifest(docs, keep=["pos"], block_levels=levels)
    found = manifest.select("doc_id", "leaf", "subroot", "root", proof_text(F.col("proof")).alias("proof"),
                            fold_proof(F.col("leaf"), F.col("proof")).alias("folded"), "pos").collect()
    assert all(row["folded"] == row["root"] and row["pos"] == 7 for row in found)
    return sorted((str(row["doc_id"]), *row[1:5]) for row in found)


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_manifest_equals_plain_trees(spark, levels):
    rng = random.Random(levels)
    rows = [(i, rng.choice([None, "", "big", "big", "big", "é", "z", "Z"]), rng.choice(["en", None]), i % 7,
             rng.choice([None, "", "a\nb", "ü"])) for i in range(130)]
    rows += [(200, "lone", "en", None, "x"), (None, "big", None, None, None), (5, "big", "en", 1, "again"), rows[3], rows[3]]
    assert manifest_rows(spark, rows, levels) == expected(rows)


def test_one_row_and_no_rows(spark):
    row = (1, None, None, None, None)
    assert manifest_rows(spark, [row], 7) == [("1", leaf(row), leaf(row), leaf(row), "")]
    assert manifest_rows(spark, [], 7) == []
