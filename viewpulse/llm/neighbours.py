"""Approximate nearest neighbours by learned partitions.

A bounded sample gives a neighbour graph; the graph is cut into balanced
parts that keep neighbours together, and a small linear classifier learns
to tell a vector's part.  It places every vector, and sends each query to
its most probable parts, where all vectors are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewpulse.llm.common import slices, stage

# Vectors that up to 128 parts are learned from (64 for each further one), and their neighbours in the graph.
SAMPLE = 8192
GRAPH_DEGREE = 10
# Most vectors, and most queries, that one task compares at a time.
BLOCK = 4096
# The table is cut into parts of about this many vectors, within these numbers of parts.
PART_SIZE = 16_384
FEWEST_PARTS, MOST_PARTS = 64, 512


class Partitions(NamedTuple):
    """A linear classifier over unit vectors: one column of weights per part."""
    weights: np.ndarray
    bias: np.ndarray

    def likely(self, vectors: np.ndarray, coverage: float) -> list[np.ndarray]:
        """Each vector's most probable parts, best first, until their odds add up to ``coverage``."""
        scores = unit(vectors) @ self.weights + self.bias
        odds = np.exp(scores - scores.max(axis=1, keepdims=True))
        odds /= odds.sum(axis=1, keepdims=True)
        order = np.argsort(-odds, axis=1, kind="stable")
        before = np.cumsum(np.take_along_axis(odds, order, axis=1), axis=1)
        return [parts[:1 + int((total < coverage).sum())] for parts, total in zip(order, before)]


def unit(vectors: np.ndarray) -> np.ndarray:
    # Dividing by the largest component first keeps tiny and huge vectors finite.
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def neighbour_graph(vectors: np.ndarray, degree: int) -> np.ndarray:
    """The ``degree`` nearest others of every unit vector."""
    degree = min(degree, len(vectors) - 1)
    found = np.empty((len(vectors), degree), np.int64)
    for start in range(0, len(vectors), 1024):
        near = vectors[start:start + 1024] @ vectors.T
        near[np.arange(len(near)), np.arange(start, start + len(near))] = -np.inf
        found[start:start + 1024] = np.argpartition(-near, degree - 1, axis=1)[:, :degree] if degree else 0
    return found


def balanced_parts(graph: np.ndarray, vectors: np.ndarray, parts: int, rounds: int = 12) -> np.ndarray:
    """A part for each node: many neighbours in the same one, none over its share by a tenth.

    Starts from repeated halving along the widest direction and then moves
    nodes to the part that most of their neighbours are in.
    """
    part = np.zeros(len(vectors), np.int64)
    groups, rng = [np.arange(len(vectors))], np.random.default_rng(5)
    while len(groups) < parts:
        groups.sort(key=len)
        largest = groups.pop()
        own = vectors[largest] - vectors[largest].mean(axis=0)
        axis = rng.standard_normal(own.shape[1])
        for _ in range(10):
            axis = own.T @ (own @ axis)
            axis /= np.linalg.norm(axis) or 1.0
        order = largest[np.argsort(own @ axis, kind="stable")]
        groups += [order[:len(order) // 2], order[len(order) // 2:]]
    for n, group in enumerate(groups):
        part[group] = n
    limit = int(1.1 * len(vectors) / parts) + 1
    sizes = np.bincount(part, minlength=parts)
    for _ in range(rounds):
        for node in range(len(vectors)):
            counts = np.bincount(part[graph[node]], minlength=parts)
            best = int(counts.argmax())
            if counts[best] > counts[part[node]] and sizes[best] < limit:
                sizes[part[node]] -= 1
                sizes[best] += 1
                part[node] = best
    return part


def learn_partitions(vectors: np.ndarray, parts: int) -> Partitions:
    """Partition a sample's neighbour graph and fit the classifier to it."""
    parts = max(1, min(parts, len(vectors) // 64))
    if parts == 1:
        return Partitions(np.zeros((vectors.shape[1], 1)), np.zeros(1))
    points = unit(vectors)
    truth = np.eye(parts)[balanced_parts(neighbour_graph(points, GRAPH_DEGREE), points, parts)]
    weights, bias, speed = np.zeros((points.shape[1], parts)), np.zeros(parts), 0.0
    for _ in range(200):
        scores = points @ weights + bias
        odds = np.exp(scores - scores.max(axis=1, keepdims=True))
        wrong = (odds / odds.sum(axis=1, keepdims=True) - truth) / len(points)
        speed = 0.9 * speed + points.T @ wrong
        weights -= 20.0 * speed
        bias -= wrong.sum(axis=0)
    return Partitions(weights, bias)


def _usable(vector: Column) -> Column:
    """Neither null, empty nor zero, and all components finite numbers."""
    return (F.size(vector) > 0) & F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists(vector, lambda x: x != 0)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(values.flatten(), np.float64).reshape(len(values), -1)


def nearest(queries: tuple[np.ndarray, np.ndarray], others: tuple[np.ndarray, np.ndarray],
            count: int) -> Iterator[tuple[int, int, float]]:
    """(query, other, cosine) of the ``count`` nearest others; ties go to smaller ids."""
    ids, vectors = others
    order = np.argsort(ids, kind="stable")
    ids, units = ids[order], unit(vectors[order])
    asked = unit(queries[1])
    for start in range(0, len(asked), 256):
        rough = asked[start:start + 256] @ units.T
        for n, near in enumerate(rough, start):
            near[ids == queries[0][n]] = -np.inf
            least = np.partition(near, -count)[-count] if len(near) > count else -2.0
            chosen = np.flatnonzero(near >= max(least - 1e-9, -2.0))
            exact = (units[chosen] * asked[n]).sum(axis=1)
            for at in np.lexsort((ids[chosen], -exact))[:count]:
                yield int(queries[0][n]), int(ids[chosen[at]]), float(exact[at])


def search(vectors: DataFrame, is_query: Column, count: int = 5, parts: int | None = None, coverage: float = 0.997,
           id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the nearest other rows of each query row.

    ``is_query`` is a condition on ``vec_id``.  A query visits its most
    probable parts until their probabilities add up to ``coverage``: few
    when the vectors form clusters, most when they are spread evenly, as
    nothing short of that finds nine in ten neighbours then.  A query whose
    parts hold too few vectors visits them all.  Unless ``parts`` is given,
    their number grows with the table, up to ``MOST_PARTS``, and with it the
    sample that they are learned from.  Nearness is the cosine in double
    precision.  Vectors that are null, empty, zero or hold a null or
    non-finite component take no part, nor do those whose length isn't the
    most common one of the sample.  Ids are taken to be unique.
    """
    spark = vectors.sparkSession
    usable = vectors.select(F.col(id_column).cast("long").alias("vec_id"),
                            F.col(vector_column).cast("array<double>").alias("vector")).where(
                                F.col("vec_id").isNotNull() & _usable(F.col("vector")))
    parts = parts or min(MOST_PARTS, max(FEWEST_PARTS, usable.count() // PART_SIZE))
    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(max(SAMPLE, 64 * parts)).select("vector").toArrow()["vector"]
    lengths = sample.combine_chunks().value_lengths().to_numpy(zero_copy_only=False)
    size = int(np.bincount(lengths).argmax()) if len(lengths) else 1
    learned = learn_partitions(_matrix(sample.filter(pa.array(lengths == size))), parts) if len(lengths) else Partitions(
        np.zeros((1, 1)), np.zeros(1))
    shared = spark.sparkContext.broadcast(learned)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 4096):
            if batch.num_rows:
                best = pa.array(shared.value.likely(_matrix(batch["vector"]), coverage), pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([*batch.columns, best], ["vec_id", "vector", "parts"])

    placed = stage(usable.where(F.size("vector") == size).mapInArrow(
        place, "vec_id long, vector array<double>, parts array<int>"), "placed-vectors")
    held = placed.select(F.col("parts")[0].alias("part"), "vec_id", "vector")
    # One number per part.
    sizes = [0] * learned.weights.shape[1]
    for row in held.groupBy("part").count().collect():
        sizes[row["part"]] = row["count"]
    known = F.array(*map(F.lit, sizes))
    enough = F.aggregate("parts", F.lit(0), lambda total, part: total + F.get(known, part).cast("int")) > count
    visited = F.when(enough, F.col("parts")).otherwise(F.array(*map(F.lit, range(len(sizes)))))
    asked = placed.where(is_query).select(F.explode(visited).alias("part"), F.col("vec_id").alias("query_id"),
                                          F.col("vector").alias("asked"))
    # One row per part: how many blocks its vectors and its queries need.
    blocks = F.broadcast(held.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("rows")).join(
        asked.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("columns")), "part"))

    def block(column: str, of: str) -> Column:
        return F.pmod(F.xxhash64(column), F.col(of)).cast("int").alias(of)

    tiles = ["part", "rows", "columns"]
    left = asked.join(blocks, "part").select(
        "part", F.explode(F.sequence(F.lit(0), F.col("rows") - 1)).alias("rows"), block("query_id", "columns"),
        "query_id", "asked")
    right = held.join(blocks, "part").select(
        "part", block("vec_id", "rows"), F.explode(F.sequence(F.lit(0), F.col("columns") - 1)).alias("columns"),
        "vec_id", "vector")

    def compare(queries: pa.Table, others: pa.Table) -> pa.Table:
        found = list(nearest((queries["query_id"].to_numpy(), _matrix(queries["asked"])),
                             (others["vec_id"].to_numpy(), _matrix(others["vector"])), count)
                     ) if len(queries) and len(others) else []
        columns = list(zip(*found)) or [[], [], []]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.float64())})

    found = left.groupBy(*tiles).cogroup(right.groupBy(*tiles)).applyInArrow(
        compare, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select(
        "query_id", "rank", "vec_id", "score")
