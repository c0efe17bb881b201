"""A Merkle manifest: one root digest that vouches for every row of a dataset.

The rows of a source are the leaves of a tree in which three neighbours at a
time become one digest; the sources' roots form one more tree.  A row comes
with a proof, the digests beside its way to the root, so anyone who holds the
root can check a copy of that row alone.

The trees are built with window functions.  On each level a node stands on
the row of its first leaf, so its siblings are a fixed number of rows away:
``lag`` and ``lead`` fetch them, and the row of a first child hashes its
parent.  A window spans one block of leaves, never a source, so a source
with a third of all rows is spread like any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewpulse.llm.common import stage

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN_OUT = 3


def row_digest(*fields: Column) -> Column:
    """SHA-256 over the fields, each with its length in bytes; a null field is a dash."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))
                             for text in texts]), 256)


def proof_text(proof: Column) -> Column:
    """All digests of a proof in a row, from the leaf's siblings to those under the root."""
    return F.array_join(F.transform(proof, lambda level: F.concat(level["left"], level["right"])), "")


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to with the siblings in ``proof``."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["left"], node, level["right"]), 256))


def _number(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``pos``, the place of a row in its ``tree`` from 0, and ``size``, the tree's rows.

    Rows are sorted over all tasks; what a task holds of a tree is then
    counted, and those counts say where the next task goes on.
    """
    ranged = stage(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).select(
        "*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")), "manifest-rows")
    counts = ranged.groupBy("part", "tree").agg(F.count("*").alias("n"), F.min("row").alias("first"))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = counts.select("part", "tree", F.sum("n").over(tree).alias("size"),
                           (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    return ranged.join(shifts, ["part", "tree"]).withColumn("pos", F.col("row") + F.col("shift")).drop(
        "part", "row", "shift")


def _climb(nodes: DataFrame, levels: int) -> DataFrame:
    """Add ``top``, the digest ``levels`` above, on each block's first row, and the ``proof`` up to it on all."""
    pos, size = F.col("pos"), F.col("size")
    block = Window.partitionBy("tree", "block").orderBy("pos")
    climbed = nodes.withColumns({"block": F.floor(pos / FAN_OUT**levels), "node_0": F.col("digest")})
    for level in range(levels):
        step = FAN_OUT**level
        index = F.floor(pos / step)
        slot = index % FAN_OUT
        run_end = F.least(index - slot + FAN_OUT, F.ceil(size / step))

        def beside(distance: int) -> Column:
            node = F.col(f"node_{level}")
            there = (slot >= -distance) if distance < 0 else (index + distance < run_end)
            moved = F.lag(node, -distance * step) if distance < 0 else F.lead(node, distance * step)
            return F.coalesce(F.when(there, moved.over(block)), F.lit(""))

        climbed = climbed.withColumn("beside", F.struct(
            F.concat(beside(-2), beside(-1)).alias("left"), F.concat(beside(1), beside(2)).alias("right")))
        several = size > step  # a level with one node is the tree's root
        parent = F.when(several, F.sha2(F.concat(f"node_{level}", "beside.right"), 256)).otherwise(F.col(f"node_{level}"))
        climbed = climbed.withColumns({
            f"beside_{level}": F.when(several & (pos % step == 0), F.col("beside")),
            f"node_{level + 1}": F.when(pos % (step * FAN_OUT) == 0, parent)})
    # The first leaf of a node comes before its others, so they find the node's siblings on the last row that has any.
    so_far = block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    siblings = [F.last(f"beside_{level}", ignorenulls=True).over(so_far) for level in range(levels)]
    return climbed.select(*nodes.columns, "block", F.col(f"node_{levels}").alias("top"),
                          F.filter(F.array(*siblings), lambda level: level.isNotNull()).alias("proof"))


def _grow(nodes: DataFrame, levels: int) -> tuple[list[DataFrame], DataFrame]:
    """The climbs, block by block, up to one digest per tree; and these digests."""
    climbs = []
    while True:
        climbs.append(_climb(nodes, levels))
        nodes = stage(climbs[-1].where(F.col("top").isNotNull()).select(
            "tree", F.col("block").alias("pos"), F.ceil(F.col("size") / FAN_OUT**levels).alias("size"),
            F.col("top").alias("digest")), "manifest-nodes")
        if (nodes.agg(F.max("size")).first()[0] or 0) <= 1:
            return climbs, nodes


def _descend(climbs: list[DataFrame], above: DataFrame) -> DataFrame:
    """Hand what ``above`` says about each tree down to its leaves, making the proofs whole."""
    for climb in reversed(climbs):
        upper = above.select("tree", F.col("pos").alias("block"), F.col("proof").alias("upper"), "subroot", "root")
        above = climb.join(upper, ["tree", "block"]).withColumn("proof", F.concat("proof", "upper")).drop(
            "upper", "block", "top")
    return above


def dataset_manifest(docs: DataFrame, fields: Sequence[str] = FIELDS, id_column: str = "doc_id",
                     source_column: str = "source", keep: Sequence[str] = (), block_levels: int = 7) -> DataFrame:
    """``doc_id, leaf, subroot, root, proof`` and the columns in ``keep``, for every row.

    ``leaf`` digests ``fields``; leaves stand in the order of the id within
    their source, null ids first and equal ids by digest.  Every three
    neighbours, or what is left at the end, become one digest, until one is
    left: the source's ``subroot``.  The subroots, a null source first, lead
    to ``root`` in the same way.  ``proof`` lists, from the leaf up, the
    digests to the ``left`` and to the ``right`` on each level.  An empty
    table has no rows here and no root.
    """
    source = F.coalesce(F.concat(F.lit("="), F.col(source_column).cast("string")), F.lit(""))
    leaves = docs.select(source.alias("tree"), F.col(id_column).alias("id"),
                         row_digest(*[F.col(name) for name in fields]).alias("digest"),
                         F.struct(F.lit(0).alias("_"), *keep).alias("kept"))
    climbs, subroots = _grow(_number(leaves, ["id", "digest"]), block_levels)
    sources = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest")
    source_climbs, root = _grow(_number(sources, ["source"]), block_levels)
    none = F.expr("cast(array() as array<struct<left: string, right: string>>)")
    top = root.select("tree", "pos", none.alias("proof"), F.col("digest").alias("root"), F.lit("").alias("subroot"))
    roots = _descend(source_climbs, top).select(
        F.col("source").alias("tree"), F.lit(0).alias("pos"), "proof", F.col("digest").alias("subroot"), "root")
    return _descend(climbs, roots).select(
        F.col("id").alias(id_column), F.col("digest").alias("leaf"), "subroot", "root", "proof",
        *[F.col("kept")[name].alias(name) for name in keep])
