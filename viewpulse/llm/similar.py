"""Near-duplicate documents: a Jaccard join on word n-grams.

Documents meet in tiles: those of about the same size whose n-gram sets
share a few smallest hashes.  In a tile, bitmap signatures bound the
overlap of two sets from above, and only pairs that could still be similar
have their sorted sets intersected.

No tile is expanded into all its pairs.  Equal sets are one entry.  First
every document is compared with the first of its tiles.  Documents of tiles
that this doesn't connect look alike without being similar, as copies of a
template do.  They are compared only if they share one of their rarest
n-grams, which two similar sets always do, and if enough n-grams follow the
first one they share.  Two documents that stay uncompared are already in the
same component.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewpulse.llm.common import slices, stage, text_or_empty
from viewpulse.llm.components import connected_components

SIGNATURE_WORDS = 8
# Smallest hashes that make one tile key, and the chance that a similar pair has no common key.
ROWS = 5
MISS = 1e-8
# How many of the rare n-grams before one are looked at to see whether two documents have met already.
PRIOR = 16


def keys_needed(similarity: float) -> int:
    """How many tile keys leave a pair of this similarity without a common one with chance ``MISS``."""
    return math.ceil(math.log(MISS) / math.log(1 - similarity ** ROWS)) if similarity < 1 else 1


def _mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class WordHashes(dict):
    """64-bit hashes of words, kept for the next text."""

    def __missing__(self, word: bytes) -> int:
        import xxhash
        if len(self) > 300_000:
            self.clear()
        found = self[word] = xxhash.xxh3_64_intdigest(word)
        return found


def shingles(text: str, size: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words; fewer words make one run."""
    words = text.encode().lower().split()  # of bytes, both know ASCII only
    codes = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    if not len(codes):
        return codes
    runs = max(1, len(codes) - size + 1)
    total = np.full(runs, min(len(codes), size), np.uint64)
    for k in range(min(size, len(codes))):
        total = _mix(total * np.uint64(0x9E3779B97F4A7C15) + codes[k:k + runs])
    return np.unique(total)


def signature(values: np.ndarray) -> np.ndarray:
    """A bitmap in which every value flips one bit: sets differ by at least as many values as bits."""
    flips = np.bincount((values >> np.uint64(20)).astype(np.int64) % (64 * SIGNATURE_WORDS),
                        minlength=64 * SIGNATURE_WORDS) & 1
    return np.packbits(flips.astype(np.uint8)).view(np.int64)


def smallest_hashes(values: np.ndarray, orders: int) -> np.ndarray:
    """The smallest hash of a set of hashes under each of many orders.

    An order multiplies the upper halves of the hashes, which are spread
    evenly already, by an odd number of its own.
    """
    factors = (_mix(np.arange(1, orders + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    upper, lowest = (values >> np.uint64(32)).astype(np.uint32), np.full(orders, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(upper), 4096):
        np.minimum(lowest, np.multiply.outer(factors, upper[start:start + 4096]).min(axis=1), out=lowest)
    return lowest


def tile_keys(lowest: np.ndarray, band: int) -> np.ndarray:
    """Keys of ``ROWS`` smallest hashes each, joined with the size band."""
    rows = lowest.astype(np.uint64).reshape(-1, ROWS)
    total = _mix(np.arange(len(rows), dtype=np.uint64) + np.uint64(band << 16))
    for row in rows.T:
        total = _mix(total * np.uint64(31) + row)
    return total.view(np.int64)


def size_bands(size: int, similarity: float) -> list[int]:
    """The doubling band of ``size``, and the next if a similar set can lie there."""
    band = size.bit_length()
    return [band, band + 1] if size >= similarity * (1 << band) else [band]


def _fingerprints(docs: DataFrame, size: int, similarity: float) -> DataFrame:
    keys = keys_needed(similarity)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in slices(batches):
            rows = []
            for text in batch["text"].to_pylist():
                values = shingles(text, size, hashes)
                if not len(values):
                    rows.append((0, 0, 0, [], []))
                    continue
                whole = [int(_mix(values + np.uint64(n)).sum(dtype=np.uint64).view(np.int64)) for n in (1, 2)]
                lowest = smallest_hashes(values, keys * ROWS)
                tiles = np.concatenate([tile_keys(lowest, b) for b in size_bands(len(values), similarity)])
                rows.append((len(values), *whole, signature(values), tiles))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))],
                ["doc_id", "n_shingles", "w1", "w2", "bits", "tiles"])

    return docs.mapInArrow(scan, "doc_id long, n_shingles long, w1 long, w2 long, bits array<long>, tiles array<long>")


def _gram_sets(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """``doc_id, grams`` for the ids in ``wanted``: the sorted distinct n-grams as 64-bit hashes."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in slices(batches):
            found = [shingles(text, size, hashes).tobytes() for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.binary())], ["doc_id", "grams"])

    return docs.join(wanted, "doc_id", "left_semi").mapInArrow(sets, "doc_id long, grams binary")


def rare_grams(docs: DataFrame, wanted: DataFrame, size: int, percent: int) -> DataFrame:
    """``doc_id, gram, rank, prior``: of each document in ``wanted`` so many n-grams that a similar one shares one of them.

    All sets are put in the same order, rare n-grams first.  Sets of which
    one has n members and that share enough of them can't differ in all of
    its first n - ceil(similarity * n) + 1.  ``rank`` is the n-gram's place
    in that order, and ``prior`` has some of the rare ones before it.  Those
    that no other document has are left out.
    """
    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 64):
            sets = [np.frombuffer(grams, np.int64) for grams in batch["grams"].to_pylist()]
            lengths = np.array([len(grams) for grams in sets])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(np.repeat(np.arange(len(sets)), lengths))), pa.array(np.concatenate(sets)),
                 pa.array(np.repeat(lengths - (percent * lengths + 99) // 100 + 1, lengths))], ["doc_id", "gram", "first"])

    grams = stage(_gram_sets(docs, wanted, size).mapInArrow(members, "doc_id long, gram long, first long"), "gram-members")
    counts = stage(grams.groupBy("gram").agg(F.count(F.lit(1)).alias("n")), "gram-counts")
    order = Window.partitionBy("doc_id").orderBy("n", "gram")
    return grams.join(counts, "gram").withColumn("rank", F.row_number().over(order)).where("rank <= first and n > 1").select(
        "doc_id", "gram", "rank", F.collect_list("gram").over(order.rowsBetween(-PRIOR, -1)).alias("prior"))


def rare_pairs(rare: DataFrame, possible: Column, percent: int) -> DataFrame:
    """``a, b``: documents of different parts that meet at a rare n-gram and may be similar; few pairs come twice.

    ``rare`` adds ``part`` and ``sketch`` to what ``rare_grams`` returns.
    Of two such documents at least one is outside the part that has most
    of the n-gram's documents, so those inside aren't joined with each other.
    At the first n-gram that two sets share, they share none before it, and
    at most as many as follow in the shorter rest.
    """
    main = rare.groupBy("gram", "part").agg(F.count(F.lit(1)).alias("n")).groupBy("gram").agg(
        F.max_by("part", "n").alias("main"), F.count(F.lit(1)).alias("parts")).where("parts > 1").select("gram", "main")
    met = stage(rare.join(main, "gram").withColumn("inside", F.expr("part = main")).drop("main"), "rare-grams-of-parts")
    first = F.expr(f"(100 + {percent}) * least(x.n_shingles - x_rank + 1, y.n_shingles - y_rank + 1)"
                   f" >= {percent} * (x.n_shingles + y.n_shingles) and not arrays_overlap(x_prior, y_prior)")

    def side(rows: DataFrame, node: str, sketch: str) -> DataFrame:
        return rows.select("gram", F.col("doc_id").alias(node), F.col("part").alias(f"{node}_part"), F.col("sketch").alias(sketch),
                           F.col("rank").alias(f"{sketch}_rank"), F.col("prior").alias(f"{sketch}_prior"),
                           F.col("inside").alias(f"{node}_inside"))

    one, other = side(met.where("not inside"), "a", "x"), side(met, "b", "y")
    apart = F.expr("a_part != b_part and (b_inside or a < b)")
    return one.join(other, (one["gram"] == other["gram"]) & apart & possible & first).select("a", "b")


def _verified(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Those ``a, b`` whose sets are similar enough, by intersecting the sorted sets."""
    pairs = stage(pairs, "pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            keep = []
            for one, two in zip(batch["one"].to_pylist(), batch["two"].to_pylist()):
                one, two = np.frombuffer(one, np.uint64), np.frombuffer(two, np.uint64)
                both = len(np.intersect1d(one, two, assume_unique=True))
                keep.append(100 * both >= percent * (len(one) + len(two) - both))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    grams = stage(_gram_sets(docs, wanted, size), "gram-sets")
    return pairs.join(grams.select(F.col("doc_id").alias("a"), F.col("grams").alias("one")), "a").join(
        grams.select(F.col("doc_id").alias("b"), F.col("grams").alias("two")), "b").select(
            "a", "b", "one", "two").mapInArrow(compare, "a long, b long")


def similar_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id``: groups of near-duplicate documents.

    Words are runs without ASCII white space, with A-Z lower-cased.  Two
    documents are linked when the Jaccard similarity of their sets of
    ``shingle_words``-word runs is at least ``percent`` / 100; a component
    is named by its smallest id.  A document with fewer words has one run
    of all its words; one without words is linked with nothing.  Ids are
    taken to be unique; rows that repeat an id come back once each, and
    rows with a null id have a null component.  Other columns are ignored.
    """
    similarity = percent / 100
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), text_or_empty(text_column).alias("text"))
    prints = stage(_fingerprints(texts, shingle_words, similarity), "shingle-fingerprints")
    filled = prints.where("n_shingles > 0 and doc_id is not null")
    # Staged sides let Spark split joins on a key that fills one partition.
    groups = stage(filled.groupBy("n_shingles", "w1", "w2").agg(
        F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "equal-sets")
    equal = stage(filled.select("doc_id", "n_shingles", "w1", "w2").join(groups, ["n_shingles", "w1", "w2"]).select(
        F.col("doc_id").alias("a"), F.col("first").alias("b")), "equal-links")
    distinct = filled.join(equal.where("a != b"), filled["doc_id"] == F.col("a"), "left_anti")

    members = distinct.select("doc_id", F.explode("tiles").alias("tile"))
    shared = stage(members.groupBy("tile").agg(
        F.min("doc_id").alias("lead"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "shared-tiles")
    tiles = stage(members.join(shared, "tile").select("tile", "doc_id", "lead"), "tiles")

    sketch = stage(distinct.select("doc_id", F.struct("n_shingles", "bits").alias("sketch")), "sketches")
    flipped = " + ".join(f"bit_count(x.bits[{n}] ^ y.bits[{n}])" for n in range(SIGNATURE_WORDS))
    # Sets of sizes m and n that differ in at least d values share at most (m + n - d) / 2.
    possible = F.expr(f"(100 + {percent}) * (x.n_shingles + y.n_shingles - ({flipped}))"
                      f" >= 2 * {percent} * (x.n_shingles + y.n_shingles)"
                      f" and 100 * least(x.n_shingles, y.n_shingles) >= {percent} * greatest(x.n_shingles, y.n_shingles)")

    with_lead = (
        tiles.where("doc_id != lead").select(F.col("doc_id").alias("a"), F.col("lead").alias("b")).distinct()
        .join(sketch.select(F.col("doc_id").alias("a"), F.col("sketch").alias("x")), "a")
        .join(sketch.select(F.col("doc_id").alias("b"), F.col("sketch").alias("y")), "b")
        .where(possible).select("a", "b"))
    near = stage(_verified(with_lead, texts, shingle_words, percent), "links-to-leads")
    parts = connected_components(near)

    def part_of(column: str) -> DataFrame:
        return parts.select(F.col("node").alias(column), F.col("component").alias(f"{column}_part"))

    placed = stage(
        tiles.join(part_of("doc_id"), "doc_id", "left").join(part_of("lead"), "lead", "left").select(
            "tile", "doc_id", F.coalesce("doc_id_part", "doc_id").alias("part"),
            F.coalesce("lead_part", "lead").alias("lead_part")), "placed-tiles")
    open_tiles = placed.where("part != lead_part").select("tile").distinct()
    crowd = stage(placed.join(open_tiles, "tile", "left_semi").select("doc_id", "part").distinct(), "unconnected-documents")
    rare = stage(rare_grams(texts, crowd, shingle_words, percent).join(crowd, "doc_id").join(sketch, "doc_id"), "rare-grams")
    more = _verified(rare_pairs(rare, possible, percent).distinct(), texts, shingle_words, percent)

    found = stage(connected_components(near.unionByName(more)), "components")
    # A set's first document has its smallest id, so the component's smallest id is among them.
    named = prints.select("doc_id", "n_shingles").join(
        equal.groupBy(F.col("a").alias("doc_id")).agg(F.min("b").alias("first")), "doc_id", "left").withColumn(
        "first", F.coalesce("first", "doc_id"))
    return named.join(found, F.col("first") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first").alias("component_id"))
