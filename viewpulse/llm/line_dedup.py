"""Repeated lines: which lines of each document to keep, as bitmaps.

Hashes of long lines are range-partitioned and sorted by document and
position; a stream over them marks the first occurrence in each document.
The counts of those decide which lines are boilerplate.  What comes back
is a bitmap per document, not text.  A line that occurs everywhere is
spread over ``SHARDS`` ranges, so no task receives it whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewpulse.llm.common import ASCII_SPACE, lower_ascii, stage, text_or_empty

SHARDS = 1024
WORD_BITS = 64


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def line_keep_bitmaps(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Bitmaps of the lines to keep, for the documents that lose any.

    Lines are compared after stripping ASCII white space at both ends and
    lower-casing A-Z.  A line of at least ``min_chars`` characters that is
    in at least ``min_docs`` documents stays only in the document with the
    largest id.  Returns ``doc_id``, ``text_hash`` (``xxhash64`` of the text,
    as an id can come with several) and ``keep``, a map from the number of
    a 64-line word to its bits (bit i: line 64 * word + i stays); a word
    that is absent keeps all its lines.  Rows with a null id are ignored;
    rows that repeat an id count as one document.
    """
    lines = docs.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("doc_id"), F.xxhash64(text_or_empty(text_column)).alias("text_hash"),
        F.posexplode(_lines(lower_ascii(text_or_empty(text_column)))).alias("position", "line"))
    keyed = lines.withColumn("line", F.btrim("line", F.lit(ASCII_SPACE))).where(
        F.length("line") >= min_chars)
    hashes = stage(keyed.select(
        F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2"), "doc_id", "text_hash", "position",
        F.pmod(F.xxhash64("doc_id"), F.lit(SHARDS)).alias("shard")), "line-hashes")
    in_order = Window.partitionBy("h1", "h2", "shard").orderBy(F.desc("doc_id"), "position")
    first_in_document = (
        hashes.repartitionByRange("h1", "h2", "shard")
        .withColumn("before", F.lag("doc_id").over(in_order))
        .where(F.col("before").isNull() | (F.col("before") != F.col("doc_id"))))
    # A staged side lets Spark split the join on a line that fills one partition.
    repeated = stage(first_in_document.groupBy("h1", "h2")
                     .agg(F.count(F.lit(1)).alias("documents"), F.max("doc_id").alias("keeper"))
                     .where(F.col("documents") >= min_docs).select("h1", "h2", "keeper"), "repeated-lines")
    dropped = hashes.join(repeated, ["h1", "h2"]).where("doc_id < keeper")
    bit = F.expr(f"shiftleft(1L, position % {WORD_BITS})")
    words = (dropped.groupBy("doc_id", "text_hash", F.expr(f"position div {WORD_BITS}").alias("word"))
             .agg(F.bitwise_not(F.bit_or(bit)).alias("bits")))
    return words.groupBy("doc_id", "text_hash").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("keep"))


def keep_lines(docs: DataFrame, bitmaps: DataFrame, id_column: str = "doc_id",
               text_column: str = "text") -> DataFrame:
    """Apply ``line_keep_bitmaps``: each document's remaining text.

    Returns ``doc_id, n_lines, n_dropped, kept_text``, one row per input
    row; a null text counts as one empty line.
    """
    joined = docs.select(F.col(id_column).alias("doc_id"), text_or_empty(text_column).alias("body")).withColumn(
        "text_hash", F.xxhash64("body")).join(bitmaps.hint("shuffle_hash"), ["doc_id", "text_hash"], "left")
    stays = F.filter(_lines(F.col("body")), lambda line, i: F.coalesce(
        F.try_element_at(F.col("keep"), F.floor(i / WORD_BITS)).bitwiseAND(
            F.call_function("shiftleft", F.lit(1).cast("long"), i % WORD_BITS)) != 0, F.lit(True)))
    lost = F.aggregate(F.map_values("keep"), F.lit(0), lambda total, bits: total + F.bit_count(F.bitwise_not(bits)))
    return joined.select(
        "doc_id", F.size(_lines(F.col("body"))).cast("long").alias("n_lines"),
        F.coalesce(lost, F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("keep").isNull(), F.col("body")).otherwise(F.array_join(stays, "\n")).alias("kept_text"))
