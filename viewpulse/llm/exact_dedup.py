"""Exact duplicates: group by a 128-bit content hash, then compare the bytes.

One pass writes a fingerprint per document.  Only documents whose
fingerprint occurs again send their text on, and grouping by the text
itself compares the bytes, so two texts with the same hash stay apart.
A text that fills a third of the collection is combined inside each task
before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.llm.common import lower_ascii, stage, text_or_empty


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     keep: str = "largest") -> DataFrame:
    """For every row: the group of equal texts it is in and which id stays.

    Texts are equal when identical after lower-casing A-Z; a null text
    counts as empty.  ``keep`` is ``largest`` or ``smallest`` id.  Returns
    ``doc_id, keep_id, group_size, kept, text_sha256``, one row per input
    row.  Rows that repeat an id count as members; a null id never stays
    while its group has another id.  Other columns are ignored.
    """
    if keep not in ("largest", "smallest"):
        raise ValueError("keep is 'largest' or 'smallest'")
    pick = F.max if keep == "largest" else F.min
    texts = docs.select(F.col(id_column).alias("doc_id"), text_or_empty(text_column).alias("raw"))
    prints = stage(
        texts.withColumn("norm", lower_ascii(F.col("raw")))
        .select("doc_id", F.xxhash64("norm").alias("h1"), F.xxhash64(F.lit(1), "norm").alias("h2"),
                F.sha2("norm", 256).alias("text_sha256")), "fingerprints")
    # Staged sides let Spark split a join on a hash that fills one partition.
    repeated = stage(prints.groupBy("h1", "h2").count().where("count > 1").select("h1", "h2"), "repeated-hashes")
    suspects = prints.join(repeated, ["h1", "h2"], "left_semi").select("doc_id").distinct()
    compared = (
        texts.join(suspects, texts["doc_id"].eqNullSafe(suspects["doc_id"]), "left_semi")
        .withColumn("norm", lower_ascii(F.col("raw")))
        .groupBy(F.xxhash64("norm").alias("h1"), F.xxhash64(F.lit(1), "norm").alias("h2"), "norm")
        .agg(pick("doc_id").alias("group_keep"), F.count(F.lit(1)).alias("n")))
    groups = stage(compared.select("h1", "h2", F.sha2("norm", 256).alias("text_sha256"), "group_keep", "n"),
                   "text-groups")
    keep_id = F.coalesce("group_keep", "doc_id")
    return (prints.join(groups, ["h1", "h2", "text_sha256"], "left")
            .select("doc_id", keep_id.alias("keep_id"), F.coalesce("n", F.lit(1)).alias("group_size"),
                    F.col("doc_id").eqNullSafe(keep_id).alias("kept"), "text_sha256"))
