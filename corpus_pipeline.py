"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before it kept and writes a table; all but
the last return the columns of ``documents``.  Run it with
``run(spark, root)``, where ``root`` holds ``documents.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.llm.common import only_result, read_collection, remove_stage, stage
from viewpulse.llm.exact_dedup import exact_duplicates
from viewpulse.llm.language import UNDETERMINED, add_languages, learn_languages
from viewpulse.llm.packing import pack_documents
from viewpulse.llm.queries import tokenizer_path
from viewpulse.llm.secrets import mask_secrets, scan_secrets
from viewpulse.llm.similar import similar_groups


def _keyed(docs: DataFrame) -> DataFrame:
    """``row_key, row``: a key for every row, in a table so that it stays the same; ids may repeat."""
    return stage(docs.select(F.monotonically_increasing_id().alias("row_key"), F.struct(*docs.columns).alias("row")), "keyed-rows")


def _one_of_each(keyed: DataFrame, groups: DataFrame, largest: bool) -> DataFrame:
    """Of each group (``row_key, group_key``) the row with the largest or smallest id; a null id is the last choice."""
    rank = F.struct((F.col("row.doc_id").isNotNull() if largest else F.col("row.doc_id").isNull()).alias("null_last"),
                    F.col("row.doc_id").alias("doc_id"), "row_key")
    chosen = keyed.select("row_key", rank.alias("rank")).join(groups, "row_key").groupBy("group_key").agg(
        (F.max if largest else F.min)("rank").alias("rank")).select("rank.row_key")
    return keyed.join(chosen, "row_key", "left_semi").select("row.*")


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose language can be told, each with one; those without any letter go.

    A document without a language gets the predicted one.  If no labelled text has a letter, as when no document has a label, no
    language can be learned, and all documents with a letter stay.
    """
    model = learn_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    known = add_languages(docs, model).where(F.col("lang_pred") != UNDETERMINED)
    return known.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of equal texts: that with the largest id."""
    keyed = _keyed(docs)
    groups = exact_duplicates(keyed.select("row_key", "row.text"), id_column="row_key")
    return _one_of_each(keyed, groups.select(F.col("doc_id").alias("row_key"), F.col("keep_id").alias("group_key")), largest=True)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word runs: that with the smallest id."""
    keyed = _keyed(docs)
    groups = similar_groups(keyed.select("row_key", "row.text"), shingle_words=5, percent=80, id_column="row_key")
    return _one_of_each(keyed, groups.select(F.col("doc_id").alias("row_key"), F.col("component_id").alias("group_key")), largest=False)


def mask_credentials(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with the secrets in their texts masked."""
    found = scan_secrets(docs).where(F.size("spans") > 0).select(
        F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash"),
        F.col("spans").alias("found_spans")).dropDuplicates(["found_id", "found_hash"])
    joined = docs.join(found, docs["doc_id"].eqNullSafe(found["found_id"])
                       & (F.xxhash64(docs["text"]) == found["found_hash"]), "left")
    masked = F.when(F.col("found_spans").isNull(), docs["text"]).otherwise(
        mask_secrets(docs["text"], F.col("found_spans")))
    changed = {"text": masked, "n_chars": F.when(F.col("found_spans").isNull(), F.col("n_chars")).otherwise(
        F.length(masked).cast("long"))}
    return joined.select(*(changed[name].alias(name) if name in changed else docs[name] for name in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Training sequences of 2048 tokens, a row for each piece of a document."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("language", identify_language),
    ("exact_copies", drop_copies),
    ("near_copies", drop_near_copies),
    ("secrets", mask_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's output is written and read again.

    What a stage wrote on the way is removed, and its input with the next
    one's output, so at most two copies of the texts are kept.
    """
    docs = read_collection(spark, root, "documents")
    for number, (name, function) in enumerate(STAGES):
        before = docs
        with only_result(spark):
            docs = stage(function(spark, before, root), f"pipeline-{name}")
        if number:
            remove_stage(before)
    return docs
