"""Each text job over its whole table, with digests that make results comparable."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.llm.chunks import decode_documents, encode_documents
from viewpulse.llm.common import fold, read_collection
from viewpulse.llm.exact_dedup import exact_duplicates
from viewpulse.llm.html_text import extract_text
from viewpulse.llm.language import learn_languages, predict_languages
from viewpulse.llm.line_dedup import keep_lines, line_keep_bitmaps
from viewpulse.llm.neighbours import search
from viewpulse.llm.packing import pack_documents
from viewpulse.llm.pitman_yor import score_texts
from viewpulse.llm.secrets import scan_secrets, span_text
from viewpulse.llm.similar import similar_groups
from viewpulse.llm.token_counts import count_tokens

TOKENIZER = "byte_bpe_50k.json"


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """How many lines each document loses as boilerplate, and a digest of the rest."""
    docs = read_collection(spark, root, "documents").select("doc_id", "text")
    return keep_lines(docs, line_keep_bitmaps(docs)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents cut and packed into sequences of 2048 tokens."""
    return pack_documents(read_collection(spark, root, "documents"), tokenizer_path()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in each document: counts by kind and where they are."""
    found = scan_secrets(read_collection(spark, root, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    strict = F.filter("spans", lambda s: s["kind"] != "opaque")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(span_text(strict), 256).alias("base_sha256"), span_text(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).alias("n_live"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document; every fifth is held out from learning."""
    docs = read_collection(spark, root, "documents")
    held_out = fold("doc_id", 5) == 0
    predicted = predict_languages(docs, learn_languages(docs.where(~held_out)))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document, decode it again, and digest both."""
    path = tokenizer_path()
    decoded = decode_documents(encode_documents(read_collection(spark, root, "documents"), path), path)
    return decoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article of every web page."""
    return extract_text(read_collection(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which documents repeat another, and which of each group stays."""
    return exact_duplicates(read_collection(spark, root, "documents"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word runs."""
    return similar_groups(read_collection(spark, root, "documents"), shingle_words=3, percent=90)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding."""
    return search(read_collection(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is under a model of nine tenths of them."""
    return score_texts(read_collection(spark, root, "documents"), fold("doc_id", 10) != 0)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """How long each document is in bytes and tokens, and whether it exceeds 512 tokens."""
    counted = count_tokens(read_collection(spark, root, "documents"), tokenizer_path())
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"))
