"""Credentials in text, judged by who owns them across the collection.

Patterns find candidates in each document.  For each candidate value the
whole collection is then asked how many owners and repositories hold it:
an example key copied from a manual turns up under many owners, a live one
under its own.  Loosely shaped values count as secrets only when they are
owner-specific; the strict kinds always do.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewpulse.llm.common import slices, stage, text_or_empty

KINDS = ("assign", "access", "hex", "opaque")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
_OPAQUE = re.compile(r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}")
# Bits a character; random letters and digits of this length reach it, names and numbers don't.
MIN_ENTROPY = 3.5

SPAN = "struct<start:int,rank:int,end:int,kind:string,value:string>"


def _entropy(value: str) -> float:
    return -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())


def find_candidates(text: str) -> list[tuple[int, int, int, str]]:
    """(start, kind number, end, value) of every candidate in ``text``, in order."""
    found = []
    lowered = text.lower()
    if any(word in lowered for word in _ASSIGN_WORDS):
        found += [(m.start(), 0, m.end(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m[0]) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), m[0]) for m in _HEX.finditer(text)]
    strict = sorted(found)
    for m in _OPAQUE.finditer(text):
        value = m[0]
        if (re.search(r"[0-9]", value) and re.search(r"[A-Z]", value) and re.search(r"[a-z]", value)
                and _entropy(value) >= MIN_ENTROPY
                and not any(start < m.end() and m.start() < end for start, _, end, _ in strict)):
            found.append((m.start(), 3, m.end(), value))
    return sorted(found)


def _candidates(docs: DataFrame) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("rank", pa.int32()), ("end", pa.int32()),
                                   ("kind", pa.string()), ("value", pa.string())]))
        for batch in slices(batches):
            spans = [[{"start": start, "rank": rank, "end": end, "kind": KINDS[rank],
                       "value": hashlib.blake2b(value.encode(), digest_size=16).hexdigest()}
                      for start, rank, end, value in find_candidates(text)] for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch[name] for name in kept), pa.array(spans, kind)], [*kept, "found"])
    kept = ["doc_id", "text_hash", "owner", "repository"]
    return docs.mapInArrow(scan, f"doc_id long, text_hash long, owner string, repository string, found array<{SPAN}>")


def value_ownership(candidates: DataFrame) -> DataFrame:
    """``value, owners, repositories``: how many of each hold a candidate value."""
    held = candidates.select(F.explode("found.value").alias("value"), "owner", "repository")
    by_owner = (held.groupBy("value", "owner", "repository").agg(F.lit(1).alias("one"))
                .groupBy("value", "owner").agg(F.count("one").alias("repositories")))
    return by_owner.groupBy("value").agg(F.count(F.lit(1)).alias("owners"),
                                         F.sum("repositories").alias("repositories"))


def scan_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 owner_column: str = "source", repository_column: str | None = None,
                 example_owners: int = 3, example_repositories: int = 20) -> DataFrame:
    """``doc_id, text_hash, spans``: the secrets of every document, one row per input row.

    A span has ``start`` and ``end`` in code points, its ``kind`` and
    whether it is ``live`` (fewer than ``example_owners`` owners and fewer
    than ``example_repositories`` repositories hold the value) or a widely
    copied example.  Spans are in order of start, then kind.  Without a
    ``repository_column`` each document is a repository; a null owner is one
    owner of its own.  A null or empty text has no spans.
    ``text_hash`` (``xxhash64`` of the text) tells apart rows that repeat an id.
    """
    repository = F.col(repository_column or id_column).cast("string")
    candidates = stage(_candidates(docs.select(
        F.col(id_column).cast("long").alias("doc_id"), text_or_empty(text_column).alias("text"),
        F.xxhash64(text_or_empty(text_column)).alias("text_hash"), F.col(owner_column).cast("string").alias("owner"),
        repository.alias("repository")))
        .withColumn("row", F.monotonically_increasing_id()), "secret-candidates")
    # From a table, the join below can be split where one value has many rows.
    live = stage(value_ownership(candidates).select("value", (
        (F.col("owners") < example_owners) & (F.col("repositories") < example_repositories)).alias("live")), "secret-owners")
    judged = (
        candidates.select("row", F.explode("found").alias("span")).withColumn("value", F.col("span.value"))
        .join(live, "value")
        .where("live or span.kind != 'opaque'")
        .groupBy("row").agg(F.array_sort(F.collect_list(F.struct(
            "span.start", "span.rank", "span.end", "span.kind", "live"))).alias("spans")))
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,live:boolean>>")
    return candidates.select("row", "doc_id", "text_hash").join(judged, "row", "left").select(
        "doc_id", "text_hash", F.coalesce("spans", none).alias("spans"))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask_secrets(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """``text`` with each span replaced; spans that overlap become one mask."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    done = F.aggregate(spans, start, lambda acc, s: F.when(s["start"] < acc["at"], F.struct(
        acc["out"].alias("out"), F.greatest(acc["at"], s["end"]).alias("at"))).otherwise(F.struct(
            F.concat(acc["out"], F.substring(text, acc["at"] + 1, s["start"] - acc["at"]), F.lit(mask)).alias("out"),
            s["end"].alias("at"))), lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.length(text))))
    return F.when(F.size(spans) == 0, text).otherwise(done)
