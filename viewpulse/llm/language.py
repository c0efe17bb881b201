"""Language identification by word frequencies with n-gram backoff.

A known word is scored by its log frequency in each language.  An unknown
one is scored by its character n-grams: by the longest that are known,
going down to single letters.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewpulse.llm.common import slices

UNDETERMINED = "und"
LONGEST = 5
MAX_KNOWN = 200_000
_WORD = re.compile(r"[^\W\d_]+")


class Table(NamedTuple):
    """Known words or n-grams: their sorted hashes, and the row of ``scores`` that the first of them has."""
    hashes: np.ndarray
    first: int

    def find(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``texts`` are known, and the rows of those."""
        asked = _hashes(texts)
        at = np.minimum(np.searchsorted(self.hashes, asked), len(self.hashes) - 1)
        known = np.flatnonzero(self.hashes[at] == asked) if len(self.hashes) else np.zeros(0, np.int64)
        return known, self.first + at[known]


def _hashes(texts: list[str]) -> np.ndarray:
    import xxhash
    return np.fromiter((xxhash.xxh3_64_intdigest(text.encode()) for text in texts), np.uint64, len(texts))


class LanguageModel:
    """Word and n-gram log frequencies: one row of ``scores`` each, one column per language.

    It is kept in arrays, as every Python worker holds a copy of it.
    """

    def __init__(self, counts: dict[str, dict[str, int]]):
        self.languages = sorted(counts)
        self.scores = np.zeros((0, len(self.languages)), np.float32)
        self.words = self._learn([counts[lang] for lang in self.languages])
        self.grams: dict[int, Table] = {}
        for n in range(1, LONGEST + 1):
            tables = []
            for lang in self.languages:
                grams = Counter()
                for word, count in counts[lang].items():
                    for gram in self._split(word, n):
                        grams[gram] += count
                tables.append(grams)
            self.grams[n] = self._learn(tables)

    def _learn(self, tables: list[dict[str, int]]) -> Table:
        """Append add-one log frequencies of everything in any table, in the order of the hashes."""
        seen = list(set().union(*tables))
        hashes = _hashes(seen)
        order = np.argsort(hashes)
        found = np.array([[table.get(x, 0) for x in seen] for table in tables], np.float64).reshape(len(tables), len(seen))[:, order]
        totals = found.sum(axis=1, keepdims=True) + len(seen) + 1
        first = len(self.scores)
        self.scores = np.concatenate([self.scores, np.log((found + 1) / totals).T.astype(np.float32)])
        return Table(hashes[order], first)

    @staticmethod
    def _split(word: str, n: int) -> list[str]:
        padded = f"^{word}$" if n > 1 else word
        return [padded[i:i + n] for i in range(len(padded) - n + 1)]

    def score(self, words: list[str]) -> np.ndarray:
        """A row for each of ``words``: its log score in each language.

        An unknown word has the mean score of its longest known n-grams, and
        zeros if nothing of it is known.
        """
        total = np.zeros((len(words), len(self.languages)), np.float32)
        known, rows = self.words.find(words)
        total[known] = self.scores[rows]
        left = np.setdiff1d(np.arange(len(words)), known)
        for n in range(LONGEST, 0, -1):
            grams = [self._split(words[i], n) for i in left]
            owner = np.repeat(np.arange(len(left)), [len(own) for own in grams])
            known, rows = self.grams[n].find(list(chain.from_iterable(grams)))
            if len(known):
                found, starts, counts = np.unique(owner[known], return_index=True, return_counts=True)
                total[left[found]] = np.add.reduceat(self.scores[rows], starts, axis=0) / counts[:, None].astype(np.float32)
                left = np.delete(left, found)
            if not len(left):
                break
        return total


def learn_languages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    lang_column: str = "lang", docs_per_language: int = 2000) -> LanguageModel:
    """Learn from at most ``docs_per_language`` labelled documents of each language.

    The documents with the smallest hashed ids are taken, which bounds what
    reaches the driver; every word of their whole texts counts.  Rows without
    text or label are ignored.
    """
    labelled = docs.where(F.col(text_column).isNotNull() & F.col(lang_column).isNotNull()).select(
        F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"), F.col(lang_column).alias("lang"))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    # Hashes are spread evenly, so twice the share that is needed holds the smallest ones: few ids are ranked.
    sizes = labelled.groupBy(F.col("lang").alias("counted")).agg(F.count(F.lit(1)).alias("total"))
    share = F.xxhash64("doc_id") / F.lit(2.0 ** 64) + 0.5
    near = labelled.select("doc_id", "lang").join(F.broadcast(sizes), F.col("lang") == F.col("counted")).where(
        share * F.col("total") <= 2 * docs_per_language + 100)
    chosen = near.select("doc_id", "lang").withColumn("n", F.row_number().over(order)).where(
        F.col("n") <= docs_per_language).select("doc_id").distinct()
    # At most docs_per_language ids a language, so fewer than the words collected below.
    words = labelled.join(F.broadcast(chosen), "doc_id", "left_semi").select(
        "lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))).alias("word"))
    counts: dict[str, dict[str, int]] = defaultdict(dict)
    found = words.groupBy("lang", "word").count().toArrow()
    for lang, word, count in zip(*(found[name].to_pylist() for name in ("lang", "word", "count"))):
        counts[lang][word] = count
    return LanguageModel(counts)


class _SeenWords(dict):
    """Numbers the words met and keeps their scores; its size is bounded."""

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.model = model
        self.scores = np.zeros((1024, len(model.languages)), np.float32)
        self.unscored: list[str] = []

    def __missing__(self, word: str) -> int:
        self.unscored.append(word)
        n = self[word] = len(self)
        return n

    def total(self, words: list[str]) -> np.ndarray:
        """The summed log score of ``words`` in each language."""
        numbers = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        if self.unscored:
            first = len(self) - len(self.unscored)
            if len(self) > len(self.scores):
                self.scores = np.concatenate([self.scores, np.zeros((len(self), len(self.scores[0])), np.float32)])
            self.scores[first:len(self)] = self.model.score(self.unscored)
            self.unscored.clear()
        return self.scores[numbers].sum(axis=0, dtype=np.float64)

    def trim(self) -> None:
        if len(self) > MAX_KNOWN:
            first = dict(islice(self.items(), MAX_KNOWN // 2))
            self.clear()
            self.update(first)


def add_languages(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """``docs`` with the columns ``lang_pred`` and ``score``, from the text alone.

    ``score`` is the posterior probability of the language, all being
    equally likely beforehand.  A text that is null or has no letter gets
    ``und`` and 0, as does every text if the model knows no language; ties
    go to the first language in alphabetical order.  Columns of these two
    names that were there before are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("lang_pred", "score")
    columns = docs.columns

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _SeenWords(shared.value)
        languages = shared.value.languages
        for batch in slices(batches):
            known.trim()
            found, scores = [], []
            for text in batch[text_column].to_pylist():
                words = _WORD.findall((text or "").lower())
                if not languages or not any(c.isalpha() for word in words for c in word):
                    found.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                total = known.total(words)
                best = int(total.argmax())
                found.append(languages[best])
                scores.append(float(1 / np.exp(total - total[best]).sum()))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(found, pa.string()), pa.array(scores, pa.float64())],
                [*columns, "lang_pred", "score"])

    return docs.mapInArrow(predict, T.StructType([
        *docs.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]))


def predict_languages(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score`` for every row; see ``add_languages``."""
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    return add_languages(texts, model).select("doc_id", "lang_pred", "score")
