"""A hierarchical Pitman-Yor language model over words.

Every token sits in the restaurant of the word before it; when it opens a
table there, it also sends a customer to the parent restaurant that all
contexts share, whose own new tables draw from a uniform base.  The seating
is sampled by Gibbs sweeps, and the predictive probabilities are averaged
over sweeps.

Most word pairs of a corpus occur once, so the model is almost as long as
the texts.  It stays small because words are numbered by falling frequency
and pairs travel as sorted arrays of these numbers.  There are three kinds
of groups, and more of each as the texts grow:

- a block has some documents and the numbers of their words;
- a slot has some of the words, with their seats in the parent restaurant;
- a bucket has some of the pairs, with their customers and tables.

Pairs are dealt to buckets and words to slots by hash, so a frequent word
makes none of them longer.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewpulse.llm.common import remove_stage, slices, stage, text_or_empty

BLOCK_TOKENS = 4_000_000
BUCKET_TOKENS = 4_000_000
SLOT_WORDS = 500_000
SWEEPS, BURN_IN = 4, 1
STRENGTH = 1.0
# Customers who are seated one by one; after them, the next new table is drawn directly.
ONE_BY_ONE = 24

END = b""

# Binary columns hold packed whole numbers.  A block's row has either documents or its distinct words.
BLOCKS = ("block long, doc_ids array<long>, learn binary, lengths binary, tokens binary, n_tokens long, n_learned long, "
          "hashes binary, counts binary, n_words long")
# Some words of a block, or what a bucket's pairs add to them: ``ranks`` are their numbers in the slot.
WORDS = "block long, slot long, at binary, ranks binary, known binary, n_words long"
ASKED = "bucket long, block long, context binary, word binary, counts binary"
# A bucket's pairs with several customers (``places``: their words), or what these add to the words of one slot.
SEATS = ("bucket long, places binary, context binary, word binary, customers binary, tables binary, kept binary, "
         "slot long, ranks binary, inside binary, above binary")
PAIRS = f"{SEATS}, block long, at binary, every binary, ones long, twos long"
PARENT = "bucket long, block long, slot long, inside binary, above binary, own binary, customers long, tables long"
SCORES = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
          "score double")

_KINDS = {"long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64()), "boolean": pa.bool_(), "double": pa.float64()}
_LOW = (1 << 32) - 1


def _table(columns: str, rows: list[dict]) -> pa.Table:
    fields = [column.split() for column in columns.split(", ")]
    return pa.Table.from_pylist(rows, pa.schema([(name, _KINDS[kind]) for name, kind in fields]))


def pack(numbers: np.ndarray) -> bytes:
    """Whole numbers, compressed: first the lowest byte of each, then the next, as the upper ones are mostly zero."""
    planes = np.ascontiguousarray(numbers, np.int64).view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(numbers).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpack(packed: bytes) -> np.ndarray:
    size = int.from_bytes(packed[:8], "little")
    planes = np.frombuffer(pa.decompress(packed[8:], 8 * size, "zstd"), np.uint8).reshape(8, size)
    return np.ascontiguousarray(planes.T).reshape(-1).view(np.int64)


def pack_rising(numbers: np.ndarray) -> bytes:
    return pack(np.diff(numbers, prepend=0))


def unpack_rising(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack(packed))


def _parts(numbers: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each distinct number and where it stands."""
    order = np.argsort(numbers.astype(np.min_scalar_type(int(numbers.max(initial=0)))), kind="stable")
    found, starts = np.unique(numbers[order], return_index=True)
    yield from zip(found.tolist(), np.split(order, starts[1:]))


class Vocabulary(dict):
    """Numbers the distinct words of one block; the end of a text is word 0."""

    def __init__(self):
        super().__init__({END: 0})

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number

    def hashes(self) -> np.ndarray:
        import xxhash
        return np.fromiter(map(xxhash.xxh3_64_intdigest, self), np.uint64, len(self)).view(np.int64)


def _number(docs: DataFrame) -> DataFrame:
    """Blocks of documents as local word numbers, each with its distinct words and their counts."""
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        block, vocabulary, learned, total = TaskContext.get().partitionId() << 32, Vocabulary(), [], 0

        def words() -> list[pa.RecordBatch]:
            counts = np.bincount(np.concatenate(learned), minlength=len(vocabulary))
            return _table(BLOCKS, [{"block": block, "hashes": pack(vocabulary.hashes()), "counts": pack(counts),
                                    "n_words": len(vocabulary)}]).to_batches()

        for batch in slices(batches):
            texts = []
            for text in batch["text"].to_pylist():
                parts = text.encode().lower().split()  # of bytes, both know ASCII only
                parts.append(END)
                texts.append(np.fromiter(map(vocabulary.__getitem__, parts), np.int32, len(parts)))
            lengths, tokens = np.array([len(text) for text in texts]), np.concatenate(texts)
            learn = np.array(batch["learn"].to_pylist(), bool)
            learned.append(tokens[np.repeat(learn, lengths)])
            total += len(tokens)
            yield from _table(BLOCKS, [{
                "block": block, "doc_ids": batch["doc_id"].to_pylist(), "learn": pack(learn), "lengths": pack(lengths),
                "tokens": pack(tokens), "n_tokens": len(tokens), "n_learned": len(learned[-1])}]).to_batches()
            if total >= BLOCK_TOKENS:
                yield from words()
                block, vocabulary, learned, total = block + 1, Vocabulary(), [], 0
        if total:
            yield from words()

    return docs.mapInArrow(number, BLOCKS)


def _number_words(blocks: DataFrame, slots: int) -> DataFrame:
    """For each block and slot, which of the block's words are there, their numbers by falling frequency, and their counts."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                hashes, counts = unpack(row["hashes"]), unpack(row["counts"])
                yield from _table("block long, slot long, at binary, hashes binary, counts binary", [
                    {"block": row["block"], "slot": slot, "at": pack_rising(at), "hashes": pack(hashes[at]), "counts": pack(counts[at])}
                    for slot, at in _parts(hashes.view(np.uint64) % np.uint64(slots))]).to_batches()

    def number(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        hashes = [unpack(row["hashes"]) for row in rows]
        distinct, which = np.unique(np.concatenate(hashes), return_inverse=True)
        known = np.bincount(which, np.concatenate([unpack(row["counts"]) for row in rows])).astype(np.int64)
        order, ranks = np.argsort(-known, kind="stable"), np.empty(len(known), np.int64)
        ranks[order] = np.arange(len(known))
        found, n_words = [], int((known > 0).sum())
        for row, own in zip(rows, np.split(which, np.cumsum([len(part) for part in hashes])[:-1])):
            own, at = own[np.argsort(ranks[own])], unpack_rising(row["at"])[np.argsort(ranks[own])]
            found.append({"block": row["block"], "slot": row["slot"], "at": pack(at), "ranks": pack_rising(ranks[own]),
                          "known": pack(known[own]), "n_words": n_words})
            n_words = 0  # counted once for the slot
        return _table(WORDS, found)

    return blocks.where("hashes is not null").select("block", "hashes", "counts").mapInArrow(
        deal, "block long, slot long, at binary, hashes binary, counts binary").groupBy("slot").applyInArrow(number, WORDS)


class BlockPairs(NamedTuple):
    """The tokens of a block by local number, and its distinct word pairs in the order of the words' numbers."""
    tokens: np.ndarray
    first: np.ndarray
    which: np.ndarray
    keys: np.ndarray

    def buckets(self, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
        mixed = self.keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)
        return _parts(mixed % np.uint64(buckets))


def _block_pairs(documents: list[dict], words: list[dict], slots: int) -> BlockPairs:
    places = [unpack(row["at"]) for row in words]
    numbers = np.zeros(sum(map(len, places)), np.int64)
    for row, at in zip(words, places):
        numbers[at] = unpack_rising(row["ranks"]) * slots + row["slot"]
    tokens = np.concatenate([unpack(row["tokens"]) for row in documents]).astype(np.int32)
    keys = numbers[tokens]
    # Texts follow each other, each closed by an end, so the end is also what comes before a first word.
    keys[1:] |= keys[:-1] << 32
    keys[0] |= numbers[0] << 32
    keys, first, which = np.unique(keys, return_index=True, return_inverse=True)
    return BlockPairs(tokens, first, which, keys)


def _count_pairs(documents: DataFrame, words: DataFrame, slots: int, buckets: int) -> DataFrame:
    """The pairs of each bucket with their customers, and which of them each block asks for."""
    def ask(documents: pa.Table, words: pa.Table) -> pa.Table:
        rows = documents.to_pylist()
        pairs = _block_pairs(rows, words.to_pylist(), slots)
        learn = np.concatenate([np.repeat(unpack(row["learn"]), unpack(row["lengths"])) for row in rows])
        counts = np.bincount(pairs.which, learn)
        return _table(ASKED, [
            {"bucket": bucket, "block": rows[0]["block"], "context": pack_rising(pairs.keys[at] >> 32), "word": pack(pairs.keys[at] & _LOW),
             "counts": pack(counts[at].astype(np.int64))} for bucket, at in pairs.buckets(buckets)])

    def count(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        asked = [unpack_rising(row["context"]) << 32 | unpack(row["word"]) for row in rows]
        keys, which = np.unique(np.concatenate(asked), return_inverse=True)
        customers = np.bincount(which, np.concatenate([unpack(row["counts"]) for row in rows])).astype(np.int64)
        bucket, found = rows[0]["bucket"], []
        for row, at in zip(rows, np.split(which, np.cumsum([len(part) for part in asked])[:-1])):
            found.append({"bucket": bucket, "block": row["block"], "at": pack_rising(at)})
        found.append({"bucket": bucket, "every": pack(customers), "ones": int((customers == 1).sum()), "twos": int((customers == 2).sum())})
        for several in (True, False):
            chosen = keys[customers > 1 if several else customers == 1]
            ends = np.concatenate([chosen >> 32, chosen & _LOW])
            places, ends = np.unique(ends % slots << 32 | ends // slots, return_inverse=True)
            context, word = np.split(ends, 2)
            tables = np.ones(len(chosen), np.int64)
            if several:
                found.append({"bucket": bucket, "places": pack_rising(places), "context": pack_rising(context), "word": pack(word),
                              "customers": pack(customers[customers > 1]), "tables": pack(tables), "kept": pack(0 * tables)})
            # A single customer always has one table, so only the others are seated again.
            found += _at_words(bucket if several else None, places, context, word, tables)
        return _table(PAIRS, found)

    return documents.groupBy("block").cogroup(words.groupBy("block")).applyInArrow(ask, ASKED).groupBy("bucket").applyInArrow(count, PAIRS)


def _at_words(bucket: int | None, places: np.ndarray, context: np.ndarray, word: np.ndarray, tables: np.ndarray) -> list[dict]:
    """For each slot, the tables ``inside`` the restaurants of its words, and those ``above`` that serve them."""
    inside, above = (np.bincount(ends, tables, len(places)).astype(np.int64) for ends in (context, word))
    return [{"bucket": bucket, "slot": slot, "ranks": pack_rising(places[at] & _LOW), "inside": pack(inside[at]), "above": pack(above[at])}
            for slot, at in _parts(places >> 32)]


def _added(rows: list[dict]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Each row's words, and the sums of ``inside`` and ``above`` for all words of the slot."""
    ranks = [unpack_rising(row["ranks"]) for row in rows]
    inside, above = np.zeros((2, max(int(at[-1]) for at in ranks) + 1), np.int64)
    for row, at in zip(rows, ranks):
        if row["inside"] is not None:
            inside[at] += unpack(row["inside"])
            above[at] += unpack(row["above"])
    return ranks, inside, above


def _sum_slots(rows: DataFrame) -> DataFrame:
    """One row for each slot, with the sums of all."""
    columns = "slot long, ranks binary, inside binary, above binary"

    def add(table: pa.Table) -> pa.Table:
        _, inside, above = _added(table.to_pylist())
        return _table(columns, [{"slot": table["slot"][0].as_py(), "ranks": pack_rising(np.arange(len(inside))),
                                 "inside": pack(inside), "above": pack(above)}])

    return rows.select("slot", "ranks", "inside", "above").groupBy("slot").applyInArrow(add, columns)


def seat(customers: np.ndarray, others: np.ndarray, likely: np.ndarray, discount: float,
         rng: np.random.Generator) -> np.ndarray:
    """Tables after seating each dish's customers again, one after the other.

    ``others`` is the weight of a new table without the dish's own ones and
    ``likely`` the parent's probability of the dish.  Every table that opens
    makes the next one more likely.
    """
    tables = np.ones(len(customers))
    for seated in range(1, ONE_BY_ONE):
        more = np.flatnonzero(customers > seated)
        if not len(more):
            return tables
        weight = (others[more] + discount * tables[more]) * likely[more]
        tables[more] += rng.random(len(more)) * (weight + seated - discount * tables[more]) < weight
    here = np.flatnonzero(customers > ONE_BY_ONE)
    seated = np.full(len(here), float(ONE_BY_ONE))
    while len(here):
        taken = discount * tables[here]
        # Chance that no table opens until n are seated: ((seated - taken) / (n - taken)) ** weight.
        weight = (others[here] + taken) * likely[here]
        wait = np.minimum(-np.log1p(-rng.random(len(here))) / weight, 60.0)
        seated = np.maximum(np.ceil(taken + (seated - taken) * np.exp(wait)), seated + 1)
        stay = seated <= customers[here]
        here, seated = here[stay], seated[stay]
        tables[here] += 1
    return tables


class Shared(NamedTuple):
    """The parent restaurant after a sweep: its customers and tables, and the sizes it is judged by."""
    customers: int
    tables: int
    words: int
    discount: float

    def base(self) -> float:
        return 1.0 / (self.words + 1)

    def likely(self, customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """The probability of words that have so many of the customers and tables."""
        return (customers - self.discount * tables + (STRENGTH + self.discount * self.tables) * self.base()) / (
            STRENGTH + self.customers)


def _seat_parent(rows: DataFrame, before: Shared | None, sweep: int) -> DataFrame:
    """Seat the parent's customers, and tell each bucket and block of ``rows`` about its words; at first each word has one table."""
    def sit(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        ranks, inside, above = _added(rows)
        own, here = np.zeros(len(above), np.int64), np.flatnonzero(above)
        own[here] = 1 if before is None else seat(
            above[here].astype(float), np.full(len(here), STRENGTH + before.discount * (before.tables - 1)),
            np.full(len(here), before.base()), before.discount, np.random.default_rng([2 * sweep + 1, rows[0]["slot"]]))
        return _table(PARENT, [{"customers": int(above.sum()), "tables": int(own.sum())}] + [
            {"bucket": row["bucket"], "block": row["block"], "slot": row["slot"], "inside": pack(inside[at]), "above": pack(above[at]),
             "own": pack(own[at])} for row, at in zip(rows, ranks) if row["bucket"] is not None or row["block"] is not None])

    return rows.groupBy("slot").applyInArrow(sit, PARENT)


def _seat_pairs(seats: DataFrame, parent: DataFrame, shared: Shared, sweep: int) -> DataFrame:
    """Seat the customers of all pairs again, given all the others."""
    def sit(seats: pa.Table, parent: pa.Table) -> pa.Table:
        row, = seats.to_pylist()
        answers = sorted(parent.to_pylist(), key=lambda answer: answer["slot"])
        if not answers:
            return _table(SEATS, [row])
        inside, above, own = (np.concatenate([unpack(answer[name]) for answer in answers]) for name in ("inside", "above", "own"))
        context, word, tables = unpack_rising(row["context"]), unpack(row["word"]), unpack(row["tables"])
        # A dish is seated given all the others, so its own tables are taken out of both restaurants first.
        rest = above[word] - tables
        tables = seat(unpack(row["customers"]).astype(float), STRENGTH + shared.discount * (inside[context] - tables),
                      shared.likely(rest, np.minimum(own[word], rest)), shared.discount,
                      np.random.default_rng([2 * sweep, row["bucket"]])).astype(np.int64)
        kept = unpack(row["kept"]) + (tables if sweep >= BURN_IN else 0)
        return _table(SEATS, [{**row, "tables": pack(tables), "kept": pack(kept)}] + _at_words(
            row["bucket"], unpack_rising(row["places"]), context, word, tables))

    state = ("bucket", "places", "context", "word", "customers", "tables", "kept")
    return seats.where("places is not null").select(*state).groupBy("bucket").cogroup(
        parent.where("bucket is not null").select("bucket", "slot", "inside", "above", "own").groupBy("bucket")).applyInArrow(sit, SEATS)


def _learn(pairs: DataFrame, words: DataFrame, n_words: int) -> tuple[DataFrame, DataFrame, list[Shared]]:
    """Run the sweeps.

    Returns the pairs' seats with the tables they ``kept`` in all sweeps after the first ones, what each block needs to know of
    the parent restaurant after each of those sweeps, and that restaurant's sizes.
    """
    ones, twos = pairs.agg(F.sum("ones"), F.sum("twos")).first()
    # The usual estimate of the discount from how many counts are 1 and 2.
    discount = min(0.95, max(0.05, ones / (ones + 2 * twos))) if ones else 0.5
    alone = stage(_sum_slots(pairs.where("slot is not null and bucket is null")), "single-seats")
    asked = words.select("block", "slot", "ranks")

    def parent_of(seats: DataFrame, before: Shared | None, sweep: int) -> tuple[DataFrame, Shared]:
        told = seats.where("slot is not null and bucket is not null").select("bucket", "slot", "ranks", "inside", "above").unionByName(
            alone, allowMissingColumns=True).withColumn("block", F.lit(None).cast("long"))
        if sweep >= BURN_IN:
            told = told.unionByName(asked, allowMissingColumns=True)
        parent = stage(_seat_parent(told, before, sweep), "word-seats")
        customers, tables = parent.agg(F.sum("customers"), F.sum("tables")).first()
        return parent, Shared(customers or 0, tables or 0, n_words, discount)

    seats, after, told = pairs, [], None
    parent, shared = parent_of(seats, None, -1)
    for sweep in range(SWEEPS):
        before = seats, parent
        seats = stage(_seat_pairs(seats, parent, shared, sweep), "pair-seats")
        parent, shared = parent_of(seats, shared, sweep)
        if sweep:
            remove_stage(before[0])
        if sweep <= BURN_IN:
            remove_stage(before[1])
        if sweep >= BURN_IN:
            after.append(shared)
            known = parent.where("block is not null").select(
                "block", "slot", F.lit(len(after) - 1).cast("long").alias("sweep"), "inside", "above", "own")
            told = known if told is None else told.union(known)
    return seats, told, after


def _answer_pairs(pairs: DataFrame, seats: DataFrame, sweeps: int) -> DataFrame:
    """Customers and kept tables of the pairs that each block asked for."""
    columns = "block long, bucket long, customers binary, kept binary"

    def answer(pairs: pa.Table, seats: pa.Table) -> pa.Table:
        rows = pairs.to_pylist()
        customers, = (unpack(row["every"]) for row in rows if row["every"] is not None)
        kept = np.where(customers == 1, sweeps, 0)
        kept[customers > 1] = unpack(seats["kept"][0].as_py())
        asked = [(row, unpack_rising(row["at"])) for row in rows if row["at"] is not None]
        return _table(columns, [{"block": row["block"], "bucket": row["bucket"], "customers": pack(customers[at]), "kept": pack(kept[at])}
                                for row, at in asked])

    return pairs.where("at is not null or every is not null").select("bucket", "block", "at", "every").groupBy("bucket").cogroup(
        seats.where("places is not null").select("bucket", "kept").groupBy("bucket")).applyInArrow(answer, columns)


def _score_block(documents: pa.Table, answers: pa.Table, slots: int, buckets: int, after: list[Shared], total: int) -> pa.Table:
    """Score one block's documents with what the slots and buckets know of its words and pairs."""
    rows, answers = documents.to_pylist(), answers.to_pylist()
    words = [row for row in answers if row["at"] is not None]
    pairs = _block_pairs(rows, words, slots)
    places = {row["slot"]: unpack(row["at"]) for row in words}
    size, discount = sum(map(len, places.values())), after[0].discount
    known, likely, opening = np.zeros(size), np.zeros((len(after), size)), np.zeros((len(after), size))
    for row in words:
        known[places[row["slot"]]] = unpack(row["known"])
    for row in answers:
        if row["own"] is not None:
            sweep, at = row["sweep"], places[row["slot"]]
            likely[sweep, at] = after[sweep].likely(unpack(row["above"]), unpack(row["own"]))
            opening[sweep, at] = STRENGTH + discount * unpack(row["inside"])
    seats, found = np.zeros(len(pairs.keys)), {row["bucket"]: row for row in answers if row["kept"] is not None}
    for bucket, at in pairs.buckets(buckets):
        seats[at] = unpack(found[bucket]["customers"]) - discount / len(after) * unpack(found[bucket]["kept"])
    word, before = pairs.tokens[pairs.first], np.where(pairs.first > 0, pairs.tokens[pairs.first - 1], 0)
    for sweep in range(len(after)):
        seats += opening[sweep, before] * likely[sweep, word] / len(after)
    score = np.log10(seats / (STRENGTH + known[before]))
    single = np.log10((known + 0.1) / (total + 0.1 * (after[0].words + 1)))
    lengths = np.concatenate([unpack(row["lengths"]) for row in rows])
    starts = np.cumsum(lengths) - lengths
    columns = [pc.list_flatten(documents["doc_ids"]), np.concatenate([unpack(row["learn"]) for row in rows]) == 0, lengths,
               np.add.reduceat((known > 0).astype(np.int64)[pairs.tokens], starts), np.full(len(lengths), total),
               np.add.reduceat(single[pairs.tokens], starts), np.add.reduceat(score[pairs.which], starts)]
    return pa.table(columns, [field.split()[0] for field in SCORES.split(", ")])


def score_texts(docs: DataFrame, learn: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The model's log10 probability of every text, learned from the rows where ``learn`` holds.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score``.  Tokens are runs without ASCII white space, A-Z lower-cased,
    and one end for each text; a null text has only its end.  ``base_score``
    is that of single words with a tenth added to each count.  One row per
    input row; other columns are ignored.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), text_or_empty(text_column).alias("text"),
                        F.coalesce(learn, F.lit(False)).alias("learn"))
    blocks = stage(_number(texts), "numbered-blocks")
    tokens, total, block_words = (size or 0 for size in blocks.agg(*(F.sum(c) for c in ("n_tokens", "n_learned", "n_words"))).first())
    slots, buckets = block_words // SLOT_WORDS + 1, tokens // BUCKET_TOKENS + 1
    documents = blocks.where("tokens is not null").select("block", "doc_ids", "learn", "lengths", "tokens")
    words = stage(_number_words(blocks, slots), "word-numbers")
    pairs = stage(_count_pairs(documents, words, slots, buckets), "pair-counts")
    n_words = words.agg(F.sum("n_words")).first()[0] or 0
    seats, told, after = _learn(pairs, words, n_words)
    answers = words.select("block", "slot", "at", "ranks", "known").unionByName(told, allowMissingColumns=True).unionByName(
        _answer_pairs(pairs, seats, len(after)), allowMissingColumns=True)

    def score(documents: pa.Table, answers: pa.Table) -> pa.Table:
        return _score_block(documents, answers, slots, buckets, after, total)

    return documents.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, SCORES)
