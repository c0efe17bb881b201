"""Exact duplicates and repeated lines against plain Python."""

import hashlib
from collections import defaultdict

from tests.llm.conftest import ODD_TEXTS
from viewpulse.llm.exact_dedup import exact_duplicates
from viewpulse.llm.line_dedup import keep_lines, line_keep_bitmaps

LOWER = {c: c + 32 for c in range(65, 91)}


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_exact_duplicates_match_plain_grouping(odd_docs):
    texts = {i: (t or "").translate(LOWER) for i, t in enumerate(ODD_TEXTS)}
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[text].append(i)
    for keep, pick in (("largest", max), ("smallest", min)):
        got = {r["doc_id"]: tuple(r)[1:] for r in exact_duplicates(odd_docs, keep=keep).collect()}
        assert got == {i: (pick(g), len(g), i == pick(g), sha(t)) for i, t in texts.items() for g in [groups[t]]}


def test_a_hot_text_and_an_empty_table(spark):
    docs = spark.range(3000).selectExpr("id doc_id", "if(id % 3 = 0, 'same', string(id)) text")
    rows = exact_duplicates(docs).where("group_size > 1").collect()
    assert len(rows) == 1000 and {r["keep_id"] for r in rows} == {2997}
    assert exact_duplicates(docs.limit(0)).count() == 0


def keep_plainly(texts, min_chars=40, min_docs=5):
    lines = {i: (t or "").split("\n") for i, t in texts.items()}
    holders = defaultdict(set)
    for i, own in lines.items():
        for line in own:
            holders[line.strip(" \t\n\x0b\x0c\r").translate(LOWER)].add(i)
    out = {}
    for i, own in lines.items():
        kept = [line for line in own for key in [line.strip(" \t\n\x0b\x0c\r").translate(LOWER)]
                if len(key) < min_chars or len(holders[key]) < min_docs or max(holders[key]) == i]
        out[i] = (len(own), len(own) - len(kept), "\n".join(kept))
    return out


def test_repeated_lines_stay_in_the_last_document(odd_docs):
    got = {r["doc_id"]: tuple(r)[1:] for r in keep_lines(odd_docs, line_keep_bitmaps(odd_docs)).collect()}
    assert got == keep_plainly(dict(enumerate(ODD_TEXTS)))
    assert sum(dropped for _, dropped, _ in got.values()) >= 5


def test_bitmaps_of_documents_with_many_lines(spark):
    line = "a line of boilerplate that is certainly longer than forty characters"
    texts = {i: "\n".join(line if n % (i + 2) == 0 else f"{i} {n}" for n in range(200)) for i in range(7)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r["doc_id"]: tuple(r)[1:] for r in keep_lines(docs, line_keep_bitmaps(docs)).collect()}
    assert got == keep_plainly(texts)


def test_an_id_with_two_texts_keeps_the_lines_of_both(spark):
    line = "a line of boilerplate that is certainly longer than forty characters"
    rows = [*((i, line) for i in range(5)), (3, f"only here\n{line}\nand here"), (3, line), (None, line), (4, "the last id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = sorted(r["kept_text"] for r in keep_lines(docs, line_keep_bitmaps(docs)).where("doc_id = 3 or doc_id = 4").collect())
    assert got == ["", "", line, "only here\nand here", "the last id"]
