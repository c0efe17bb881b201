"""The pipeline's stages on small made-up rows."""

import glob

import pytest

import corpus_pipeline as pipeline
from tests.llm.conftest import ODD_TEXTS
from viewpulse.session import work_root


def test_every_stage_takes_effect_and_keeps_the_rest(spark, tokenizer, tmp_path):
    words = [f"word{i}" for i in range(200)]
    near = " ".join([*words[:-1], "changed"])
    rows = [(1, " ".join(words)), (2, " ".join(words).upper()), (3, near), (4, "123 !"), (5, None),
            (6, "the password=hunter22 is made up"), (7, "a clean text")]  # the credential is made up, too
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    left = {"language": {1, 2, 3, 6, 7}, "exact_copies": {2, 3, 6, 7}, "near_copies": {2, 6, 7}, "secrets": {2, 6, 7}}
    columns = docs.columns
    for name, function in pipeline.STAGES[:-1]:
        docs = function(spark, docs, "")
        assert docs.columns == columns
        assert {r["doc_id"] for r in docs.collect()} == left[name]
    row = docs.where("doc_id = 6").first()
    assert row["text"] == "the [secret] is made up" and row["n_chars"] == len(row["text"])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    before = set(glob.glob(f"{work_root(spark)}/viewpulse/*"))
    assert {r["doc_id"] for r in pipeline.run(spark, str(tmp_path)).collect()} == {2, 6, 7}
    assert len(set(glob.glob(f"{work_root(spark)}/viewpulse/*")) - before) == 1  # only the result is left


def test_documents_stay_when_none_has_a_label(spark):
    rows = [(1, "plain words", None), (2, "été", None), (3, "123 !", None), (4, None, None), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r["doc_id"] for r in pipeline.identify_language(spark, docs, "").collect()} == {1, 2}


def test_missing_languages_are_filled_in(spark):
    texts = {"en": "the house and the garden", "de": "das haus und der garten", "fr": "la maison et le jardin"}
    rows = [(n, text, lang) for n, (lang, text) in enumerate(texts.items())]
    rows += [(10, "the garden", None), (11, "und das", None), (12, "le jardin et", None), (13, "la maison", "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r["doc_id"]: r["lang"] for r in pipeline.identify_language(spark, docs, "").collect()}
    assert found == {0: "en", 1: "de", 2: "fr", 10: "en", 11: "de", 12: "fr", 13: "de"}


@pytest.mark.parametrize("function", [pipeline.drop_copies, pipeline.drop_near_copies])
def test_rows_that_repeat_an_id_are_judged_one_by_one(spark, function):
    one, two, three = (" ".join(f"{name}{i}" for i in range(30)) for name in ("one", "two", "three"))
    # Loaded twice; an id with two texts, one of which another id has, too; and rows without an id.
    rows = [(1, one), (1, one), (2, two), (2, three), (3, three), (None, two), (None, "no id"), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    left = [(r["doc_id"], r["text"]) for r in function(spark, docs, "").collect()]
    holder = 3 if function is pipeline.drop_copies else 2
    assert sorted(left, key=str) == sorted([(1, one), (2, two), (holder, three), (None, "no id")], key=str)


@pytest.mark.parametrize("name,function", pipeline.STAGES)
def test_stages_take_odd_and_empty_tables(odd_docs, spark, name, function):
    rows = function(spark, odd_docs, "").count()
    assert 0 < rows and (name != "secrets" or rows == len(ODD_TEXTS))
    assert function(spark, odd_docs.limit(0), "").count() == 0
