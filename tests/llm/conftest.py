import os

import pytest

# Odd texts, made up for the tests: null, empty, white space, no letters, mixed case, very long.
LONG_LINE = "This licence line stands in many of the documents."
ODD_TEXTS = [None, "", " ", "\n", "\n\n", "a", "A", "12 34 !?", "ﬁ ß É é", "\r\n\t", "x" * 5000, "word " * 3000,
             f"{LONG_LINE}\nown text", f"  {LONG_LINE.upper()}\t\nother", f"{LONG_LINE}\n{LONG_LINE}", LONG_LINE,
             f"end\n{LONG_LINE}", f"{LONG_LINE} ", "own text", "own text", "OWN text"]


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def odd_docs(spark):
    rows = [(i, text, None if i % 3 else "en", None if i % 4 == 0 else f"s{i % 2}", -1, "clash", 0)
            for i, text in enumerate(ODD_TEXTS)]
    schema = ("doc_id long, text string, lang string, source string, n_chars long, "
              "norm string, position int")
    return spark.createDataFrame(rows, schema).repartition(3)
