"""A value that half of all rows hold doesn't end up in one task."""

import random

from tests.test_hot_videos import splits_joins
from viewpulse.llm.secrets import scan_secrets


def test_secrets_of_many_documents_are_split(spark):
    rng = random.Random(8)
    # Credentials made up for the test; every second document holds the same one.
    rows = [(n, "token=sameexample123" if n % 2 else f"token=a{rng.getrandbits(60):x}", f"s{n % 9}") for n in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert splits_joins(spark, lambda: scan_secrets(docs))
