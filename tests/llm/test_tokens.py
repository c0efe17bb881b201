"""Encoding, decoding and packing against the tokenizers library."""

import random
import struct
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from tests.llm.conftest import ODD_TEXTS
from viewpulse.llm import chunks
from viewpulse.llm.packing import near_equal, pack_documents
from viewpulse.llm.tokens import WordEncoder

PARTS = ["a", "b ", " ", "  ", "\n", "\t", "!", "'s", "é", "\x1c", "\xa0", "　", "<|endoftext|>", "<", "1", "\0",
         "\r\n", "\x85", "​", "🙂"]


@pytest.fixture(scope="module")
def library(tokenizer):
    return Tokenizer.from_file(tokenizer)


def test_chunks_give_the_ids_of_the_whole_text(tokenizer, library, monkeypatch):
    monkeypatch.setattr(chunks, "CUT_BITS", 2)
    encoder = chunks.ChunkEncoder(WordEncoder(tokenizer))
    rng = random.Random(1)
    texts = ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 70))) for _ in range(5000)]
    for text, whole in zip(texts, library.encode_batch(texts, add_special_tokens=False)):
        ids = encoder.encode(text)
        assert list(struct.unpack(f"<{len(ids) // 4}I", ids)) == whole.ids, repr(text)


def test_round_trip(odd_docs, tokenizer, library):
    rows = chunks.decode_documents(chunks.encode_documents(odd_docs, tokenizer), tokenizer).collect()
    assert len(rows) == len(ODD_TEXTS)
    for row in rows:
        text = ODD_TEXTS[row["doc_id"]] or ""
        assert row["decoded"] == text
        assert row["token_ids"] == library.encode(text, add_special_tokens=False).ids


def test_differencing_is_near_equal():
    rng = random.Random(2)
    sizes = [rng.randint(1, 500) for _ in range(600)]
    dealt = near_equal(sizes, 40)
    assert sorted(item for window in dealt for item in window) == list(range(600))
    loads = [sum(sizes[item] for item in window) for window in dealt]
    assert max(loads) - min(loads) <= 20


@pytest.mark.parametrize("capacity", [64, 2048])
def test_packing_places_every_token_once(odd_docs, tokenizer, library, capacity):
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(odd_docs, tokenizer, capacity).collect():
        assert len(r["ids"]) == 4 * r["length"] > 0
        documents[r["doc_id"]].append((r["start"], bytes(r["ids"]), r["doc_tokens"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(ODD_TEXTS):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        at = 0
        for start, piece, total in sorted(documents[i]):
            assert start == at and total == len(ids)
            at += len(piece) // 4
        assert b"".join(piece for _, piece, _ in sorted(documents[i])) == struct.pack(f"<{len(ids)}I", *ids)
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at == capacity or at & (at - 1) == 0
