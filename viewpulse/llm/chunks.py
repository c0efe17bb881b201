"""BPE encoding that reuses content-defined chunks, and decoding.

A rolling hash over the bytes decides where a text is cut, so a passage
that many documents share gives the same chunks wherever it stands.  Each
chunk's inside is encoded once per task.  The words that a cut runs
through are put together again and encoded anew, which makes the ids
exactly those of the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.llm.common import slices, text_or_empty
from viewpulse.llm.tokens import SPACE, WordEncoder, encoder_for

# A cut needs this many zero bits in the hash of the last 16 bytes: 512 bytes on average.
CUT_BITS = 9
# Of the chunks met, so many bytes are kept, and none that is longer than this.
KEPT_BYTES, LONGEST_KEPT = 1 << 25, 1 << 13
_MIX = np.random.default_rng(7).integers(0, 2**32, 256, dtype=np.uint32)
_WORD_START = re.compile(f"(?<=[^{SPACE}])(?=[{SPACE}])")


def cut_points(data: bytes) -> list[int]:
    """Where to cut UTF-8 ``data``; depends only on the 16 bytes before a cut."""
    codes = np.frombuffer(data, np.uint8)
    if len(codes) < 32:
        return []
    rolling = _MIX[codes]
    for width in (1, 2, 4, 8):
        rolling[width:] = rolling[width:] + (rolling[:-width] << np.uint32(width))
    at = np.flatnonzero((rolling[16:] >> np.uint32(32 - CUT_BITS)) == 0) + 17
    at = at[at < len(codes)]
    return at[(codes[at] & 0xC0) != 0x80].tolist()


class ChunkEncoder:
    """Whole texts to ids, each distinct chunk encoded once."""

    def __init__(self, words: WordEncoder):
        self.words = words
        self.chunks: dict[bytes, tuple[str, bytes | None, str]] = {}
        self.held_bytes = 0

    def _chunk(self, data: bytes) -> tuple[str, bytes | None, str]:
        """The broken word in front, the ids of the inside, the broken word behind."""
        text = data.decode()
        starts = _WORD_START.search(text)
        if starts is None:
            return text, None, ""
        first, last = starts.start(), text.rfind(" ")
        if last <= first or text[last - 1].isspace():
            last = [start.start() for start in _WORD_START.finditer(text)][-1]
        return text[:first], self.words.encode(text[first:last]), text[last:]

    def encode(self, text: str) -> bytes:
        data = text.encode()
        cuts = [0, *cut_points(data), len(data)]
        out, broken = [], ""
        for start, end in zip(cuts, cuts[1:]):
            piece = data[start:end]
            known = self.chunks.get(piece) or self._chunk(piece)
            if len(piece) <= LONGEST_KEPT and piece not in self.chunks:
                if self.held_bytes > KEPT_BYTES:
                    self.chunks.clear()
                    self.held_bytes = 0
                self.chunks[piece] = known
                self.held_bytes += len(piece)
            front, inside, behind = known
            broken += front
            if inside is not None:
                out.append(self.words.encode(broken))
                out.append(inside)
                broken = behind
        out.append(self.words.encode(broken))
        return b"".join(out)


def encode_documents(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """``doc_id, token_ids`` (array of int) of every whole text.

    The ids are those of the tokenizer file without added special tokens;
    the text of a special token in a document gives its id.  A null or
    empty text has no ids.  One row per input row; other columns are ignored.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(encoder_for(tokenizer_path))
        for batch in slices(batches):
            found = [encoder.encode(text) for text in batch["text"].to_pylist()]
            ends = np.cumsum([0, *(len(ids) // 4 for ids in found)], dtype=np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), "<i4")))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], ids], ["doc_id", "token_ids"])

    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), text_or_empty(text_column).alias("text"))
    return texts.mapInArrow(encode, "doc_id long, token_ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """The texts of ``doc_id, token_ids`` rows, with the ids: ``decoded`` is added."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode_ids = encoder_for(tokenizer_path).decode
        for batch in slices(batches):
            texts = [decode_ids(ids or []) for ids in batch["token_ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             ["doc_id", "token_ids", "decoded"])

    return encoded.select("doc_id", "token_ids").mapInArrow(
        decode, "doc_id long, token_ids array<int>, decoded string")
