"""Byte-level BPE inside a task: every frequent word is encoded once.

A byte-level BPE never merges across the start of a white-space run, so a
text can be cut there and the pieces' ids joined.  ``WordEncoder`` keeps
the ids of the words it has met, within a bound of memory.
"""

from __future__ import annotations

import json
import re
import sys
from array import array
from itertools import islice

# The white space of the tokenizer's split pattern (Unicode White_Space).
SPACE = r"\t-\r \x85\xa0  -     　"
# How byte-level BPE splits a text before merging.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# A word with the white space before it; no token spans two of these.
SPACED_WORD = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")


def byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write for the 256 bytes."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class WordCache(dict):
    """What was worked out for a word, for as many words as ``max_bytes`` hold.

    A word of over ``LONGEST`` characters is seldom met again and never
    kept, so texts without white space leave nothing behind.
    """

    LONGEST = 64
    ENTRY_BYTES = 100  # a dictionary's own space for an entry

    def __init__(self, max_bytes: int = 1 << 27):
        super().__init__()
        self.max_bytes, self.held_bytes = max_bytes, 0

    def _size(self, word: str, value: bytes) -> int:
        return sys.getsizeof(word) + sys.getsizeof(value) + self.ENTRY_BYTES

    def keep(self, word: str, value: bytes) -> bytes:
        """Store ``value`` if there is room for it, and return it.

        Of a full cache the older half stays: the words met first are
        mostly the frequent ones.
        """
        if len(word) <= self.LONGEST:
            self[word] = value
            self.held_bytes += self._size(word, value)
            if self.held_bytes > self.max_bytes:
                for newer in list(islice(self, len(self) // 2, None)):
                    self.held_bytes -= self._size(newer, self.pop(newer))
        return value


class WordEncoder(WordCache):
    """Encodes and decodes with the vocabulary of a ``tokenizers`` file.

    It maps each word it has met to its ids, as little-endian 32-bit
    integers.  New words go through
    ``tiktoken``, which merges in the order of the ids, so the file's
    merges must be in that order.
    """

    def __init__(self, path: str, max_bytes: int = 1 << 27):
        import tiktoken
        super().__init__(max_bytes)
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        special = {t["content"]: t["id"] for t in content["added_tokens"]}
        letters = byte_letters()
        vocabulary = content["model"]["vocab"]
        ranks = {bytes(map(letters.__getitem__, token)): i for token, i in vocabulary.items() if token not in special}
        merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in content["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError(f"the merges in {path} are not in the order of their ids")
        self.ranks = ranks
        self.encoding = tiktoken.Encoding(path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.token_bytes = {i: b for b, i in ranks.items()} | {i: t.encode() for t, i in special.items()}
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        first = "".join({re.escape(text[0]) for text in special})
        # A space after white space is a cut only if a word follows it.
        self._unsafe = re.compile(f"[{SPACE}] (?:[{SPACE}{first}]|$)")

    def __missing__(self, word: str) -> bytes:
        special = self.special.search(word)
        ids = self.encoding.encode(word, allowed_special="all") if special else self.encoding.encode_ordinary(word)
        return self.keep(word, array("I", ids).tobytes())

    def encode(self, text: str) -> bytes:
        """The ids of ``text``, cut where no token can span: where white space starts."""
        if "\0" in text or self._unsafe.search(text):
            return b"".join(map(self.__getitem__, SPACED_WORD.findall(text)))
        return b"".join(map(self.__getitem__, text.replace(" ", "\0 ").split("\0")))

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode("utf-8", "replace")


_ENCODERS: dict[str, WordEncoder] = {}


def encoder_for(path: str) -> WordEncoder:
    """The encoder of this Python worker, kept between its tasks."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]
