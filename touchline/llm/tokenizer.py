"""Byte-level BPE over a public rank file, with a cache of whole words."""

from __future__ import annotations

import base64
import os
from functools import lru_cache
from itertools import chain

import numpy as np
import tiktoken

#: How the rank files expect a text to be cut before its parts are merged.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
#: Words kept in a worker's cache; it starts anew when full, so its memory is bounded.
CACHE_WORDS = 80_000


def read_ranks(path: str | None = None) -> bytes:
    """The rank file's content, read on the driver and sent with the tasks; default: in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as f:
        return f.read()


class _Uneven(Exception):
    """A space stands beside other white space, so words can't be encoded one by one."""


class _Words(dict):
    """Ids of a space and a word, by word."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> list[int]:
        if not word or word[0].isspace() or word[-1].isspace():
            raise _Uneven
        if len(self) >= CACHE_WORDS:
            self.clear()
        ids = self[word] = self.encode(f" {word}")
        return ids


class WordTokenizer:
    """Gives the ids tiktoken gives, faster on running text, where words recur.

    A single space between two other characters always begins a part of its own,
    so a text of single spaces is the sum of its words. Others are encoded whole.
    """

    def __init__(self, ranks: bytes):
        merges = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})
        self.size = max(merges.values()) + 1
        self.words = _Words(self.encoding.encode_ordinary)

    def encode(self, text: str) -> np.ndarray:
        first, *rest = text.split(" ")
        try:
            if first[-1:].isspace():
                raise _Uneven
            ids = self.encoding.encode_ordinary(first)
            return np.fromiter(chain(ids, chain.from_iterable(map(self.words.__getitem__, rest))), np.int32)
        except _Uneven:
            return np.asarray(self.encoding.encode_ordinary(text), np.int32)

    def decode(self, ids) -> str:
        return self.encoding.decode_bytes(list(map(int, ids))).decode("utf-8")


@lru_cache(maxsize=1)
def tokenizer(ranks: bytes) -> WordTokenizer:
    """The worker's tokenizer, built once per process."""
    return WordTokenizer(ranks)
