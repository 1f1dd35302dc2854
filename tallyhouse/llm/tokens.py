"""Token ids of whole texts by a public byte-level BPE vocabulary.

Texts repeat most of their words, so that ids are looked up by word.  A text
is cut only where the tokenizer's split pattern cuts in any case: before a
single space or line break between two other characters.  Texts with other
white space are encoded whole.
"""

from __future__ import annotations

import base64
import os

import numpy as np
import tiktoken

#: The split pattern that belongs to the vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: Words that a worker remembers between texts; it forgets all of them at this number.
REMEMBERED_WORDS = 300_000


def read_ranks(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """The vocabulary's rank file; the folder defaults to the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encoding(ranks: bytes) -> tiktoken.Encoding:
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={END_OF_TEXT: len(table)})


class TokenIds(dict):
    """Token ids as little-endian unsigned 32-bit numbers, by word."""

    def __init__(self, ranks: bytes):
        super().__init__()
        self._encode = encoding(ranks).encode

    def whole(self, text: str) -> bytes:
        return np.array(self._encode(text, allowed_special="all"), dtype="<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        ids = self[word] = self.whole(word if word.startswith("\n") else f" {word}")
        return ids

    def of(self, text: str | None) -> bytes:
        """The ids of a text; none for null."""
        if not text:
            return b""
        first, *words = text.replace("\n", " \n").split(" ")
        if len(words) + (first != "") != len(text.split()) or any(map(text.__contains__, ("  ", " \n", "\n ", "\n\n"))):
            return self.whole(text)
        return self.whole(first) + b"".join(map(self.__getitem__, words))
