"""Token counts that follow edits without encoding a text again.

Each document keeps a segment tree over stretches of its text that begin and
end where the tokenizer's split pattern cuts in any case.  An edit encodes the
stretches it touches, and neighbours as far as a cut has become unsafe, and
then updates the sums above them.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from tallyhouse.llm.common import map_batches
from tallyhouse.llm.tokens import TokenIds, read_ranks

STRETCH = 400
_CUT = re.compile(r"(?<=\S) (?=\S)")


def _safe(left: str, right: str) -> bool:
    """Whether the tokens of two neighbouring stretches are those of both together."""
    return not left or not right or (not left[-1].isspace() and right[0] == " " and len(right) > 1 and not right[1].isspace())


def stretches(text: str) -> list[str]:
    """A text cut at safe places at least ``STRETCH`` characters apart."""
    cuts, at = [0], STRETCH
    while m := _CUT.search(text, at):
        cuts.append(m.start())
        at = m.start() + STRETCH
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]


class CountTree:
    """Token and character sums of a text's stretches in a binary tree."""

    def __init__(self, text: str, ids: TokenIds):
        self._ids, self.encoded = ids, 0
        self.leaves = stretches(text)
        self.width = 1 << max(0, len(self.leaves) - 1).bit_length()
        self.tokens, self.chars = [0] * (2 * self.width), [0] * (2 * self.width)
        for i, leaf in enumerate(self.leaves):
            self.tokens[self.width + i], self.chars[self.width + i] = self._count(leaf), len(leaf)
        for i in range(self.width - 1, 0, -1):
            self._sum(i)

    def _count(self, text: str) -> int:
        self.encoded += len(text)
        return len(self._ids.of(text)) // 4

    def _sum(self, i: int) -> None:
        self.tokens[i] = self.tokens[2 * i] + self.tokens[2 * i + 1]
        self.chars[i] = self.chars[2 * i] + self.chars[2 * i + 1]

    def _put(self, i: int, text: str) -> None:
        self.leaves[i] = text
        at = self.width + i
        self.tokens[at], self.chars[at] = self._count(text) if text else 0, len(text)
        while at := at // 2:
            self._sum(at)

    def find(self, place: int) -> tuple[int, int]:
        """The stretch that holds a character, and the character's place in it."""
        i = 1
        while i < self.width:
            i *= 2
            if place >= self.chars[i] and self.chars[i + 1]:
                place -= self.chars[i]
                i += 1
        return min(i - self.width, len(self.leaves) - 1), place

    def replace(self, start: int, length: int, new: str) -> None:
        """Put ``new`` in the place of ``length`` characters from ``start``; both are cut to the text."""
        start = max(0, min(start, self.chars[1]))
        stop = min(start + max(0, length), self.chars[1])
        first, a = self.find(start)
        last, b = self.find(stop)
        text = self.leaves[first][:a] + new + self.leaves[last][b:]
        # An emptied stretch has no cut of its own: look past it.
        while (before := next((i for i in range(first - 1, -1, -1) if self.leaves[i]), None)) is not None and not (text and _safe(self.leaves[before], text)):
            text, first = self.leaves[before] + text, before
        while (after := next((i for i in range(last + 1, len(self.leaves)) if self.leaves[i]), None)) is not None and not (text and _safe(text, self.leaves[after])):
            text, last = text + self.leaves[after], after
        for i in range(first + 1, last + 1):
            if self.leaves[i]:
                self._put(i, "")
        self._put(first, text)

    @property
    def total(self) -> int:
        return self.tokens[1]


def count_through_edits(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Token counts of each row's text before and after its edits, and how much was encoded for them.

    ``docs`` has doc_id, text and edits, an array of (start, length, new) in
    code points that apply one after another.  Null texts and edits count as
    empty, and null fields of an edit as 0 or nothing.
    """
    ranks = read_ranks(tokenizers)

    def start():
        ids = TokenIds(ranks)

        def work(batch):
            rows = []
            for text, edits in zip(batch.column("text").to_pylist(), batch.column("edits").to_pylist()):
                tree = CountTree(text or "", ids)
                before, whole = tree.total, tree.encoded
                for edit in edits or []:
                    if edit is not None:
                        tree.replace(edit["start"] or 0, edit["length"] or 0, edit["new"] or "")
                rows.append((before, tree.total, tree.chars[1], tree.encoded - whole))
            columns = list(zip(*rows)) or [()] * 4
            return {"doc_id": batch.column("doc_id")} | dict(zip(("n_tokens", "edited_tokens", "edited_chars", "encoded_chars"), columns))

        return work

    schema = "doc_id long, n_tokens long, edited_tokens long, edited_chars long, encoded_chars long"
    return map_batches(docs, ["doc_id", "text", "edits"], schema, start)
