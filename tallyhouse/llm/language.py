"""Language of a text by cross-parsing entropy.

For each language a suffix automaton of labelled running text is built.  A text
is cut greedily into the longest phrases that occur in a language's text,
across words where they do; the language that needs the fewest phrases, each
priced by the logarithm of the length of its text, wins.

The automata are laid out as one table of transitions, in which the stretches
of many texts take their steps together.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.common import map_batches

UNKNOWN = "und"
#: Bytes of a text that are cut one after another; a phrase ends with its stretch at the latest.
STRETCH = 256
_BREAKS = bytes.maketrans((string.punctuation + string.digits).encode(), b" " * (len(string.punctuation) + 10))


def running_text(text: str | None) -> bytes:
    """A text in lower case with single spaces for ASCII punctuation, digits and white space."""
    return b" ".join([b"", *(text or "").lower().encode("utf-8", "replace").translate(_BREAKS).split(), b""])


class SuffixAutomaton:
    """The smallest automaton that accepts every substring of a text; state 0 is the empty one."""

    def __init__(self, text: bytes):
        self.next: list[dict[int, int]] = [{}]
        link, length, last = [-1], [0], 0
        for letter in text:
            state = len(length)
            self.next.append({})
            length.append(length[last] + 1)
            link.append(0)
            at = last
            while at >= 0 and letter not in self.next[at]:
                self.next[at][letter] = state
                at = link[at]
            if at >= 0:
                to = self.next[at][letter]
                if length[at] + 1 == length[to]:
                    link[state] = to
                else:
                    twin = len(length)
                    self.next.append(dict(self.next[to]))
                    length.append(length[at] + 1)
                    link.append(link[to])
                    while at >= 0 and self.next[at].get(letter) == to:
                        self.next[at][letter] = twin
                        at = link[at]
                    link[to] = link[state] = twin
            last = state


@dataclass(frozen=True)
class LanguageModel:
    """Reference text by language."""

    texts: tuple[tuple[str, bytes], ...]


def fit_languages(texts: dict[str, list[str]]) -> LanguageModel:
    """Each language's labelled texts, one after another, as its reference."""
    joined = {lang: b"".join(map(running_text, texts[lang])) for lang in sorted(texts)}
    return LanguageModel(tuple((lang, text) for lang, text in joined.items() if text.strip()))


class PhraseCounter:
    """How many longest matches, or bytes that never occur, make up a text, by reference.

    All automata share one table with a row for each state and a column for
    each byte.  A byte that a state can't follow begins a new phrase; the rows
    where phrases begin come first, so that visits to them are the count.
    """

    def __init__(self, references: list[bytes]):
        used = np.unique(np.frombuffer(b"".join(references), np.uint8))
        self.width = width = len(used) + 2  # also bytes of no reference, and the end of a text
        self.code = np.zeros(256, np.uint8 if width < 256 else np.uint16)
        self.code[used] = np.arange(1, width - 1)
        code = self.code.tolist()
        self.first = len(references) * width
        tables, row = [np.zeros((self.first, width), np.int32)], self.first
        for number, reference in enumerate(references):
            states = SuffixAutomaton(reference).next
            fresh = number * width + np.arange(width)
            table = np.tile(fresh.astype(np.int32), (len(states), 1))
            size = [len(follow) for follow in states]
            column = [code[letter] for follow in states for letter in follow]
            table[np.repeat(np.arange(len(states)), size), column] = np.array([to for follow in states for to in follow.values()], np.int64) + row
            start = np.where(table[0] >= row, table[0] - row, 0)
            tables[0][fresh] = table[start]
            tables[0][fresh[start == 0]] = fresh
            table[0] = fresh  # a stretch begins with a phrase
            tables.append(table)
            row += len(states)
        table = np.concatenate([*tables, np.full((1, width), row, np.int32)])
        table[:, -1] = row  # nothing follows the end
        self.table = (table * np.int64(width)).ravel().astype(np.int32 if table.size < 2**31 else np.int64)
        self.starts = (np.cumsum([len(t) for t in tables])[:-1] * width).astype(self.table.dtype)

    def __call__(self, texts: list[bytes]) -> np.ndarray:
        """A row for each text, a column for each reference."""
        stretches = np.array([-(-len(t) // STRETCH) for t in texts], np.int64)
        letters = np.full((stretches.sum(), STRETCH), self.width - 1, self.code.dtype)
        sizes = np.array([len(t) for t in texts], np.int64)
        place = np.repeat((np.cumsum(stretches) - stretches) * STRETCH - (np.cumsum(sizes) - sizes), sizes)
        letters.ravel()[place + np.arange(len(place))] = self.code[np.frombuffer(b"".join(texts), np.uint8)]
        letters = np.ascontiguousarray(letters.T)
        state = np.repeat(self.starts[:, None], letters.shape[1], axis=1)
        count = np.zeros(state.shape, np.int64)
        for step in letters:
            state = self.table[state + step]
            count += state < self.first * self.width
        owner = np.repeat(np.arange(len(texts)), stretches)
        return np.stack([np.bincount(owner, c, len(texts)) for c in count], axis=1) if len(count) else np.zeros((len(texts), 0))


def labelled_texts(docs: DataFrame, per_language: int = 20, longest: int = 10_000) -> dict[str, list[str]]:
    """At most ``per_language`` texts of each language in ``docs`` (doc_id, text, lang).

    One document stands for each of so many hash buckets of a language, one of
    more than ``longest`` bytes only if the bucket has no other.  Ids are drawn
    first and only the drawn texts are then read.
    """
    usable = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    mixed = F.xxhash64("doc_id")
    drawn = usable.groupBy("lang", F.pmod(mixed, F.lit(per_language)).alias("part")).agg(F.min_by("doc_id", F.struct(F.octet_length("text") > longest, mixed)).alias("doc_id"))
    ids = {(r.doc_id, r.lang) for r in drawn.collect()}
    if not ids:
        return {}
    wanted = F.broadcast(docs.sparkSession.createDataFrame(sorted(ids), "doc_id long, lang string"))
    out: dict[str, list[str]] = {}
    for r in usable.select("doc_id", "lang", "text").join(wanted, ["doc_id", "lang"], "left_semi").collect():
        out.setdefault(r.lang, []).append(r.text)
    return out


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) for each row.

    Null texts and texts without a letter are ``und`` with score 0, as is
    every text if the model knows no language.  The score is the runner-up's
    share of both prices: 0.5 for a tie, more for a clearer win.
    """
    names = np.array([lang for lang, _ in model.texts], dtype=object)
    bits = np.array([math.log2(len(text) + 1) for _, text in model.texts])

    def start():
        phrases = PhraseCounter([text for _, text in model.texts])

        def work(batch):
            texts = batch.column("text").to_pylist()
            known = np.array([bool(len(names)) and any(map(str.isalpha, t or "")) for t in texts])
            langs, scores = np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
            if known.any():
                price = phrases([running_text(t) for t, k in zip(texts, known) if k]) * bits
                langs[known] = names[price.argmin(axis=1)]
                price.sort(axis=1)
                scores[known] = price[:, 1] / (price[:, 0] + price[:, 1]) if len(names) > 1 else 1.0
            return {"doc_id": batch.column("doc_id"), "lang_pred": langs, "score": scores}

        return work

    return map_batches(docs, ["doc_id", "text"], "doc_id long, lang_pred string, score double", start)
