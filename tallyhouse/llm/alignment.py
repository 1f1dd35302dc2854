"""Align the tokens of two tokenizers on the same text.

A text is cut at the ends of its words, where neither vocabulary has a token
that would cross, and a worker aligns each distinct piece once.  The tokenizers' spans tell where tokens end.  Spans count
characters, so that where some take several bytes, or a token is a single byte
of one, the tokens' decoded bytes tell it instead.
"""

from __future__ import annotations

import os
import re
from array import array
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhouse.llm.common import map_batches
from tallyhouse.session import settle

#: ASCII signs, as a range for regular expressions.
SIGNS = r"!-/:-@\[-`{-~"
#: Pieces that a worker remembers; it forgets all of them at this number.
REMEMBERED_PIECES = 600_000
#: A table of so many pair counts (17 bytes each) is sent to every task; a longer one is joined by shuffling.
SENT_PAIRS = 1_000_000
SPACE = "▁"


class Vocabularies(NamedTuple):
    """The files of a byte-level BPE tokenizer (JSON) and a sentencepiece model."""

    byte_level: str
    pieces: bytes


def read_vocabularies(folder: str | None = None, byte_level: str = "byte_bpe_50k.json", pieces: str = "piece_bpe_32k.model") -> Vocabularies:
    """Read both files; the folder defaults to the one that TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, byte_level), encoding="utf-8") as a, open(os.path.join(folder, pieces), "rb") as b:
        return Vocabularies(a.read(), b.read())


def piece_pattern(entries: list[bytes]) -> re.Pattern:
    """Matches the pieces of a text that starts with a space.

    They end before white space, and before an ASCII sign unless some entry of
    the vocabularies has a sign behind the same character.  Where such a
    character is split between entries, only white space ends a piece.
    """
    before = {c for e in entries for c in re.findall(rf"([^\s{SIGNS}])[{SIGNS}]", e.decode("utf-8", "replace"))}
    if "\ufffd" in before:
        return re.compile(r"[ \n]*\S+")
    joined = SIGNS + "".join(map(re.escape, sorted(before)))
    return re.compile(rf"[ \n]*\S[^\s{SIGNS}]*(?:(?<=[{joined}])[{SIGNS}][^\s{SIGNS}]*)*")


def byte_characters() -> dict[str, int]:
    """The characters by which byte-level vocabularies write bytes: printable ones stand for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Aligned(NamedTuple):
    """One piece of text: token counts, groups as text, and the id pair of each link as 64-bit numbers."""

    n_a: int
    n_b: int
    n_groups: int
    groups: str
    links: bytes


class PieceAligner(dict):
    """Alignments by piece of text; None where the tokenizers' bytes aren't those of the text."""

    def __init__(self, files: Vocabularies):
        super().__init__()
        self.a = Tokenizer.from_str(files.byte_level)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=files.pieces)
        letters = byte_characters()
        self.bytes_a = {i: bytes(letters[c] for c in t) if all(map(letters.__contains__, t)) else t.encode() for t, i in self.a.get_vocab().items()}
        self.bytes_b = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(SPACE, " ").encode()
            for i, p in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))
        ]
        special = {t.content for t in self.a.get_added_tokens_decoder().values()}
        usual_a = [t for t in self.bytes_a.values() if t.decode("utf-8", "replace") not in special]
        usual_b = [t for i, t in enumerate(self.bytes_b) if not (self.b.is_control(i) or self.b.is_unknown(i))]
        self.pattern = piece_pattern(usual_a + usual_b)

    def pieces(self, text: str) -> list[str]:
        """The text behind a space, cut where no token crosses."""
        text = f" {text}"
        found = self.pattern.findall(text)
        return found if sum(map(len, found)) == len(text) else [text]

    def of(self, text: str | None) -> list[Aligned]:
        """The alignments of a text's pieces; none if the text is null or empty, or comes back changed."""
        if not text:
            return []
        found = list(map(self.__getitem__, self.pieces(text)))
        return [] if None in found else found

    def __missing__(self, piece: str) -> Aligned | None:
        if len(self) >= REMEMBERED_PIECES:
            self.clear()
        made = self[piece] = self._align(piece)
        return made

    def _align(self, piece: str) -> Aligned | None:
        coded = self.a.encode(piece, add_special_tokens=False)
        led = piece.startswith(" ")  # sentencepiece puts a space before every text
        found = self.b.encode(piece[1:] if led else f"\n{piece}", return_type="offset_mapping")
        ids_a, ids_b, spans_a, spans_b = coded.ids, found["ids"], coded.offsets, found["offsets"]
        if not led:  # without that space, and the line break that keeps it apart
            ids_b, spans_b = ids_b[2:], spans_b[2:]
        bytes_a, bytes_b = list(map(self.bytes_a.__getitem__, ids_a)), list(map(self.bytes_b.__getitem__, ids_b))
        whole = piece.encode("utf-8", "surrogatepass")
        if b"".join(bytes_a) != whole or b"".join(bytes_b) != whole:
            return None
        if len(whole) == len(piece):
            ends_a, ends_b = [stop for _, stop in spans_a], [stop + (1 if led else -1) for _, stop in spans_b]
        else:  # spans count characters, and a token can end inside one
            ends_a, ends_b = list(accumulate(map(len, bytes_a))), list(accumulate(map(len, bytes_b)))
        links, groups, i, j, first_a, first_b = [], [], 0, 0, 0, 0
        while i < len(ids_a):
            end_a, end_b = ends_a[i], ends_b[j]
            links.append(ids_a[i] << 32 | ids_b[j])
            if end_a <= end_b:
                i += 1
            if end_b <= end_a:
                j += 1
            if end_a == end_b:
                groups.append(_listed(ids_a[first_a:i]) + "|" + _listed(ids_b[first_b:j]))
                first_a, first_b = i, j
        return Aligned(len(ids_a), len(ids_b), len(groups), ";".join(groups), array("q", links).tobytes())


def _listed(ids: list[int]) -> str:
    return str(ids[0]) if len(ids) == 1 else ",".join(map(str, ids))


def align_tokens(docs: DataFrame, files: Vocabularies) -> DataFrame:
    """doc_id, n_a, n_b, n_groups, groups, pairs and times of each row of ``docs`` (doc_id, text).

    The first tokenizer reads the text behind a space, as the second does by
    itself.  ``groups`` lists the shortest stretches that both cut alike, as
    ``a1,a2|b1;a3|b2,b3`` with decimal ids.  ``pairs`` are the distinct id
    pairs whose tokens overlap (the first id times 2**32 plus the second), and
    ``times`` how often each does.  Texts that are null or empty, or that a
    tokenizer doesn't give back byte for byte, have no tokens.  Repeated rows
    stay, and an empty table gives an empty one.
    """

    def start():
        aligner = PieceAligner(files)

        def work(batch):
            found = [aligner.of(text) for text in batch.column("text").to_pylist()]
            linked = [np.unique(np.frombuffer(b"".join([p.links for p in f]), dtype="<i8"), return_counts=True) for f in found]
            return {
                "doc_id": batch.column("doc_id"),
                "n_a": [sum([p.n_a for p in f]) for f in found],
                "n_b": [sum([p.n_b for p in f]) for f in found],
                "n_groups": [sum([p.n_groups for p in f]) for f in found],
                "groups": [";".join([p.groups for p in f]) for f in found],
                "pairs": [pairs for pairs, _ in linked],
                "times": [times for _, times in linked],
            }

        return work

    schema = "doc_id long, n_a long, n_b long, n_groups long, groups string, pairs array<long>, times array<long>"
    return map_batches(docs, ["doc_id", "text"], schema, start)


def count_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` with n_links, n_best and count_sum instead of pairs and times.

    A pair's count is the number of rows that hold it.  ``n_best`` are the links
    whose count is the highest of their first id, and ``count_sum`` adds up the
    counts of all links.  ``aligned`` has to be a stored table: it is read twice.
    """
    kept = [c for c in aligned.columns if c not in ("pairs", "times")]
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("count"))
    first_id = Window.partitionBy(F.shiftright("pair", 32))
    counts = settle(counts.withColumn("best", F.col("count") == F.max("count").over(first_id)))
    if counts.count() <= SENT_PAIRS:
        counts = F.broadcast(counts)
    numbered = aligned.withColumn("_row", F.monotonically_increasing_id())
    links = numbered.select("_row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("_row", "link.*")
    summed = links.join(counts, links["pairs"] == counts["pair"]).groupBy("_row").agg(
        F.sum("times").alias("n_links"),
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("count")).alias("count_sum"),
    )
    sums = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_links", "n_best", "count_sum")]
    return numbered.join(summed, "_row", "left").select(*kept, *sums)
