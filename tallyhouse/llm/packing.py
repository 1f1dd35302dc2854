"""Pack token sequences of one length with hardly a gap: best-two-fit.

A sequence is filled greedily with the longest piece that still fits.  If a gap
stays, its smallest piece makes room for two unpacked pieces that together fit
the wider gap more tightly.  Pieces are dealt evenly to groups of bounded size,
and each group is packed by itself.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.tokens import TokenIds, read_ranks
from tallyhouse.session import settle

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
#: Pieces that are packed together.
GROUP = 50_000


def cut(tokens: int, longest: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces; only the first may be shorter than ``longest``."""
    head = tokens % longest
    return [(0, head)] * (head > 0) + [(start, longest) for start in range(head, tokens, longest)]


def token_pieces(docs: DataFrame, longest: int = 2048, tokenizers: str | None = None, end: int = 0) -> DataFrame:
    """The pieces of each row of ``docs`` (doc_id, text) with a checksum of their ids.

    Each document's ids end with ``end``; a null or empty text has only that one.
    """
    ranks, last = read_ranks(tokenizers), np.array([end], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = TokenIds(ranks).of
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = ids_of(text) + last
                for piece, (start, length) in enumerate(cut(len(ids) // 4, longest)):
                    rows.append((doc, piece, start, length, zlib.crc32(memoryview(ids)[4 * start : 4 * (start + length)])))
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            columns = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)


class Lengths:
    """Unpacked pieces by length; a bit of ``free`` is set for each length that is left."""

    def __init__(self, lengths: np.ndarray):
        order = np.argsort(lengths, kind="stable")
        self.rows: dict[int, list[int]] = {}
        for length, row in zip(lengths[order].tolist(), order.tolist()):
            self.rows.setdefault(length, []).append(row)
        self.free = sum(1 << length for length in self.rows)

    def below(self, room: int) -> int:
        """The longest length left that fits, or 0."""
        return (self.free & ((2 << room) - 1)).bit_length() - 1 if room > 0 and self.free & ((2 << room) - 1) else 0

    def take(self, length: int) -> int:
        rows = self.rows[length]
        row = rows.pop()
        if not rows:
            self.free ^= 1 << length
        return row

    def give(self, length: int, row: int) -> None:
        self.rows[length].append(row)
        self.free |= 1 << length

    def pair(self, room: int, least: int) -> tuple[int, int] | None:
        """The two lengths left with the greatest sum over ``least`` that fits."""
        best, long = None, self.below(room - 1)
        while long and 2 * long > least:
            other = self.below(min(long, room - long))
            if other == long and len(self.rows[long]) < 2:
                other = self.below(long - 1)
            if other and long + other > least:
                best, least = (long, other), long + other
                if least == room:
                    break
            long = self.below(long - 1)
        return best


def best_two_fit(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence number and the place in it of each piece; a piece longer than ``room`` is an error."""
    if len(lengths) and lengths.max() > room:
        raise ValueError(f"a piece of {lengths.max()} tokens doesn't fit a sequence of {room}")
    left = Lengths(lengths)
    sequence, place = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    number = 0
    while left.free:
        gap, packed = room, []
        while length := left.below(gap):
            packed.append((length, left.take(length)))
            gap -= length
        while gap and len(packed) > 1:
            smallest, row = packed[-1]
            two = left.pair(gap + smallest, smallest)
            if two is None:
                break
            packed.pop()
            packed += [(length, left.take(length)) for length in two]
            left.give(smallest, row)
            gap += smallest - sum(two)
            packed.sort(reverse=True)
        at = 0
        for length, row in packed:
            sequence[row], place[row] = number, at
            at += length
        number += 1
    return sequence, place


def pack(pieces: DataFrame, room: int = 2048, group: int = GROUP) -> DataFrame:
    """``pieces`` (with a column length) with sequence_id and offset.

    Repeated rows are packed one by one.  No piece may be longer than ``room``.
    """
    pieces = settle(pieces)
    groups = max(1, -(-pieces.count() // group))
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))

    def run(table: pa.Table) -> pa.Table:
        sequence, place = best_two_fit(table.column("length").to_numpy(), room)
        first = table.column("_group")[0].as_py() << 32
        return table.drop_columns(["_group"]).append_column("sequence_id", pa.array(first + sequence)).append_column("offset", pa.array(place))

    names = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.groupBy("_group").applyInArrow(run, f"{names}, sequence_id long, offset long")
