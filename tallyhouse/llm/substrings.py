"""Remove passages that also stand in an earlier document, to the byte.

A byte goes if a string of ``length`` bytes that covers it also starts in a
document with a smaller id.  Sorting all suffixes of a corpus at once would
move many times its size, so that the work is narrowed first:

1. Consecutive strings that share their least k-mer hash form a stretch.  Equal
   strings have equal least hashes, so that only stretches whose hash occurs in
   several documents can hold one.
2. The bytes of these stretches meet by hash.  Where several different ones do,
   their suffixes are sorted and compared (see ``suffixes``); each class of
   equal strings learns its smallest document id.  Where a passage stands in
   many documents, the stretches across its edges differ but share its hash.
   Stretches with such a crowded hash are cut into single strings, which meet by
   a hash of their own, so that no task gets all of them.
3. Each document drops what its strings have in earlier documents.

Documents are dealt to blocks by id.  Within a block, and again within a hash
bucket, equal stretches are handled once however many documents have them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.common import arrow_schema, arrow_table
from tallyhouse.llm.suffixes import PrefixHashes, equal_classes
from tallyhouse.session import partition_count

LENGTH = 50
#: Bytes of text in a block, about.
BLOCK = 8_000_000
SLICE = 1 << 18
#: Strings in a stretch at most: a bit each.
STRETCH = 64
#: Different stretches that may share a hash, beyond one for each block, before they are cut into single strings.
CROWD = 10_000
REPLY = "block long, kind int, bucket long, data binary"


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def by_bucket(keys: np.ndarray, buckets: int) -> dict[int, np.ndarray]:
    """The places of the keys that belong to each bucket, in order; empty buckets are left out."""
    if not len(keys):
        return {}
    bucket = keys % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    heads = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
    return dict(zip(bucket[heads].tolist(), np.split(order, heads[1:])))


class Block:
    """The texts of some documents in one array, by ascending id and text; null ids come last.

    Rows arrive in any order, and in another one when a lost task is repeated;
    the order here depends on their content alone.
    """

    def __init__(self, table: pa.Table, length: int):
        ids = table.column("doc_id").fill_null(np.iinfo(np.int64).max).to_numpy()
        texts = [(t or "").encode("utf-8", "replace") for t in table.column("text").to_pylist()]
        self.order = np.array(sorted(range(len(texts)), key=list(zip(ids.tolist(), texts)).__getitem__), np.int64)
        self.ids = ids[self.order]
        parts = [texts[i] for i in self.order.tolist()]
        self.ends = np.cumsum([len(p) for p in parts], dtype=np.int64)
        self.starts = np.r_[0, self.ends[:-1]].astype(np.int64)
        self.raw = b"".join(parts)
        self.bytes = np.frombuffer(self.raw, np.uint8)
        self.length = length
        self._find_stretches()

    def _find_stretches(self) -> None:
        """Places, lengths (in strings), least hashes and hashes of the whole text of all stretches."""
        length = self.length
        size = 2 * length // 5
        places, runs, keys, marks = [], [], [], []
        whole = np.zeros(len(self.bytes) + 1, np.int8)  # where a string still fits its document
        fits = self.ends - self.starts >= length
        whole[self.starts[fits]] += 1
        whole[self.ends[fits] - length + 1] -= 1
        whole = np.cumsum(whole, dtype=np.int8)[:-1]
        for at in range(0, max(0, len(self.bytes) - length + 1), SLICE):
            hashes = PrefixHashes(self.bytes[at : at + SLICE + length - 1])
            low = _mix(hashes.windows(size))
            span, covered = length - size + 1, 1
            while covered < span:
                step = min(covered, span - covered)
                low = np.minimum(low[:-step], low[step:])
                covered += step
            good = whole[at : at + len(low)] > 0
            change = np.r_[True, (low[1:] != low[:-1]) | (good[1:] != good[:-1])]
            # A document's first string begins a stretch, too.
            first = self.starts[np.searchsorted(self.starts, at) : np.searchsorted(self.starts, at + len(low))] - at
            change[first] = True
            head = np.flatnonzero(change)
            run = np.diff(np.r_[head, len(low)])
            head, run = head[good[head]], run[good[head]]
            if len(run) and run.max() > STRETCH:
                pieces = -(-run // STRETCH)
                nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                run = np.minimum(np.repeat(run, pieces) - nth * STRETCH, STRETCH)
                head = np.repeat(head, pieces) + nth * STRETCH
            places.append(head + at)
            runs.append(run)
            keys.append(low[head])
            marks.append(hashes.of(head, run + (length - 1)))
        join = lambda parts, kind: np.concatenate(parts).astype(kind) if parts else np.zeros(0, kind)
        self.place, self.run, self.key = join(places, np.int64), join(runs, np.int64), join(keys, np.uint64)
        self.mark = join(marks, np.uint64)
        self.doc = np.searchsorted(self.ends, self.place, side="right")

    def distinct_keys(self) -> tuple[np.ndarray, np.ndarray]:
        """The different least hashes, and whether several documents of the block have each."""
        order = np.argsort(self.key, kind="stable")
        keys, docs = self.key[order], self.doc[order]
        head = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
        last = np.r_[head[1:], len(keys)] - 1 if len(head) else head
        return keys[head], docs[head] != docs[last]

    def variants(self) -> np.ndarray:
        """How many different stretches have each of the ``distinct_keys``, up to 65,535."""
        if not len(self.key):
            return np.zeros(0, np.uint16)
        order = np.lexsort((self.mark, self.key))
        keys, marks = self.key[order], self.mark[order]
        head = np.r_[True, keys[1:] != keys[:-1]]
        fresh = head | np.r_[True, marks[1:] != marks[:-1]]
        return np.minimum(np.add.reduceat(fresh.astype(np.int64), np.flatnonzero(head)), 65_535).astype(np.uint16)

    def _cut_crowded(self, crowded: np.ndarray) -> None:
        """Replace stretches that have a crowded hash by their single strings, each with a hash of its own."""
        single = np.isin(self.key, crowded)
        times = np.where(single, self.run, 1)
        nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        self.place, self.key, self.doc = np.repeat(self.place, times) + nth, np.repeat(self.key, times), np.repeat(self.doc, times)
        self.run = np.repeat(np.where(single, 1, self.run), times)
        own = np.flatnonzero(np.repeat(single, times))
        place, key = self.place[own], self.key[own]
        for i in range(self.length):
            key = (key + self.bytes[place + i]) * np.uint64(0x9E3779B97F4A7C15)
        self.key[own] = _mix(key)

    def shared(self, replies: dict[int, bytes], crowded: np.ndarray, buckets: int) -> tuple[np.ndarray, list[bytes], np.ndarray]:
        """Keep only the stretches that other documents may share, and tell which different text each has.

        Also these texts, and the number of the first stretch with each.
        """
        keys, several = self.distinct_keys()
        places = by_bucket(keys, buckets)
        for b, bits in replies.items():
            own = places[b]
            several[own] |= np.unpackbits(np.frombuffer(bits, np.uint8), count=len(own)).astype(bool)
        chosen = np.flatnonzero(np.isin(self.key, keys[several]))
        self.place, self.run, self.key, self.doc = self.place[chosen], self.run[chosen], self.key[chosen], self.doc[chosen]
        if len(crowded):
            self._cut_crowded(crowded)
        seen: dict[bytes, int] = {}
        raw, stop = self.raw, self.place + self.run + (self.length - 1)
        text = np.fromiter((seen.setdefault(raw[a:b], len(seen)) for a, b in zip(self.place.tolist(), stop.tolist())), np.int64, len(self.place))
        first = np.zeros(len(seen), np.int64)
        first[text[::-1]] = np.arange(len(text))[::-1]
        return text, list(seen), first


def _replies(table: pa.Table, kind: int) -> dict[int, bytes]:
    return {r["bucket"]: r["data"] for r in table.to_pylist() if r["kind"] == kind}


def _crowded(table: pa.Table) -> np.ndarray:
    """The crowded hashes among the replies to a block."""
    return np.frombuffer(b"".join(_replies(table, 3).values()), np.uint64)


def crowded_keys(keys: np.ndarray, variants: np.ndarray, crowd: int) -> np.ndarray:
    """Hashes with more than ``crowd`` different stretches beyond one for each block, from the counts of all blocks."""
    more = np.flatnonzero(variants > 1)
    found, number = np.unique(keys[more], return_inverse=True)
    return found[np.bincount(number, variants[more] - 1.0, len(found)) > crowd]


def _strings_met(texts: list[bytes], keys: np.ndarray, docs: np.ndarray, length: int) -> np.ndarray:
    """For each text (a stretch) the bits of its strings that also start in a document before the text's own.

    Equal texts count once, and only keys with several different ones are sorted.
    """
    seen: dict[bytes, int] = {}
    number = np.fromiter((seen.setdefault(t, len(seen)) for t in texts), np.int64, len(texts))
    least = np.full(len(seen), np.iinfo(np.int64).max)
    np.minimum.at(least, number, docs)
    key = np.zeros(len(seen), np.uint64)
    key[number] = keys
    masks = np.where(docs > least[number], np.uint64(0xFFFFFFFFFFFFFFFF), np.uint64(0))
    _, group, count = np.unique(key, return_inverse=True, return_counts=True)
    several = np.flatnonzero(count[group] > 1)
    if not len(several):
        return masks
    unique = list(seen)
    parts = [unique[i] for i in several.tolist()]
    size = np.array([len(p) for p in parts], np.int64)
    runs = size - (length - 1)
    owner = np.repeat(np.arange(len(parts)), runs)
    nth = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs)
    suffix = np.repeat(np.cumsum(size) - size, runs) + nth
    order, new = equal_classes(np.frombuffer(b"".join(parts), np.uint8), suffix, key[several][owner], length)
    own = least[several][owner]
    head = np.flatnonzero(new)
    earliest = np.empty(len(suffix), np.int64)
    earliest[order] = np.repeat(np.minimum.reduceat(own[order], head), np.diff(np.r_[head, len(order)]))
    bits = np.zeros(len(seen), np.uint64)
    np.bitwise_or.at(bits, several[owner], np.where(earliest < own, np.uint64(1) << nth.astype(np.uint64), np.uint64(0)))
    return masks | bits[number]


def remove_repeats(docs: DataFrame, length: int = LENGTH, carry: tuple[str, ...] = (), whole_characters: bool = False, crowd: int = CROWD) -> DataFrame:
    """doc_id, n_bytes, spans (start and stop of each removed run) and kept (the other bytes) for each row.

    Texts are taken as UTF-8, null ones as empty.  Rows with equal ids never
    take anything from each other; those without an id come last.  ``carry``
    names further columns of ``docs`` to hand through.  With ``whole_characters``
    what is left of a character that was cut apart goes, too.  ``crowd`` only
    says how the work is dealt to tasks.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(partition_count(docs.sparkSession), -(-total // BLOCK))
    dealt = docs.select(F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block"), "doc_id", "text", *carry)

    reply = arrow_schema(REPLY)

    def hashes(table: pa.Table) -> pa.Table:
        block = table.column("block")[0].as_py()
        made = Block(table, length)
        keys, variants = made.distinct_keys()[0], made.variants()
        return arrow_table(reply, [(block, 0, b, keys[own].tobytes() + variants[own].tobytes()) for b, own in by_bucket(keys, blocks).items()])

    def several(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        sizes = [len(r["data"]) // 10 for r in rows]
        parts = [np.frombuffer(r["data"], np.uint64, n) for r, n in zip(rows, sizes)]
        variants = np.concatenate([np.frombuffer(r["data"], np.uint16, n, 8 * n) for r, n in zip(rows, sizes)])
        keys = np.concatenate(parts)
        crowded = crowded_keys(keys, variants, crowd)
        _, number, count = np.unique(keys, return_inverse=True, return_counts=True)
        met = np.split(count[number] > 1, np.cumsum(sizes)[:-1])
        out = [(r["block"], 1, r["bucket"], np.packbits(m).tobytes()) for r, m in zip(rows, met)]
        if len(crowded):
            out += [(r["block"], 3, r["bucket"], p[np.isin(p, crowded)].tobytes()) for r, p in zip(rows, parts)]
        return arrow_table(reply, out)

    sent_columns = "block long, bucket long, keys binary, docs binary, sizes binary, texts binary"
    stretches = arrow_schema(sent_columns)

    def send(table: pa.Table, replies: pa.Table) -> pa.Table:
        if not len(table):
            return arrow_table(stretches, [])
        block = Block(table, length)
        _, texts, first = block.shared(_replies(replies, 1), _crowded(replies), blocks)
        keys, ids = block.key[first], block.ids[block.doc[first]]
        rows = []
        for b, own in by_bucket(keys, blocks).items():
            parts = [texts[i] for i in own.tolist()]
            sizes = np.array([len(p) for p in parts], np.int32)
            rows.append((table.column("block")[0].as_py(), b, keys[own].tobytes(), ids[own].tobytes(), sizes.tobytes(), b"".join(parts)))
        return arrow_table(stretches, rows)

    def meet(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        texts: list[bytes] = []
        for r in rows:
            ends = np.cumsum(np.frombuffer(r["sizes"], np.int32), dtype=np.int64).tolist()
            texts += [r["texts"][a:b] for a, b in zip([0, *ends], ends)]
        join = lambda name, kind: np.concatenate([np.frombuffer(r[name], kind) for r in rows])
        masks = _strings_met(texts, join("keys", np.uint64), join("docs", np.int64), length)
        ends = np.cumsum([len(r["docs"]) // 8 for r in rows]).tolist()
        return arrow_table(reply, [(r["block"], 2, r["bucket"], masks[a:b].tobytes()) for r, a, b in zip(rows, [0, *ends], ends)])

    out = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in carry)
    out = f"doc_id long, {out}n_bytes long, spans array<struct<start:long,stop:long>>, kept binary"
    results, cut = arrow_schema(out), arrow_schema("n_bytes long, spans array<struct<start:long,stop:long>>, kept binary")

    def apply(table: pa.Table, replies: pa.Table) -> pa.Table:
        if not len(table):
            return arrow_table(results, [])
        block = Block(table, length)
        text, texts, first = block.shared(_replies(replies, 1), _crowded(replies), blocks)
        masks = np.zeros(len(texts), np.uint64)
        places = by_bucket(block.key[first], blocks)
        for b, data in _replies(replies, 2).items():
            masks[places[b]] = np.frombuffer(data, np.uint64)
        later = block.ids[block.doc] > block.ids[block.doc[first[text]]]
        mask = np.where(later, np.uint64(0xFFFFFFFFFFFFFFFF), masks[text])
        edges = np.zeros(len(block.bytes) + 1, np.int32)
        hit = np.flatnonzero(mask)
        for at in range(0, len(hit), 1 << 14):
            some = hit[at : at + (1 << 14)]
            bits = np.unpackbits(mask[some].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(bool)
            which, nth = np.nonzero(bits & (np.arange(STRETCH) < block.run[some][:, None]))
            start = block.place[some][which] + nth
            np.add.at(edges, start, 1)
            np.add.at(edges, start + length, -1)
        gone = np.cumsum(edges[:-1], dtype=np.int32) > 0
        rows: list[tuple] = []
        for a, b in zip(block.starts.tolist(), block.ends.tolist()):
            turns = np.flatnonzero(np.diff(np.r_[False, gone[a:b], False].view(np.int8))).tolist()
            spans = list(zip(turns[::2], turns[1::2]))
            kept = b"".join(block.raw[a + x : a + y] for x, y in zip([0, *turns[1::2]], [*turns[::2], b - a]))
            if whole_characters:
                kept = kept.decode("utf-8", "ignore").encode()
            rows.append((b - a, [{"start": x, "stop": y} for x, y in spans], kept))
        made = arrow_table(cut, rows)
        given = table.select(["doc_id", *carry]).take(pa.array(block.order))
        return pa.Table.from_arrays([*given.columns, *made.columns], names=[*given.column_names, *made.column_names])

    repeated = dealt.groupBy("block").applyInArrow(hashes, REPLY).groupBy("bucket").applyInArrow(several, REPLY)
    sent = dealt.groupBy("block").cogroup(repeated.groupBy("block")).applyInArrow(send, sent_columns)
    met = sent.groupBy("bucket").applyInArrow(meet, REPLY)
    return dealt.groupBy("block").cogroup(repeated.union(met).groupBy("block")).applyInArrow(apply, out)
