"""Document fingerprints that tell how much two versions of a text share.

A text's paragraphs are hashed into the cells of an invertible Bloom lookup
table.  Subtracting the tables of two versions leaves only the paragraphs that
differ, and peeling cells with a single digest recovers them.  If a difference
is too large for a table, larger ones are built until it is recovered.

Texts of a batch are sketched and peeled side by side, in one array of cells.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from tallyhouse.llm.common import map_batches

#: Cells of the table that is kept as a text's fingerprint; a multiple of the number of hashes.
CELLS = 24
HASHES = 3
#: Paragraphs beyond this many characters are cut where their own text says so.
LONGEST = 400
_ODD = np.uint64(0x9E3779B97F4A7C15)


def paragraphs(text: str | None) -> list[str]:
    """Sentences and lines of a text; overlong ones are cut before words with ``a``, or else evenly."""
    units = []
    for unit in (text or "").replace("\n", ". ").split(". "):
        if len(unit) <= LONGEST:
            units.append(unit)
            continue
        for part in unit.split(" a"):
            units += [part[i : i + LONGEST] for i in range(0, len(part), LONGEST)] if len(part) > LONGEST else [part]
    return [u for u in units if u]


def _mixed(keys: np.ndarray, salt: int) -> np.ndarray:
    x = (keys ^ (keys >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9 + 2 * salt)
    x = (x ^ (x >> np.uint64(27))) * _ODD
    return x ^ (x >> np.uint64(32))


class Digests:
    """Paragraph digests of many texts; repeats within a text are numbered, so that each is unique there."""

    def __init__(self, texts: list[str | None]):
        units = [[xxh64_intdigest(u.encode("utf-8", "replace")) for u in paragraphs(t)] for t in texts]
        self.sizes = np.array([len(u) for u in units], dtype=np.int64)
        self.owner = np.repeat(np.arange(len(texts)), self.sizes)
        keys = np.array([d for u in units for d in u], dtype=np.uint64)
        order = np.lexsort((keys, self.owner))
        fresh = np.ones(len(keys), bool)
        fresh[1:] = (keys[order][1:] != keys[order][:-1]) | (self.owner[order][1:] != self.owner[order][:-1])
        rank = np.arange(len(keys)) - np.maximum.accumulate(np.where(fresh, np.arange(len(keys)), 0))
        keys[order] += rank.astype(np.uint64) * _ODD
        self.keys = keys


class Tables:
    """Cells of one table for each text: how many digests, their sum, and the sum of their checks."""

    def __init__(self, cells: np.ndarray):
        self.cells = np.maximum(HASHES, cells // HASHES * HASHES)
        self.start = np.concatenate([[0], np.cumsum(self.cells)])
        self.count = np.zeros(self.start[-1], np.int64)
        self.sum, self.check = np.zeros(self.start[-1], np.uint64), np.zeros(self.start[-1], np.uint64)

    def add(self, owner: np.ndarray, keys: np.ndarray, sign: np.ndarray | int) -> None:
        """Add digests to their texts' tables, or take them out where the sign is -1."""
        times = np.broadcast_to(np.asarray(sign, np.int64), keys.shape)
        wrapped = times.astype(np.uint64)
        part = (self.cells[owner] // HASHES).astype(np.uint64)
        for h in range(HASHES):
            at = self.start[owner] + (_mixed(keys, h) % part + np.uint64(h) * part).astype(np.int64)
            np.add.at(self.count, at, times)
            np.add.at(self.sum, at, keys * wrapped)
            np.add.at(self.check, at, _mixed(keys, 9) * wrapped)

    def peel(self) -> tuple[np.ndarray, np.ndarray]:
        """Recovered digests by text, and whether each text's table is empty then."""
        found = np.zeros(len(self.cells), np.int64)
        owner_of = np.repeat(np.arange(len(self.cells)), self.cells)
        while True:
            single = np.flatnonzero(np.abs(self.count) == 1)
            sign = self.count[single]
            keys = self.sum[single] * sign.astype(np.uint64)
            pure = _mixed(keys, 9) * sign.astype(np.uint64) == self.check[single]
            if not pure.any():
                break
            owner, keys, sign = owner_of[single[pure]], keys[pure], sign[pure]
            _, first = np.unique(np.stack([owner.astype(np.uint64), keys]), axis=1, return_index=True)
            found += np.bincount(owner[first], minlength=len(found))
            self.add(owner[first], keys[first], -sign[first])
        left = np.bincount(owner_of, weights=(self.count != 0) | (self.sum != 0), minlength=len(found))
        return found, left == 0


def differences(one: Digests, two: Digests, cells: int = CELLS) -> np.ndarray:
    """How many paragraphs of each text and its counterpart have no match on the other side."""
    out = np.zeros(len(one.sizes), np.int64)
    open_, size = np.arange(len(out)), np.full(len(out), cells)
    while len(open_):
        place = np.full(len(out), -1)
        place[open_] = np.arange(len(open_))
        tables = Tables(size[open_])
        for side, sign in ((one, 1), (two, -1)):
            of = place[side.owner]
            tables.add(of[of >= 0], side.keys[of >= 0], sign)
        found, done = tables.peel()
        out[open_[done]] = found[done]
        open_ = open_[~done]
        size[open_] *= 4
    return out


def likeness(one: Digests, two: Digests) -> np.ndarray:
    """Shared paragraphs over all different ones, 0 to 1; 1 for two texts without any."""
    differ, total = differences(one, two), one.sizes + two.sizes
    return np.where(total > 0, (total - differ) / np.maximum(total + differ, 1), 1.0)


def fingerprints(digests: Digests, cells: int = CELLS) -> list[str]:
    """Each text's table as hexadecimal digits: counts (16 bits), sums (64) and checks (16) by cell."""
    tables = Tables(np.full(len(digests.sizes), cells))
    tables.add(digests.owner, digests.keys, 1)
    packed = np.zeros((len(tables.count), 12), np.uint8)
    packed[:, :2] = tables.count.astype("<u2").view(np.uint8).reshape(-1, 2)
    packed[:, 2:10] = tables.sum.astype("<u8").view(np.uint8).reshape(-1, 8)
    packed[:, 10:] = tables.check.astype("<u2").view(np.uint8).reshape(-1, 2)
    raw, width = packed.tobytes(), 12 * (tables.cells[0] if len(tables.cells) else 0)
    return [raw[i * width : (i + 1) * width].hex() for i in range(len(digests.sizes))]


def compare_versions(versions: DataFrame) -> DataFrame:
    """Fingerprints of ``text`` and ``edited`` in each row, and their likeness to each other and to ``other``.

    ``versions`` has doc_id, text, edited and other.  Null texts count as empty;
    two empty texts are alike, an empty and another one are not.
    """

    def start():
        import hashlib

        def work(batch):
            text, edited, other = (batch.column(c).to_pylist() for c in ("text", "edited", "other"))
            own, new, far = Digests(text), Digests(edited), Digests(other)
            return {
                "doc_id": batch.column("doc_id"),
                "n_chars": [len(t or "") for t in text],
                "edited_sha256": [hashlib.sha256((t or "").encode("utf-8", "replace")).hexdigest() for t in edited],
                "fingerprint": fingerprints(own),
                "edited_fingerprint": fingerprints(new),
                "near_edited": likeness(own, new),
                "near_other": likeness(own, far),
            }

        return work

    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_other double"
    return map_batches(versions, ["doc_id", "text", "edited", "other"], schema, start)
