"""Order and compare suffixes of a text by hashes of its prefixes.

One running polynomial hash gives the hash of any substring.  How far two
suffixes agree is found by binary search over equal hashes, so that a
comparison takes a logarithmic number of steps; a merge sort needs nothing
else.  Hashes only propose: what they call equal is compared byte by byte.

All functions work on many suffixes at a time.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def powers(base: int, count: int) -> np.ndarray:
    """The first powers of an odd number modulo 2 to the power of 64."""
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class PrefixHashes:
    """Substring hashes of one text (unsigned bytes)."""

    def __init__(self, text: np.ndarray):
        self.text = text
        self._sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum((text.astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(text)), out=self._sums[1:])
        self._back = powers(_INVERSE, len(text) + 1)

    def windows(self, length: int) -> np.ndarray:
        """The hash of every substring of one length."""
        count = max(0, len(self.text) - length + 1)
        return (self._sums[length : length + count] - self._sums[:count]) * self._back[:count]

    def of(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return (self._sums[start + length] - self._sums[start]) * self._back[start]

    def common(self, a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
        """How many bytes suffixes a and b have in common, up to ``most``, which both must have."""
        same = np.zeros(len(a), np.int64)
        step = 1 << (most.bit_length() - 1)
        while step:
            further = np.minimum(same + step, most)
            same = np.where(self.of(a, further) == self.of(b, further), further, same)
            step >>= 1
        return same

    def less(self, a: np.ndarray, b: np.ndarray, most: int, or_equal: np.ndarray) -> np.ndarray:
        """Whether suffix a stands before b by its first ``most`` bytes; equal ones as told."""
        same = self.common(a, b, most)
        at = np.minimum(same, most - 1)
        return np.where(same >= most, or_equal, self.text[a + at] < self.text[b + at])


def merge_sort(hashes: PrefixHashes, suffixes: np.ndarray, group: np.ndarray, most: int) -> np.ndarray:
    """Sort suffixes within runs of equal ``group`` by their first ``most`` bytes.

    In each step every suffix finds its rank in the neighbouring sorted part by
    binary search, which merges all parts of all groups at once.
    """
    suffixes = suffixes.copy()
    if not len(suffixes):
        return suffixes
    heads = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    sizes = np.diff(np.r_[heads, len(group)])
    first, size = np.repeat(heads, sizes), np.repeat(sizes, sizes)
    place = np.arange(len(suffixes)) - first
    width = 1
    while len(active := np.flatnonzero(size > width)):
        base, own, end = first[active], place[active], size[active]
        part = own // width
        right = part % 2 == 1
        other = np.where(right, part - 1, part + 1) * width
        low, high = np.minimum(other, end), np.minimum(other + width, end)
        start = low.copy()
        mine = suffixes[active]
        while len(open_ := np.flatnonzero(low < high)):
            middle = (low[open_] + high[open_]) // 2
            before = hashes.less(suffixes[base[open_] + middle], mine[open_], most, right[open_])
            low[open_] = np.where(before, middle + 1, low[open_])
            high[open_] = np.where(before, high[open_], middle)
        suffixes[base + (part - right) * width + own % width + low - start] = mine
        width *= 2
    return suffixes


def equal_classes(text: np.ndarray, suffixes: np.ndarray, keys: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """An order of the suffixes, and where in it a new class of equal first ``length`` bytes begins.

    Suffixes with different ``keys`` are known to differ.  They are sorted by
    key and first eight bytes, ties by ``merge_sort``.
    """
    hashes = PrefixHashes(text)
    head = np.zeros(len(suffixes), np.uint64)
    for i in range(8):
        head = (head << np.uint64(8)) | text[suffixes + i].astype(np.uint64)
    order = np.lexsort((head, keys))
    keys, head = keys[order], head[order]
    group = np.cumsum(np.r_[False, (keys[1:] != keys[:-1]) | (head[1:] != head[:-1])])
    by_place = np.argsort(suffixes)
    ordered = merge_sort(hashes, suffixes[order], group, length)
    order = by_place[np.searchsorted(suffixes[by_place], ordered)]
    new = np.r_[True, group[1:] != group[:-1]]
    maybe = np.flatnonzero(~new)
    new[maybe] = hashes.common(ordered[maybe - 1], ordered[maybe], length) < length
    for at in range(0, len(maybe), 1 << 16):
        some = maybe[at : at + (1 << 16)]
        some = some[~new[some]]
        spread = np.arange(length)
        new[some] = (text[ordered[some - 1][:, None] + spread] != text[ordered[some][:, None] + spread]).any(axis=1)
    return order, new
