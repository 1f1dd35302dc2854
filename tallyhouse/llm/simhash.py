"""Near duplicates by SimHash and the generalised pigeonhole principle.

The 64 bits are grouped into partitions of correlated bits, and each partition
gets its own threshold.  If thresholds t(1) to t(m) sum to d - m + 1, two
fingerprints within d bits lie within t(i) bits on at least one partition i (-1:
the partition isn't probed).  Thresholds are allotted by dynamic programming on
the estimated number of probes and candidates; candidates are then verified on
all bits.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyhouse.llm.common import map_batches
from tallyhouse.llm.components import components
from tallyhouse.session import settle

BITS = 64
#: Fingerprints under one key whose pairs are compared; larger groups meet at their common neighbours.
PAIRED = 100


def fingerprint(text: str | None, words: int = 3, seed: int = 42) -> int:
    """The SimHash of the shingles of a text, repeats included; 0 without a word."""
    found = (text or "").encode("utf-8", "replace").lower().split()
    if len(found) > words:
        shingles = map(b" ".join, zip(*(found[i:] for i in range(words))))
    else:
        shingles = [b" ".join(found)] * bool(found)
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(seed)), "<u8")
    if not len(hashes):
        return 0
    bits = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 4096):
        part = hashes[at : at + 4096]
        bits += np.unpackbits(part.view(np.uint8).reshape(len(part), 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * bits > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = 3, seed: int = 42) -> DataFrame:
    """doc_id and simhash (the 64 bits as a long) for each row of ``docs``."""

    def start():
        def work(batch):
            found = np.array([fingerprint(t, words, seed) for t in batch.column("text").to_pylist()], dtype=np.uint64)
            return {"doc_id": batch.column("doc_id"), "simhash": found.view(np.int64)}

        return work

    return map_batches(docs, ["doc_id", "text"], "doc_id long, simhash long", start)


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """How many fingerprints there are, and how many have bits i and j set, for all i and j."""

    def run(batches):
        import pyarrow as pa

        total = np.zeros((BITS + 1, BITS), np.int64)
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(values, axis=1, bitorder="little").astype(np.float32)
            total[:BITS] += (bits.T @ bits).astype(np.int64)
            total[BITS, 0] += len(bits)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "n"])

    sums = prints.select("simhash").mapInArrow(run, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).collect()
    total = np.zeros((BITS + 1) * BITS, np.int64)
    for r in sums:
        total[r["at"]] = r["n"]
    return int(total[BITS * BITS]), total[: BITS * BITS].reshape(BITS, BITS)


def group_bits(count: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Partitions of nearly equal size in which each next bit is the one most correlated with its group."""
    share = both / max(1, count)
    p = np.diag(share)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    close = np.abs((share - np.outer(p, p)) / np.outer(spread, spread))
    left, groups = list(range(BITS)), []
    for part in range(parts):
        size = len(left) // (parts - part)
        group = [left.pop(0)]
        while len(group) < size:
            nearest = max(left, key=lambda b: (close[b, group].sum(), -b))
            left.remove(nearest)
            group.append(nearest)
        groups.append(group)
    return groups


def allot_thresholds(count: int, both: np.ndarray, distance: int, most_parts: int = 5) -> list[tuple[list[int], int]]:
    """(bits, threshold) of the partitions to probe, at the least estimated cost.

    A partition's cost is that of its probes and of the pairs they are expected
    to bring together, from how often each bit is set.
    """
    p = np.diag(both) / max(1, count)
    same = np.clip(p * p + (1 - p) * (1 - p), 0.5, 1.0)
    best: tuple[float, list[tuple[list[int], int]]] | None = None
    for parts in range(1, most_parts + 1):
        groups = group_bits(count, both, parts)
        # cheapest[s]: the least cost of the partitions so far with thresholds that sum to s, and these.
        cheapest: dict[int, tuple[float, tuple[int, ...]]] = {0: (0.0, ())}
        for group in groups:
            odds = np.zeros(distance + 1)  # of 0, 1, ... different bits in the partition
            odds[0] = 1.0
            for bit in group:
                odds = odds * same[bit] + np.concatenate([[0.0], odds[:-1]]) * (1 - same[bit])
            step: dict[int, tuple[float, tuple[int, ...]]] = {}
            for total, (cost, chosen) in cheapest.items():
                for threshold in range(-1, distance + 1):
                    probes = sum(len(list(combinations(range(len(group)), k))) for k in range(threshold + 1))
                    own = cost + count * (probes + (probes > 1)) + count * count / 2 * odds[: threshold + 1].sum()
                    key = total + threshold
                    if key not in step or own < step[key][0]:
                        step[key] = own, (*chosen, threshold)
            cheapest = step
        found = cheapest.get(distance - parts + 1)
        if found and (best is None or found[0] < best[0]):
            best = found[0], [(g, t) for g, t in zip(groups, found[1]) if t >= 0]
    return best[1]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def links(prints: DataFrame, distance: int = 2) -> DataFrame:
    """Pairs (a, b) of different fingerprints that connect all those within ``distance`` bits.

    ``prints`` has the column simhash without repeats.  Keys that few
    fingerprints share yield every pair; in larger groups fingerprints are hung
    on common neighbours at half the distance, which keeps what is connected.
    """
    if distance % 2:
        raise ValueError("the distance must be even")
    count, both = bit_statistics(prints)
    if count < 2:
        return prints.select(F.col("simhash").alias("a"), F.col("simhash").alias("b")).limit(0)
    keys = []
    for part, (bits, threshold) in enumerate(allot_thresholds(count, both, distance)):
        mask = sum(1 << b for b in bits)
        flips = [_signed(sum(1 << b for b in c)) for k in range(threshold + 1) for c in combinations(bits, k)]
        value = F.col("simhash").bitwiseAND(F.lit(_signed(mask)))
        keys += [F.struct(F.lit(part).alias("part"), value.bitwiseXOR(F.lit(f)).alias("key"), F.lit(f == 0).alias("own")) for f in flips]
    probes = prints.select("simhash", F.explode(F.array(*keys)).alias("k")).select("k.*", "simhash")
    sizes = probes.groupBy("part", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    met = settle(probes.join(sizes, ["part", "key"]))
    few = met.where(F.col("n") <= PAIRED).groupBy("part", "key").agg(F.collect_list(F.struct("simhash", "own")).alias("them"))
    one = few.select(F.explode("them").alias("x"), "them").where("x.own")
    near = F.filter("them", lambda y: (y["simhash"] != F.col("x.simhash")) & (F.bit_count(y["simhash"].bitwiseXOR(F.col("x.simhash"))) <= distance))
    pairs = one.select(F.col("x.simhash").alias("a"), F.explode(near).alias("y")).select("a", F.col("y.simhash").alias("b"))
    return pairs.union(_neighbour_links(met.where(F.col("n") > PAIRED).select("simhash").distinct(), distance))


def _neighbour_links(prints: DataFrame, distance: int) -> DataFrame:
    """Hang fingerprints on the least one that shares a neighbour within half the distance.

    Two fingerprints have such a neighbour exactly if they lie within an even
    ``distance``, and no neighbour has more of them than bits allow.
    """
    flips = [_signed(sum(1 << b for b in c)) for k in range(distance // 2 + 1) for c in combinations(range(BITS), k)]
    around = prints.select("simhash", F.explode(F.array(*map(F.lit, flips))).alias("flip"))
    around = around.select("simhash", F.col("simhash").bitwiseXOR(F.col("flip")).alias("key"))
    shared = around.groupBy("key").agg(F.collect_list("simhash").alias("them")).where(F.size("them") > 1)
    return shared.select(F.array_min("them").alias("a"), F.explode("them").alias("b")).where("a <> b")


def near_duplicates(docs: DataFrame, words: int = 3, distance: int = 2, seed: int = 42) -> DataFrame:
    """doc_id, simhash and component_id (the least doc_id reachable) for each row of ``docs``.

    Texts without a word have fingerprint 0 and are linked like any other.
    """
    prints = settle(fingerprints(docs, words, seed))
    own = settle(prints.groupBy("simhash").agg(F.min("doc_id").alias("first")))
    groups = components(links(own.select("simhash"), distance))
    linked = own.join(groups, F.col("simhash") == F.col("node"), "left").withColumn("root", F.coalesce("component", "simhash"))
    named = linked.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = linked.join(named, "root").select("simhash", "component_id")
    return prints.join(classes, "simhash").select("doc_id", "simhash", "component_id")


def one_of_each(docs: DataFrame, words: int = 3, distance: int = 2) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: that with the least doc_id.

    Of rows that share this id one stays.  Rows without an id count as one id after all others.
    """
    stays = F.col("doc_id").eqNullSafe(F.col("component_id"))
    found = near_duplicates(docs, words, distance).groupBy("doc_id").agg(F.max(stays).alias("stays"), F.count(F.lit(1)).alias("n"))
    # Fewer go than stay, so that those that go are the side to look up.
    noted = settle(found.where(~F.col("stays") | (F.col("n") > 1)))
    gone = noted.where(~F.col("stays")).select("doc_id").alias("b")
    alive = docs.alias("a").join(gone, F.col("a.doc_id").eqNullSafe(F.col("b.doc_id")), "left_anti")
    return alive if noted.where("stays").isEmpty() else alive.dropDuplicates(["doc_id"])
