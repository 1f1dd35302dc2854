"""Mine hard negatives with exact integer scores.

Vector components become integers, and scores are their inner products.  The
products are computed in a residue number system: one float32 matrix product
for each of a few small primes, exact because every partial sum stays below
2**24, from which Chinese remaindering recovers the signed scores.  A stated
set of anchors meets all rows in blocks, once to find each anchor's positives
and once to pick negatives from the score window below each positive.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.common import arrow_schema, arrow_table
from tallyhouse.session import settle

#: Components that one float32 product sums up, and primes for which that is exact:
#: centred remainders are at most 510, and 64 * 510**2 < 2**24.
DEPTH = 64
PRIMES = [p for p in range(1021, 900, -2) if all(p % q for q in range(3, 32, 2))]
#: Scores beyond this would leave no room for percentages in 64 bits.
MOST_SCORE = 2.0**55
#: Rows and anchors that meet in one task, and scores that a task holds at a time.
BLOCK_ROWS, BLOCK_ANCHORS, SCORES = 131_072, 65_536, 4_000_000


def primes_for(bound: float) -> list[int]:
    """Primes whose product tells apart all integers up to ``bound``, either sign, with room to spare."""
    count = next(n for n in range(1, len(PRIMES)) if float(np.prod(np.array(PRIMES[:n], dtype=float))) > 4 * bound + 4)
    return PRIMES[:count]


def _centred(values: np.ndarray, prime: int) -> np.ndarray:
    return values - np.float32(prime) * np.rint(values * np.float32(1 / prime))


def residues(vectors: np.ndarray, primes: list[int]) -> list[np.ndarray]:
    """The centred remainders of an integer matrix for each prime, as float32."""
    return [((vectors + p // 2) % p - p // 2).astype(np.float32) for p in primes]


def exact_products(left: list[np.ndarray], right: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """The integer matrix ``left @ right.T`` from both sides' residues."""
    digits: list[np.ndarray] = []
    for a, b, p in zip(left, right, primes):
        digit = np.zeros((len(a), len(b)), dtype=np.float32)
        for at in range(0, a.shape[1], DEPTH):
            digit = _centred(digit + _centred(a[:, at : at + DEPTH] @ b[:, at : at + DEPTH].T, p), p)
        # Mixed-radix digits: subtract the lower ones, divide by their primes.
        for lower, q in zip(digits, primes):
            inverse = (pow(q, -1, p) + p // 2) % p - p // 2
            digit = _centred(_centred(digit - lower, p) * np.float32(inverse), p)
        digits.append(digit)
    total = np.zeros(digits[0].shape, dtype=np.int64)
    for digit, p in zip(reversed(digits), reversed(primes)):
        total *= p
        total += digit.astype(np.int64)
    return total


def integer_vectors(column: pa.Array, width: int, scale: float) -> np.ndarray:
    """``floor(scale * x)`` of each component; shorter vectors are filled up with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    out = np.zeros((len(column), width), dtype=np.int64)
    rows = np.repeat(np.arange(len(column)), sizes)
    out[rows, np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = np.floor(scale * flat)
    return out


def _usable(vectors: DataFrame, anchors: Column) -> DataFrame:
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select("vec_id", F.col("label").cast("long").alias("label"), "embedding", F.coalesce(anchors, F.lit(False)).alias("anchor"))
    return rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)


def _packed(rows: DataFrame, width: int, scale: float, kind: str) -> DataFrame:
    schema = "vec_id long, label long, anchor boolean, vector binary"
    out = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            whole = integer_vectors(b.column("embedding"), width, scale).astype(kind)
            columns = [b.column("vec_id").cast(pa.int64()), b.column("label"), b.column("anchor"), pa.array([v.tobytes() for v in whole], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, schema=out)

    return rows.mapInArrow(run, schema)


def _matrix(table: pa.Table, kind: str) -> np.ndarray:
    joined = b"".join(table["vector"].to_pylist())
    return np.frombuffer(joined, dtype=kind).reshape(len(table), -1).astype(np.int64)


def _best(scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the highest scores, in order; the earlier place wins ties."""
    if len(scores) > count:
        among = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
        return among[np.argsort(-scores[among], kind="stable")[:count]]
    return np.argsort(-scores, kind="stable")


def _meet(rows: DataFrame, anchors: DataFrame, blocks: tuple[int, int], pick: Callable, schema: str, primes: list[int], kind: str) -> DataFrame:
    """Score all rows for all anchors, a block of each at a time.

    ``pick(anchor, scores, ids, labels)`` yields an anchor's output rows; ids
    are in ascending order.
    """
    out = arrow_schema(schema)
    across = [F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in blocks]
    place = [F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int") for n in blocks]
    left = rows.withColumn("row_block", place[0]).withColumn("anchor_block", across[1])
    right = anchors.withColumn("anchor_block", place[1]).withColumn("row_block", across[0])

    def run(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        if not len(rows) or not len(anchors):
            return arrow_table(out, [])
        rows = rows.sort_by("vec_id")
        ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        held, found = residues(_matrix(rows, kind), primes), []
        step = max(1, SCORES // len(ids))
        for at in range(0, len(anchors), step):
            some = anchors.slice(at, step)
            scores = exact_products(residues(_matrix(some, kind), primes), held, primes)
            for anchor, line in zip(some.drop_columns(["vector"]).to_pylist(), scores):
                found.extend(pick(anchor, line, ids, labels))
        return arrow_table(out, found)

    keys = ["row_block", "anchor_block"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(run, schema)


def _first(found: DataFrame, keys: list[str], score: str, key: str, count: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.col(score).desc(), F.col(key))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 10,
    least: int = 30,
    most: int = 90,
    scale: float = 256.0,
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    ``vectors`` has vec_id, embedding and label; ``anchors`` tells which rows
    are anchors.  An anchor's positives are its best-scored rows of the same
    label.  For each, the best-scored rows of other labels are returned whose
    score is ``least`` to ``most`` percent of the positive's.  Smaller ids win
    ties.

    Rows with a null id, label, vector or component, or a component that isn't
    finite, take no part.  Shorter vectors, empty ones too, are filled up with
    zeros.  Repeated rows count each for itself, but of anchors with one id
    only the least row counts, and no row with an anchor's id is its positive.
    An empty table, or one without anchors, gives no rows.  Components so large
    that scores might exceed 2**55 raise an error.
    """
    spark = vectors.sparkSession
    usable = _usable(vectors, anchors)
    square = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + F.pow(F.floor(x.cast("double") * scale).cast("double"), F.lit(2.0)))
    seen = usable.agg(F.count(F.lit(1)), F.count_if("anchor"), F.max(F.size("embedding")), F.max(square)).first()
    n_rows, n_anchors, width, bound = seen[0], seen[1], max(1, seen[2] or 0), seen[3] or 0.0
    if bound > MOST_SCORE:
        raise ValueError(f"scores of up to {bound:.3g} exceed {MOST_SCORE:.3g}; scale the vectors down")
    kind = next(k for k, bits in (("<i2", 15), ("<i4", 31), ("<i8", 63)) if bound**0.5 < 2.0**bits - 1)
    tasks = min(2 * spark.sparkContext.defaultParallelism, -(-n_rows // 1024))
    blocks = (max(1, tasks, -(-n_rows // BLOCK_ROWS)), max(1, -(-n_anchors // BLOCK_ANCHORS)))
    primes = primes_for(bound)
    rows = settle(_packed(usable, width, scale, kind))
    queries = rows.where("anchor").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")
    rows = rows.select("vec_id", "label", "vector")

    def same_label(anchor, scores, ids, labels):
        mates = np.flatnonzero((labels == anchor["label"]) & (ids != anchor["vec_id"]))
        for i in mates[_best(scores[mates], positives)]:
            yield anchor["vec_id"], int(ids[i]), int(scores[i])

    near = _meet(rows, queries, blocks, same_label, "vec_id long, positive_id long, positive_score long", primes, kind)
    kept = _first(near, ["vec_id"], "positive_score", "positive_id", positives)
    pairs = kept.groupBy("vec_id").agg(F.collect_list(F.struct("rank", "positive_id", "positive_score")).alias("positives"))
    asked = settle(queries.join(pairs, "vec_id"))

    def other_labels(anchor, scores, ids, labels):
        windows = [(-(-least * p["positive_score"] // 100), most * p["positive_score"] // 100, p) for p in anchor["positives"]]
        low, high = min(w[0] for w in windows), max(w[1] for w in windows)
        others = np.flatnonzero((scores >= low) & (scores <= high) & (labels != anchor["label"]))
        others = others[np.argsort(-scores[others], kind="stable")]
        falling = -scores[others]
        for low, high, p in windows:
            start, stop = np.searchsorted(falling, -high), np.searchsorted(falling, -low, "right")
            for i in others[start : min(stop, start + negatives)]:
                yield anchor["vec_id"], p["rank"], p["positive_id"], int(ids[i]), p["positive_score"], int(scores[i])

    schema = "anchor_id long, place int, positive_id long, negative_id long, positive_score long, negative_score long"
    far = _meet(rows, asked, blocks, other_labels, schema, primes, kind)
    ranked = _first(far, ["anchor_id", "place"], "negative_score", "negative_id", negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
