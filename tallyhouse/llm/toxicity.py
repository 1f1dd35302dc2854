"""Toxic text found by compression distance.

Two zstandard dictionaries are trained, one on toxic and one on ordinary text.
A window (one word between two marks, or five neighbouring characters of a run
too long to be a word) is compressed with either.  Windows that
the toxic dictionary shortens to a single match while the ordinary one can't
are hits; how short and how far apart the two lengths must be is calibrated on
the labelled examples, and so is the probability that goes with a number of
hits.

zstandard stores very short inputs as they are, so that every window carries a
fixed lead-in that both dictionaries hold, and is written in UTF-16, which
doubles the price of every letter that no dictionary covers.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.common import map_batches

LEAD = "0123456789abcdef".encode("utf-16-le")
PUNCTUATION = string.punctuation.encode()
#: Words that a worker remembers between texts; it forgets all of them at this number.
REMEMBERED_WORDS = 300_000
#: Longer runs without a space (bytes), as in Chinese or Thai text, are read through a sliding window.
LONGEST_WORD = 64
SLIDING = 5


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words of a text without ASCII punctuation; overlong ones as every few neighbouring characters."""
    words = (text or "").lower().encode("utf-8", "replace").translate(None, PUNCTUATION).split()
    if max(map(len, words), default=0) <= LONGEST_WORD:
        return words
    return [window for word in words for window in ([word] if len(word) <= LONGEST_WORD else _slide(word.decode("utf-8", "replace")))]


def _slide(run: str) -> list[bytes]:
    """Every window of a run, so ordered that neighbours in the list don't overlap in the run."""
    return [run[i : i + SLIDING].encode() for first in range(SLIDING) for i in range(first, len(run) - SLIDING + 1, SLIDING)]


def _framed(word: bytes) -> bytes:
    return f"<{word.decode('utf-8', 'replace')}>".encode("utf-16-le")


class Compressor:
    """Compressed length of a window beyond that of the lead-in alone."""

    def __init__(self, dictionary: bytes):
        parameters = zstandard.ZstdCompressionParameters.from_level(
            9, format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=0, write_checksum=0, write_dict_id=0, min_match=3
        )
        data = zstandard.ZstdCompressionDict(dictionary + LEAD, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        data.precompute_compress(compression_params=parameters)
        self._compress = zstandard.ZstdCompressor(dict_data=data, compression_params=parameters).compress
        self._lead = len(self._compress(LEAD))

    def __call__(self, word: bytes) -> int:
        return len(self._compress(LEAD + _framed(word))) - self._lead


@dataclass(frozen=True)
class ToxicityModel:
    """The two dictionaries, the limits of a hit, and the weights of the probability."""

    toxic: bytes
    ordinary: bytes
    longest: int = 3
    least_gain: int = 6
    bias: float = -4.0
    any_hit: float = 5.0
    more_hits: float = 2.0


class Hits(dict):
    """Hits by word: 1 for words that only the toxic dictionary shortens, else 0."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self._toxic, self._ordinary, self._model = Compressor(model.toxic), Compressor(model.ordinary), model

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        short = self._toxic(word)
        hit = int(short <= self._model.longest and self._ordinary(word) - short >= self._model.least_gain)
        self[word] = hit
        return hit


def _contexts(texts: list[str]) -> tuple[Counter, int]:
    """How many different words stand before each word; copies of a text count once."""
    pairs: set[tuple[bytes, bytes]] = set()
    for text in texts:
        words = words_of(text)
        pairs.update(zip([b"", *words], words))
    return Counter(word for _, word in pairs), max(1, len(pairs))


def train_dictionaries(toxic: list[str], ordinary: list[str]) -> tuple[bytes, bytes]:
    """Raw zstandard dictionaries of the words typical of toxic and of ordinary text.

    A word enters the toxic dictionary if it is at least eight times as common
    there as in ordinary text and chance doesn't explain it (a log-likelihood
    ratio of 24).  The commonest words come last, where matches are cheapest.
    """
    seen, n = _contexts(toxic)
    usual, m = _contexts(ordinary)

    def typical(word: bytes, count: int) -> bool:
        other = usual[word]
        if count * m < 8 * n * (other + 0.5):
            return False
        share = (count + other) / (n + m)
        ratio = count * math.log(count / (n * share)) + (other * math.log(other / (m * share)) if other else 0)
        return 2 * ratio >= 24

    chosen = {w for w, c in seen.items() if c > 2 and typical(w, c)}
    order = lambda counts, kept: sorted(kept, key=lambda w: (counts[w], w))
    join = lambda kept: b"".join(map(_framed, kept))
    return join(order(seen, chosen)), join(order(usual, [w for w, c in usual.items() if c > 2 and w not in chosen]))


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 0.05) -> np.ndarray:
    """Coefficients of a logistic regression of weighted examples by Newton steps."""
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        h = (x * (weight * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        w += np.linalg.solve(h, x.T @ (weight * (y - p)) - ridge * w)
    return w


def _features(hits: np.ndarray) -> np.ndarray:
    return np.stack([np.ones(len(hits)), hits > 0, np.log1p(np.maximum(hits - 1, 0))], axis=1).astype(float)


def fit_toxicity(texts: list[str], labels: list[int], weights: list[float] | None = None) -> ToxicityModel:
    """Train the dictionaries on labelled texts and calibrate the thresholds on them.

    ``weights`` tell how many labelled texts each example stands for, 1 if left
    out, so that the probability follows the share of toxic texts among all of
    them.  With no toxic example every text scores low.
    """
    toxic = [t for t, y in zip(texts, labels) if y == 1]
    ordinary = [t for t, y in zip(texts, labels) if y != 1]
    one, two = train_dictionaries(toxic, ordinary)
    if not one:
        return ToxicityModel(b"", two, longest=-1)
    y = np.array([int(v == 1) for v in labels], dtype=float)
    weight = np.ones(len(y)) if weights is None else np.array(weights, dtype=float)
    best: tuple[float, ToxicityModel] | None = None
    for longest in (3, 4):
        for least in (6, 10):
            model = ToxicityModel(one, two, longest, least)
            count = Hits(model).__getitem__
            x = _features(np.array([sum(map(count, words_of(t))) for t in texts]))
            w = _logistic(x, y, weight)
            p = np.clip(1 / (1 + np.exp(-x @ w)), 1e-6, 1 - 1e-6)
            loss = -float(np.average(y * np.log(p) + (1 - y) * np.log(1 - p), weights=weight))
            if best is None or loss < best[0] - 1e-4:
                best = loss, ToxicityModel(one, two, longest, least, *map(float, w))
    return best[1]


def labelled_examples(docs: DataFrame, labels: DataFrame, per_class: int = 3000) -> tuple[list[str], list[int], list[float]]:
    """At most ``per_class`` labelled texts of either class, the same ones on every run, and how many each stands for.

    ``docs`` has doc_id and text, ``labels`` doc_id and label (0 or 1).
    Rows without a label are left out.  Ids are drawn first; only the drawn
    texts are then read.
    """
    known = labels.select("doc_id", F.col("label").cast("int").alias("label")).where(F.col("label").isin(0, 1))
    drawn = None
    for value in (0, 1):
        part = known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        drawn = part if drawn is None else drawn.union(part)
    ids = {r.doc_id: r.label for r in drawn.collect()}
    if not ids:
        return [], [], []
    stands_for = {r.label: max(1.0, r["count"] / per_class) for r in known.groupBy("label").count().collect()}
    spark = docs.sparkSession
    wanted = F.broadcast(spark.createDataFrame([(k,) for k in ids], "doc_id long"))
    rows = docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi").collect()
    rows.sort(key=lambda r: (r.doc_id, r.text or ""))
    return [r.text or "" for r in rows], [ids[r.doc_id] for r in rows], [stands_for[ids[r.doc_id]] for r in rows]


def _scorer(model: ToxicityModel):
    count = Hits(model).__getitem__
    weights = np.array([model.bias, model.any_hit, model.more_hits])

    def scores(texts: list[str | None]) -> np.ndarray:
        hits = np.array([sum(map(count, words_of(t))) for t in texts], dtype=float)
        return 1 / (1 + np.exp(-np.clip(_features(hits) @ weights, -30, 30)))

    return scores


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score (0 to 1) for each row; null and empty texts have no hits and score low."""

    def start():
        scores = _scorer(model)
        return lambda batch: {"doc_id": batch.column("doc_id"), "score": scores(batch.column("text").to_pylist())}

    return map_batches(docs, ["doc_id", "text"], "doc_id long, score double", start)


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs`` whose text scores below the threshold, with all their columns."""

    def run(batches):
        scores = _scorer(model)
        for batch in batches:
            yield batch.filter(pa.array(scores(batch.column("text").to_pylist()) < threshold))

    return docs.mapInArrow(run, docs.schema)
