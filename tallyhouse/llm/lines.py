"""Remove lines or paragraphs that stand earlier in the corpus.

Units are normalised and hashed; of each digest the earliest occurrence stays,
by document id and then by place, and the others are listed with their places
in the original text.  Long lines repeat in part, too: sentences inside a unit
are units of their own.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.session import settle


UNITS = {"line": re.compile(r"[^\n]+"), "paragraph": re.compile(r"[^\n](?:[^\n]|\n(?![ \t\r]*\n))*")}
SENTENCE = re.compile(r"[^\s.!?][^.!?]*[.!?]*")
#: A digest with more than one unit in this many is sent to all tasks; no more digests than that can be so frequent.
CROWDED = 10_000


def text_units(docs: DataFrame, unit: str = "line", least_words: int = 1, sentence_words: int | None = 5) -> DataFrame:
    """digest, doc_id, start and stop (code points) of each unit with so many words.

    Sentences inside a unit count if they have at least ``sentence_words``
    words; None leaves them out.  Digests ignore case and the width of white
    space.  Null and empty texts have no unit.
    """
    pattern = UNITS[unit]

    def places(text: str) -> Iterator[tuple[int, int, list[str]]]:
        for m in pattern.finditer(text):
            words = m[0].lower().split()
            if len(words) >= max(1, least_words):
                yield m.start(), m.end(), words
            if sentence_words is not None and len(words) > sentence_words:
                for s in SENTENCE.finditer(text, m.start(), m.end()):
                    inner = s[0].lower().split()
                    if sentence_words <= len(inner) < len(words):
                        yield s.start(), s.end(), inner

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, owners, starts, stops = [], [], [], []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                for start, stop, words in places(text or ""):
                    digests.append(hashlib.blake2b(" ".join(words).encode("utf-8", "replace"), digest_size=16).digest())
                    owners.append(doc)
                    starts.append(start)
                    stops.append(stop)
            columns = [pa.array(digests, pa.binary()), pa.array(owners, pa.int64()), pa.array(starts, pa.int64()), pa.array(stops, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["digest", "doc_id", "start", "stop"])

    return docs.select("doc_id", "text").mapInArrow(run, "digest binary, doc_id long, start long, stop long")


def repeated_units(docs: DataFrame, unit: str = "line", least_words: int = 1, sentence_words: int | None = 5) -> DataFrame:
    """doc_id, start, stop of each unit to remove, with first_doc_id and first_start of the one that stays.

    A repeated unit is listed beside the repeated sentences inside it, so that
    spans can overlap.  Rows with the same doc_id and text are told apart no
    further: their units count once.
    """
    units = settle(text_units(docs, unit, least_words, sentence_words))
    place = F.struct(F.col("doc_id").alias("first_doc_id"), F.col("start").alias("first_start"))
    firsts = units.groupBy("digest").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    firsts = settle(firsts.select("digest", "first.*", (F.col("n") > units.count() / CROWDED).alias("crowded")))
    crowded = F.broadcast(firsts.where("crowded").drop("crowded"))
    others = units.join(crowded.select("digest"), "digest", "left_anti").join(firsts.where("not crowded").drop("crowded"), "digest")
    met = units.join(crowded, "digest").unionByName(others)
    later = ~(F.col("doc_id").eqNullSafe(F.col("first_doc_id")) & (F.col("start") == F.col("first_start")))
    return met.where(later).select("doc_id", "start", "stop", "first_doc_id", "first_start")


def without_units(docs: DataFrame, removed: DataFrame) -> DataFrame:
    """``docs`` with the listed spans, which may overlap, cut out of ``text``."""
    cuts = removed.groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct("start", "stop"))).alias("_cuts"))
    joined = docs.join(cuts, "doc_id", "left")
    begin = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("at"))

    def step(state, cut):
        piece = F.substring(F.col("text"), state["at"] + 1, F.greatest(cut["start"] - state["at"], F.lit(0)))
        return F.struct(F.concat(state["text"], piece).alias("text"), F.greatest(cut["stop"], state["at"]).alias("at"))

    kept = F.aggregate("_cuts", begin, step, lambda s: F.concat(s["text"], F.substring(F.col("text"), s["at"] + 1, F.length("text"))))
    return joined.withColumn("text", F.when(F.col("_cuts").isNull(), F.col("text")).otherwise(kept)).drop("_cuts").select(*docs.columns)
