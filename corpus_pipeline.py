"""Prepare a corpus for training in five stages, each written before the next reads it.

``run`` applies the stages to the ``documents`` table of a folder.  Every stage
takes a session, the documents so far and the folder, and returns a DataFrame;
all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import mixing, packing, queries, simhash, substrings, toxicity
from tallyhouse.llm.common import read_documents, read_labels
from tallyhouse.session import settle

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the toxicity classifier rejects."""
    docs = docs.select(*COLUMNS)
    return toxicity.without_toxic(docs, queries.toxicity_model(docs, read_labels(spark, folder)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates: 3-word shingles, at most 2 different bits."""
    return simhash.one_of_each(docs.select(*COLUMNS), words=3, distance=2)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 50 bytes or more that stand in an earlier document; emptied documents stay."""
    cut = substrings.remove_repeats(docs.select(*COLUMNS), carry=("lang", "source"), whole_characters=True)
    text = F.col("kept").cast("string")
    return cut.select("doc_id", text.alias("text"), "lang", "source", F.length(text).cast("long").alias("n_chars"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin each source's documents to its target weight."""
    docs = docs.select(*COLUMNS)
    plan = mixing.plan_mix(mixing.document_sizes(docs))
    return mixing.repeat_rows(mixing.draw_copies(docs, plan)).select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' tokens into sequences of at most 2,048."""
    return packing.pack(packing.token_pieces(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read_documents(spark, folder)
    for _, stage in STAGES[:-1]:
        docs = settle(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
