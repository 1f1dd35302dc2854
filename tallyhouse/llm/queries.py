"""Corpus reports over the ``documents`` and ``labels`` tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import alignment, language, lines, mixing, packing, quality, simhash, substrings, toxicity, urls
from tallyhouse.llm.common import fold, read_documents, read_labels
from tallyhouse.session import read_table, settle

#: Sites to crawl and to leave out: verdict, host and start of the path.
URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """The classifier trained on labelled documents outside the fold 1 of 3."""
    seen = labels.where(fold(F.col("doc_id"), 3) != 1).select("doc_id", F.col("toxic").alias("label"))
    return toxicity.fit_toxicity(*toxicity.labelled_examples(docs, seen))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every text for toxicity; the fold 1 of 3 is held out from training."""
    docs, labels = read_documents(spark, folder), read_labels(spark, folder)
    model = toxicity_model(docs, labels)
    scores = toxicity.score_toxicity(docs, model)
    return scores.select("doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every text's language; the fold 0 of 5 is held out from training."""
    docs = read_documents(spark, folder)
    held = fold(F.col("doc_id"), 5) == 0
    model = language.fit_languages(language.labelled_texts(docs.where(~held)))
    return language.identify_language(docs, model).select("doc_id", held.alias("held_out"), "lang_pred", "score")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix with weights 5, 2, 1 takes from every document."""
    sizes = mixing.document_sizes(read_documents(spark, folder))
    return mixing.draw_copies(sizes, mixing.plan_mix(sizes)).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack every document into sequences of at most 2,048 tokens."""
    return packing.pack(packing.token_pieces(read_documents(spark, folder)))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by at most 2 different bits."""
    found = simhash.near_duplicates(read_documents(spark, folder))
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measure every text, and keep those that pass two hard limits and are more likely good than bad."""
    judged = quality.judge_quality(read_documents(spark, folder))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, failed.alias("base_failed"), (~failed & F.col("kept")).alias("kept"), F.col("quality").alias("probability"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """List every line that stands earlier in the corpus, with the place of its first copy."""
    return lines.repeated_units(read_documents(spark, folder), "line")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove every byte of a 50-byte string that also starts in a document with a smaller id."""
    cut = substrings.remove_repeats(read_documents(spark, folder))
    removed = F.col("n_bytes") - F.octet_length("kept")
    return cut.select("doc_id", "n_bytes", removed.cast("long").alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL, naming the rule that decides."""
    return urls.judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Align the tokens of two public tokenizers on every document, and tell how usual the links are."""
    aligned = alignment.align_tokens(read_documents(spark, folder), alignment.read_vocabularies())
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    stored = settle(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return alignment.count_links(stored)
