"""Quality of texts by weak supervision.

Simple rules vote good (1), bad (-1) or abstain (0) on each text.  How often
each rule is right is estimated by expectation-maximisation over the counts of
all vote patterns, without labels, and a text is kept if it is more likely good
than not.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.session import settle


SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8


def _count(text: Column, letters: str) -> Column:
    """How many characters of a text are in a regular expression's class."""
    return F.length(F.regexp_replace(text, f"[^{letters}]+", "")).cast("long")


def _pairs(hashes: Column, apart: int) -> Column:
    """Hashes of each element with the one ``apart`` places on."""
    both = F.greatest(F.size(hashes) - apart, F.lit(0))
    return F.zip_with(F.slice(hashes, 1, both), F.slice(hashes, apart + 1, both), lambda a, b: F.xxhash64(a, b))


def text_measures(docs: DataFrame) -> DataFrame:
    """Counts of each row's text by doc_id; a null text counts as an empty one.

    n_repeat_words counts the words in windows of eight words that occur twice
    or more in the text; windows are compared by 64-bit hashes, and are only
    sorted in texts that repeat one.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.array_remove(F.split(text, f"[{SPACES}]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.trim(x, F.lit(SPACES))) > 0)
    cut = docs.select("doc_id", text.alias("text"), words.alias("words"), lines.alias("lines"))
    hashed = cut.select(
        "doc_id",
        "lines",
        F.transform("words", lambda w: F.xxhash64(w)).alias("words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        _count(F.col("text"), SYMBOLS).alias("n_symbols"),
        _count(F.col("text"), "A-Z").alias("n_capitals"),
    )
    # Windows of eight words, from pairs of pairs of pairs.
    hashed = hashed.withColumn("windows", _pairs(F.col("words"), 1))
    hashed = hashed.withColumn("windows", _pairs(F.col("windows"), 2))
    hashed = hashed.withColumn("windows", _pairs(F.col("windows"), 4))
    ordered = F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeats = hashed.withColumn("sorted", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), ordered))
    last = F.size("sorted") - 1

    def met(x: Column, k: Column) -> Column:
        before = (k > 0) & (F.get("sorted", F.greatest(k - 1, F.lit(0)))["h"] == x["h"])
        return before | ((k < last) & (F.get("sorted", F.least(k + 1, last))["h"] == x["h"]))

    places = repeats.withColumn("places", F.array_sort(F.transform(F.filter("sorted", met), lambda x: x["i"])))
    steps = F.transform("places", lambda p, k: F.least(F.coalesce(F.get("places", k + 1) - p, F.lit(WINDOW)), F.lit(WINDOW)))
    return places.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.aggregate(steps, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        "n_capitals",
    )


def _vote(bad: Column, good: Column) -> Column:
    return F.when(bad, -1).when(good, 1).otherwise(0)


def quality_votes() -> dict[str, Column]:
    """The rules by name, over the columns of ``text_measures``."""
    words, letters = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    mean = F.col("word_chars") / words
    return {
        "length": _vote(F.col("n_words") < 30, F.col("n_words") >= 60),
        "symbols": _vote(F.col("n_symbols") > 0.1 * words, F.col("n_symbols") <= 0.01 * words),
        "lines": _vote(F.col("n_dup_lines") > 0.3 * F.col("n_lines"), F.col("n_dup_lines") == 0),
        "repeats": _vote(F.col("n_repeat_words") > 0.2 * words, F.col("n_repeat_words") <= 0.02 * words),
        "words": _vote((mean < 3) | (mean > 10), (mean >= 3.5) & (mean <= 8.5)),
        "capitals": _vote(F.col("n_capitals") > 0.3 * letters, F.col("n_capitals") <= 0.1 * letters),
    }


class VoteModel:
    """The share of good texts and, by class (1: good) and rule, the odds of each vote."""

    def __init__(self, rules: list[str], good: float = 0.8, right: float = 0.7):
        self.rules, self.good = rules, good
        wrong = (1 - right) / 2
        self.odds = {(1, r): {1: right, 0: wrong, -1: wrong} for r in rules} | {(0, r): {-1: right, 0: wrong, 1: wrong} for r in rules}

    def gains(self, rule: str) -> dict[int, float]:
        """What each vote of a rule adds to the log odds of a good text."""
        return {v: math.log(self.odds[1, rule][v] / self.odds[0, rule][v]) for v in (-1, 0, 1)}

    def prior(self) -> float:
        return math.log(self.good / (1 - self.good))

    def posterior(self) -> Column:
        """The probability that a row's text is good, from its votes."""
        score = F.lit(self.prior())
        for r in self.rules:
            gain = self.gains(r)
            score = score + F.when(F.col(r) == 1, gain[1]).when(F.col(r) == -1, gain[-1]).otherwise(gain[0])
        return 1 / (1 + F.exp(-score))


def fit_votes(votes: DataFrame, rules: list[str], steps: int = 50) -> VoteModel:
    """Estimate the rules' accuracies from all votes by expectation-maximisation.

    Spark counts the rows by vote pattern.  There are at most 3 to the power of
    the number of rules of these counts, and the steps read nothing else.
    """
    counts = [(tuple(row[r] for r in rules), row["n"]) for row in votes.groupBy(*rules).agg(F.count(F.lit(1)).alias("n")).collect()]
    model, total = VoteModel(rules), sum(n for _, n in counts)
    for _ in range(steps):
        gains = [model.gains(r) for r in rules]
        weight = {(cls, r, v): 1.0 for cls in (0, 1) for r in rules for v in (-1, 0, 1)}
        good = 0.0
        for pattern, n in counts:
            share = n / (1 + math.exp(-model.prior() - sum(g[v] for g, v in zip(gains, pattern))))
            good += share
            for r, v in zip(rules, pattern):
                weight[1, r, v] += share
                weight[0, r, v] += n - share
        for cls, size in ((1, good), (0, total - good)):
            for r in rules:
                model.odds[cls, r] = {v: weight[cls, r, v] / (size + 3) for v in (-1, 0, 1)}
        old, model.good = model.good, min(max((good + 1) / (total + 2), 0.01), 0.99)
        if abs(old - model.good) < 1e-6:
            break
    return model


def judge_quality(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The measures of each row's text with ``quality``, the probability that it is good, and ``kept``."""
    rules = quality_votes()
    votes = settle(text_measures(docs)).select("*", *[v.alias(k) for k, v in rules.items()])
    model = fit_votes(votes, list(rules))
    return votes.withColumn("quality", model.posterior()).withColumn("kept", F.col("quality") >= threshold).drop(*rules)
