"""Mix sources to target weights by repeating or thinning their documents.

Words are summed per source; a source's target over its size is its repetition
rate.  A document is emitted floor(rate) times, plus once more with a
probability equal to the fraction, drawn from a hash of its id.  Several seeds
are summed side by side in one pass, and each source keeps the seed whose draw
comes nearest to its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.common import map_batches
from tallyhouse.session import settle

SEEDS = 16


def document_sizes(docs: DataFrame) -> DataFrame:
    """doc_id, source and size (words; 0 for null) for each row of ``docs``, computed once."""

    def start():
        def work(batch):
            texts = batch.column("text").to_pylist()
            sizes = [len(t.encode("utf-8", "replace").split()) if t else 0 for t in texts]
            return {"doc_id": batch.column("doc_id"), "source": batch.column("source"), "size": sizes}

        return work

    return settle(map_batches(docs, ["doc_id", "source", "text"], "doc_id long, source string, size long", start))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), most: float = 3.0) -> DataFrame:
    """source, source_size, target: the share of all words that each source gets.

    ``sizes`` has source and size.  Sources in code-point order, null last,
    take the weights in turn and share the total size; no target exceeds
    ``most`` times its source's size, and what is cut off goes to the others
    by weight.  With sources ordered by the level at which they fill up, the
    full ones come first, so that one running sum finds the common level.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    named = Window.orderBy(F.col("source").cast("binary").asc_nulls_last())
    turn = F.pmod(F.row_number().over(named) - 1, F.lit(len(weights)))
    weighed = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1))
    weighed = weighed.withColumn("full_at", most * F.col("source_size") / F.col("weight"))
    order = Window.orderBy("full_at", F.col("source").cast("binary").asc_nulls_last())
    before, every = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    full = F.coalesce(F.sum(most * F.col("source_size")).over(before), F.lit(0.0))
    left = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = weighed.withColumn("level", (F.sum("source_size").over(every) - full) / left)
    # The level that holds is the one of the first source, in this order, that it doesn't fill.
    levels = levels.withColumn("place", F.row_number().over(order))
    common = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("place", "level"))).over(every)
    share = F.least(F.col("weight") * common["level"], most * F.col("source_size"))
    return levels.select("source", "source_size", F.coalesce(share, most * F.col("source_size")).cast("double").alias("target"))


def _rated(rows: DataFrame, by_source: DataFrame) -> DataFrame:
    """``rows`` beside their source's columns, with the rate's whole part and fraction."""
    joined = rows.alias("a").join(by_source.alias("b"), F.col("a.source").eqNullSafe(F.col("b.source"))).drop(F.col("b.source"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    return joined.withColumn("_whole", F.floor(rate)).withColumn("_fraction", rate - F.floor(rate)).withColumn("_mixed", F.xxhash64("doc_id"))


def _copies(seed: Column) -> Column:
    draw = F.pmod(F.xxhash64("_mixed", seed), F.lit(1 << 52)) / F.lit(float(1 << 52))
    return (F.col("_whole") + (draw < F.col("_fraction")).cast("int")).cast("int")


def plan_mix(sizes: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), most: float = 3.0) -> DataFrame:
    """source, source_size, target and seed of each source in ``sizes`` (doc_id, source, size)."""
    targets = settle(source_targets(sizes, weights, most))
    sums = [F.sum(F.col("size") * _copies(F.lit(s))).alias(f"drawn{s}") for s in range(SEEDS)]
    drawn = _rated(sizes, targets).groupBy("source", "source_size", "target").agg(*sums)
    nearest = F.array_min(F.array(*[F.struct(F.abs(F.col(f"drawn{s}") - F.col("target")), F.lit(s).alias("seed")) for s in range(SEEDS)]))
    return settle(drawn.select("source", "source_size", "target", nearest["seed"].alias("seed")))


def draw_copies(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``rows`` (with doc_id and source) with source_size, target and copies, how often the mix takes each.

    Rows with equal ids are drawn alike, and rerunning gives the same mix.
    """
    return _rated(rows, plan).withColumn("copies", _copies(F.col("seed"))).drop("seed", "_whole", "_fraction", "_mixed")


def repeat_rows(drawn: DataFrame) -> DataFrame:
    """One row for each copy that ``draw_copies`` gives a document; ``copies`` is dropped."""
    several = drawn.where(F.col("copies") > 0)
    return several.withColumn("copies", F.explode(F.sequence(F.lit(1), F.col("copies")))).drop("copies")
