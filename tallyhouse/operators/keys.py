"""Surrogate ids: dense integer positions in key order, computed in parallel.

A global ``row_number()`` without a partition runs in one task.  Instead the
rows are range-partitioned on the ordering columns, sorted inside each
partition and written once (range bounds are sampled, so they must not be
recomputed), the per-partition counts come back to the driver (one number per
partition), and each row's id is ``base + rows in earlier partitions + its
position inside its partition``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.session import materialize, partition_count

_PID = "__pid"
_POS = "__pos"


def number_rows(df: DataFrame, order_by: list[str | Column], base: int = 0, id_col: str = "id") -> DataFrame:
    """Add ``id_col`` = base + 1, base + 2, ... in ``order_by`` order.

    ``order_by`` must identify rows uniquely for the numbering to repeat.
    """
    spark = df.sparkSession
    n = partition_count(spark)
    ranged = (
        df.repartitionByRange(n, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id() - F.col(_PID).cast("long") * F.lit(1 << 33))
    )
    ranged = materialize(ranged)
    counts = dict((r[_PID], r["count"]) for r in ranged.groupBy(_PID).count().collect())
    offsets, running = [], int(base)
    for pid in range(max(counts.keys(), default=-1) + 1):
        offsets.append(running)
        running += counts.get(pid, 0)
    if not offsets:
        return ranged.drop(_PID, _POS).withColumn(id_col, F.lit(None).cast("long"))
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col(_PID) + 1)
    return ranged.withColumn(id_col, offset + F.col(_POS) + 1).drop(_PID, _POS)


def max_id(df: DataFrame | None, id_col: str = "id") -> int:
    """Largest id in a table, 0 when the table is absent or empty."""
    if df is None:
        return 0
    value = df.agg(F.max(id_col)).first()[0]
    return int(value or 0)


def assign_surrogate_keys(
    keys: DataFrame,
    known: DataFrame | None,
    key_cols: list[str],
    id_col: str = "id",
) -> DataFrame:
    """Ids for natural keys: known keys keep theirs, new keys get unused ids.

    ``keys`` holds the natural keys to resolve (duplicates allowed, NULL keys
    get no id).  ``known`` maps key -> id.  New keys are numbered from the known
    maximum + 1 in key order.  Returns key columns, ``id_col`` and ``is_new``.
    """
    wanted = keys.select(*key_cols).distinct()
    for k in key_cols:
        wanted = wanted.where(F.col(k).isNotNull())
    if known is None:
        new = number_rows(wanted, key_cols, 0, id_col)
        return new.withColumn("is_new", F.lit(True))
    known = known.select(*key_cols, id_col)
    new_keys = wanted.join(known, key_cols, "left_anti")
    new = number_rows(new_keys, key_cols, max_id(known, id_col), id_col).withColumn("is_new", F.lit(True))
    old = known.withColumn("is_new", F.lit(False))
    return old.unionByName(new)
