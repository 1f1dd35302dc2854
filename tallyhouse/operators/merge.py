"""Keyed merges: upsert, change detection, snapshot merge and type-1 merge.

All of them are joins on a unique key, so the shuffle is balanced whatever the
data: each key appears at most once on each side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.calendar import ts_lit

from tallyhouse.operators.joins import table_sized
from tallyhouse.operators.keys import max_id, number_rows


def upsert(
    target: DataFrame | None,
    batch: DataFrame,
    key_cols: list[str],
    newer_by: list[str] | None = None,
) -> DataFrame:
    """Insert new keys and overwrite every column of existing keys; never delete.

    ``batch`` must hold at most one row per key (reduce it first).  A NULL in
    the batch replaces the stored value.  With ``newer_by`` a batch row only
    replaces a stored row that is older by those columns, which makes replays
    and out-of-order batches harmless.
    """
    if target is None:
        return batch
    cols = target.columns
    t = target.withColumn("__in_t", F.lit(True)).alias("t")
    b = batch.select(*cols).withColumn("__in_b", F.lit(True)).alias("b")
    joined = t.join(b, key_cols, "full")
    take_b = F.col("b.__in_b").isNotNull()
    if newer_by:
        newer = F.struct(*[F.col(f"b.{c}") for c in newer_by]) > F.struct(*[F.col(f"t.{c}") for c in newer_by])
        take_b = take_b & (F.col("t.__in_t").isNull() | newer)
    out = [F.col(k) for k in key_cols]
    out += [F.when(take_b, F.col(f"b.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in cols if c not in key_cols]
    return joined.select(*out).select(*cols)


def changed_rows(snapshot: DataFrame, stored: DataFrame | None, cols: list[str]) -> DataFrame:
    """Distinct snapshot rows not present in ``stored`` (NULL equals NULL)."""
    snap = snapshot.select(*cols)
    if stored is None:
        return snap.distinct()
    return snap.subtract(stored.select(*cols))


def snapshot_merge(
    current: DataFrame | None,
    snapshot: DataFrame,
    key_cols: list[str],
    value_cols: list[str],
    run_ts: dt.datetime,
    stamp_col: str = "updated_ts",
    id_col: str | None = "id",
) -> DataFrame:
    """Merge a full snapshot (unique keys): only new or changed rows take ``run_ts``.

    Keys missing from the snapshot keep their row.  With ``id_col`` new keys
    get ids above the current maximum, in key order.
    """
    cols = key_cols + value_cols
    changes = changed_rows(snapshot, current, cols).withColumn(stamp_col, ts_lit(run_ts))
    if id_col is None:
        return upsert(current, changes, key_cols)
    if current is None:
        return number_rows(changes, key_cols, 0, id_col).select(id_col, *cols, stamp_col)
    new_keys = changes.select(*key_cols).join(current.select(*key_cols), key_cols, "left_anti")
    ids = number_rows(new_keys, key_cols, max_id(current, id_col), id_col)
    staged = changes.join(current.select(*key_cols, id_col), key_cols, "left").alias("c").join(
        ids.alias("n"), key_cols, "left"
    )
    staged = staged.select(*key_cols, F.coalesce(F.col(f"c.{id_col}"), F.col(f"n.{id_col}")).alias(id_col), *value_cols, stamp_col)
    return upsert(current.select(id_col, *cols, stamp_col), staged.select(id_col, *cols, stamp_col), key_cols)


def scd1_changes(
    target: DataFrame | None,
    batch: DataFrame,
    key_cols: list[str],
    id_col: str = "id",
) -> DataFrame:
    """The rows of ``batch`` that are new to ``target`` or differ from it, with their ids.

    ``batch`` holds one row per key and every target column except ``id_col``.
    Known keys keep their id; new keys get ids from the current maximum + 1 in
    key order.
    """
    value_cols = [c for c in batch.columns if c not in key_cols and c != id_col]
    cols = [id_col, *key_cols, *value_cols]
    if target is None:
        return number_rows(batch, key_cols, 0, id_col).select(*cols)
    stored = target.select(*key_cols, F.col(id_col).alias("__old"), F.struct(*value_cols).alias("__stored"))
    met = batch.join(table_sized(stored), key_cols, "left")
    known = met.where(F.col("__old").isNotNull() & ~F.struct(*value_cols).eqNullSafe(F.col("__stored")))
    fresh = number_rows(met.where(F.col("__old").isNull()).select(*key_cols, *value_cols), key_cols, max_id(target, id_col), id_col)
    return known.withColumnRenamed("__old", id_col).select(*cols).unionByName(fresh.select(*cols))


def scd1_merge(
    target: DataFrame | None,
    batch: DataFrame,
    key_cols: list[str],
    id_col: str = "id",
) -> DataFrame:
    """Type-1 merge: overwrite attributes by key, keep surrogate ids stable (see ``scd1_changes``)."""
    changes = scd1_changes(target, batch, key_cols, id_col)
    return changes if target is None else upsert(target.select(*changes.columns), changes, key_cols)
