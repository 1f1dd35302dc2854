"""Type-2 history merge that equals applying changes one at a time in time order.

A change ``(key, t, values)`` applied to a history of non-overlapping versions
``[active_from, active_to)``:

* unknown key: insert one version ``[start, end)`` with the change's values;
* ``t`` strictly inside a version whose values differ: end that version at
  ``t - gap`` and add a version from ``t`` to the old end;
* ``t`` equal to a version's ``active_from`` and values differ: edit in place;
* otherwise, including ``t`` in no version: nothing.

Applied in ``(t, tie)`` order, every change lands in the stored version that
contains it (a split only ever creates versions inside the one it split), and
it acts exactly when its values differ from the change before it in that
version, or from the version's own values for the first.  So the result is a
set computation: locate each change's version (one sort per key), compare with
the previous change (``lag``), keep the last values per instant, and close
intervals with ``lead``.  Versions are never deleted or merged, and edited
versions keep their ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampNTZType

from tallyhouse.operators.dedup import first_per_key
from tallyhouse.operators.joins import table_sized
from tallyhouse.operators.keys import max_id, number_rows
from tallyhouse.session import materialize


def _values_equal(left: Column, right: Column, tracked: list[str]) -> Column:
    cond = F.lit(True)
    for c in tracked:
        cond = cond & left[c].eqNullSafe(right[c])
    return cond


def scd2_merge(
    history: DataFrame | None,
    changes: DataFrame,
    key_cols: list[str],
    tracked: list[str],
    time_col: str,
    tie_cols: list[str],
    start: Column,
    end: Column,
    gap: str = "INTERVAL 1 MILLISECOND",
    id_col: str = "id",
    from_col: str = "active_from",
    to_col: str = "active_to",
) -> DataFrame:
    """Merge timed changes into a type-2 history.

    ``history`` has ``id_col``, ``key_cols``, ``tracked``, ``from_col``,
    ``to_col`` (None for an empty history).  ``changes`` has ``key_cols``,
    ``time_col``, ``tie_cols`` and ``tracked``; ``start`` and ``end`` are
    expressions over a change row giving the interval of the first version of
    an unknown key (literals for a fixed interval).
    """
    spark = changes.sparkSession
    if not tie_cols:
        changes = changes.withColumn("__tie", F.lit(0))
        tie_cols = ["__tie"]
    order = [time_col, *tie_cols]
    ch = changes.select(
        *key_cols, *order, *tracked, start.cast("timestamp_ntz").alias("__start"), end.cast("timestamp_ntz").alias("__end")
    )
    value_types = {f.name: f.dataType for f in ch.schema.fields}
    if history is None:
        schema = StructType(
            [StructField(id_col, LongType())]
            + [StructField(k, value_types[k]) for k in key_cols]
            + [StructField(c, value_types[c]) for c in tracked]
            + [StructField(from_col, TimestampNTZType()), StructField(to_col, TimestampNTZType())]
        )
        history = spark.createDataFrame([], schema)
    hist = history.select(id_col, *key_cols, *tracked, from_col, to_col)
    gap_expr = F.expr(gap)

    touched = table_sized(ch.select(*key_cols).distinct())
    new_keys = touched.join(hist.select(*key_cols), key_cols, "left_anti")
    first = first_per_key(ch.join(table_sized(new_keys), key_cols, "left_semi"), key_cols, order)
    virtual = first.select(
        F.lit(None).cast("long").alias(id_col), *key_cols, *tracked, F.col("__start").alias(from_col), F.col("__end").alias(to_col)
    )
    hist_touched = hist.join(touched, key_cols, "left_semi")
    hist_rest = hist.join(touched, key_cols, "left_anti")
    versions = hist_touched.unionByName(virtual)

    # 1. locate the version holding each change: versions sort before changes
    #    at the same instant, so the latest version row at or before t is it.
    v_struct = F.struct(
        F.col(id_col).alias("id"), F.col(from_col).alias("v_from"), F.col(to_col).alias("v_to"), *[F.col(c) for c in tracked]
    )
    null_order = [F.lit(None).cast(value_types[c]).alias(c) for c in tie_cols]
    v_rows = versions.select(
        *key_cols,
        F.col(from_col).alias("__time"),
        F.lit(0).alias("__kind"),
        *null_order,
        v_struct.alias("__v"),
        F.lit(None).cast(v_struct_type(versions, id_col, from_col, to_col, tracked)).alias("__c"),
    )
    c_struct = F.struct(*[F.col(c) for c in tracked])
    c_rows = ch.select(
        *key_cols,
        F.col(time_col).alias("__time"),
        F.lit(1).alias("__kind"),
        *tie_cols,
        F.lit(None).cast(v_struct_type(versions, id_col, from_col, to_col, tracked)).alias("__v"),
        F.struct(F.lit(None).cast("long").alias("id"), F.col(time_col).alias("v_from"), F.lit(None).cast("timestamp_ntz").alias("v_to"), *[F.col(c) for c in tracked]).alias("__c"),
    )
    w_locate = Window.partitionBy(*key_cols).orderBy("__time", "__kind", *tie_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    located = (
        v_rows.unionByName(c_rows)
        .withColumn("__in", F.last("__v", ignorenulls=True).over(w_locate))
        .where((F.col("__kind") == 1) & F.col("__in").isNotNull())
        .where(F.col("__time") < F.col("__in.v_to"))
    )

    # 2. a change acts when its values differ from the previous change in the
    #    same version (or the version itself for the first change).
    w_prev = Window.partitionBy(*key_cols, F.col("__in.v_from")).orderBy("__time", *tie_cols)
    prev = F.coalesce(F.lag("__c").over(w_prev), F.col("__in"))
    acted = located.withColumn("__acts", ~_values_equal(F.col("__c"), prev, tracked))

    # 3. per instant: does any change act, and which values are last.
    per_t = acted.groupBy(*key_cols, F.col("__in").alias("__in"), F.col("__time").alias("__t")).agg(
        F.max("__acts").alias("__any"),
        F.max_by("__c", F.struct(*tie_cols)).alias("__last"),
    ).where("__any")
    edits = per_t.where(F.col("__t") == F.col("__in.v_from")).select(
        *key_cols, F.col("__t").alias("__e_from"), F.col("__last").alias("__e")
    )
    splits = per_t.where(F.col("__t") > F.col("__in.v_from")).select(
        F.lit(None).cast("long").alias(id_col),
        *key_cols,
        *[F.col(f"__last.{c}").alias(c) for c in tracked],
        F.col("__t").alias(from_col),
        F.col("__in.v_from").alias("__parent_from"),
        F.col("__in.v_to").alias("__parent_to"),
    )

    # 4. rebuild the touched keys' versions and close intervals with lead.
    e = edits.select(*[F.col(k).alias(f"__ek{i}") for i, k in enumerate(key_cols)], "__e_from", "__e")
    cond = [F.col(k) == F.col(f"__ek{i}") for i, k in enumerate(key_cols)] + [F.col(from_col) == F.col("__e_from")]
    edited = versions.join(table_sized(e), cond, "left").select(
        F.col(id_col),
        *key_cols,
        *[F.when(F.col("__e_from").isNotNull(), F.col(f"__e.{c}")).otherwise(F.col(c)).alias(c) for c in tracked],
        F.col(from_col),
        F.col(from_col).alias("__parent_from"),
        F.col(to_col).alias("__parent_to"),
    )
    rebuilt = edited.unionByName(splits)
    w_next = Window.partitionBy(*key_cols, "__parent_from").orderBy(from_col)
    rebuilt = rebuilt.withColumn(
        to_col, F.coalesce(F.lead(from_col).over(w_next) - gap_expr, F.col("__parent_to"))
    ).drop("__parent_from", "__parent_to")

    # 5. new versions get unused ids in (key, active_from) order.
    rebuilt = rebuilt.select(id_col, *key_cols, *tracked, from_col, to_col)
    rebuilt = materialize(rebuilt)
    fresh = rebuilt.where(F.col(id_col).isNull()).drop(id_col)
    numbered = number_rows(fresh, [*key_cols, from_col], max_id(history, id_col), id_col)
    kept = rebuilt.where(F.col(id_col).isNotNull())
    out_cols = [id_col, *key_cols, *tracked, from_col, to_col]
    return hist_rest.select(*out_cols).unionByName(kept.select(*out_cols)).unionByName(numbered.select(*out_cols))


def v_struct_type(versions: DataFrame, id_col: str, from_col: str, to_col: str, tracked: list[str]) -> StructType:
    """Type of the packed version struct used while locating changes."""
    types = {f.name: f.dataType for f in versions.schema.fields}
    return StructType(
        [StructField("id", LongType()), StructField("v_from", TimestampNTZType()), StructField("v_to", TimestampNTZType())]
        + [StructField(c, types[c]) for c in tracked]
    )
