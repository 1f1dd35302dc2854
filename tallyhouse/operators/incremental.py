"""Cursor-driven reads: the next batch above a cursor, bounded windows, maxima.

Cursors are scalars, so they are the only values that travel to the driver;
the rows themselves stay in Spark.  Filters on the cursor column are plain
predicates that reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

import datetime as dt
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.calendar import lit_value
from tallyhouse.operators.keys import number_rows


def extract_by_id(df: DataFrame, cursor: int | None, cap: int | None, id_col: str = "id") -> DataFrame:
    """Rows with ``id > cursor``; with a cap, only the ``cap`` smallest ids.

    Ids are unique, so the cap never splits a tie.  ``orderBy().limit()``
    plans as a per-partition top-k followed by one small merge.
    """
    rows = df if cursor is None else df.where(F.col(id_col) > lit_value(cursor))
    if cap is None:
        return rows
    return rows.orderBy(id_col).limit(cap)


def batch_upper_bound(df: DataFrame, cursor: Any, cap: int | None, ts_col: str) -> Any:
    """The largest cursor value of the next batch, or None when nothing is left.

    With a cap, it is the ``cap``-th smallest value above the cursor (or the
    largest if fewer remain); rows tied with it all belong to the batch.
    """
    above = df if cursor is None else df.where(F.col(ts_col) > lit_value(cursor))
    if cap is None:
        return above.agg(F.max(ts_col)).first()[0]
    return above.select(ts_col).orderBy(ts_col).limit(cap).agg(F.max(ts_col)).first()[0]


def batch_ends(df: DataFrame, cursor: Any, cap: int, ts_col: str) -> list[Any]:
    """The last cursor value of each batch of ``cap`` rows above the cursor, in order.

    Rows tied with such a value all belong to its batch.  All batches are found
    by one distributed sort of the cursor column; only their ends are collected.
    """
    above = df if cursor is None else df.where(F.col(ts_col) > lit_value(cursor))
    numbered = number_rows(above.select(F.col(ts_col).alias("end")), ["end"], 0, "n")
    ends = numbered.groupBy(F.ceil(F.col("n") / cap)).agg(F.max("end").alias("end"))
    return sorted({r["end"] for r in ends.collect()})


def window_rows(df: DataFrame, lo: Any, hi: Any, ts_col: str) -> DataFrame:
    """Rows with ``lo < ts <= hi``; ``lo=None`` means no lower bound."""
    rows = df.where(F.col(ts_col) <= lit_value(hi))
    if lo is not None:
        rows = rows.where(F.col(ts_col) > lit_value(lo))
    return rows


def extract_by_timestamp(df: DataFrame, cursor: dt.datetime | None, cap: int | None, ts_col: str = "update_ts") -> DataFrame:
    """The next batch above a time cursor, never splitting rows tied on time."""
    hi = batch_upper_bound(df, cursor, cap, ts_col)
    if hi is None:
        return df.limit(0)
    return window_rows(df, cursor, hi, ts_col)


def incremental_window(df: DataFrame, lo: dt.datetime | None, ts_col: str = "update_ts") -> tuple[DataFrame, Any]:
    """Fix ``hi = max(ts) above lo`` once, then read ``(lo, hi]``.

    Returns the rows and ``hi``; ``hi`` is None (and the rows empty) when
    nothing lies above ``lo``, which is the signal to skip the load.
    """
    hi = batch_upper_bound(df, lo, None, ts_col)
    if hi is None:
        return df.limit(0), None
    return window_rows(df, lo, hi, ts_col), hi


def high_water_mark(df: DataFrame, col: str) -> Any:
    """Global maximum of a column; None for an empty table."""
    return df.agg(F.max(col)).first()[0]


def first_n_by_cursor(df: DataFrame, order_cols: list[str], n: int) -> DataFrame:
    """The ``n`` rows that sort first by ``order_cols`` (a top-k, not a full sort)."""
    return df.orderBy(*order_cols).limit(n)
