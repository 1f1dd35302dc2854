"""Join shapes of the warehouse: lookups, as-of joins and group attachments.

None of them forces a broadcast: dimension and fact sizes both grow with the
data, so the physical strategy is left to adaptive execution, which switches to
a broadcast only when the measured side is under the broadcast threshold and
splits skewed partitions of a sort-merge join (one courier or restaurant can
own a large share of the rows).  Rows parsed from JSON and the keys of large
tables are the exception: see ``table_sized``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def table_sized(df: DataFrame) -> DataFrame:
    """Mark a side of a join that grows with the data, so that both sides are shuffled.

    Spark takes a parsed JSON value for 2 kB.  It expects the rows made from its
    fields to be a small part of that, and would collect millions of them on the
    driver to broadcast them.  A stored table is judged by its compressed files,
    whose keys can take over ten times as much memory.
    """
    return df.hint("merge")


def lookup(df: DataFrame, dim: DataFrame, on: list[tuple[str, str]], take: dict[str, str]) -> DataFrame:
    """Left join ``df`` to ``dim`` on ``(df_col, dim_col)`` pairs; a miss gives NULLs.

    ``take`` maps output names to ``dim`` columns.  ``dim`` must be unique on
    its join columns, so no row is repeated.
    """
    d = dim.select(*[F.col(dc).alias(f"__k{i}") for i, (_, dc) in enumerate(on)], *[F.col(src).alias(out) for out, src in take.items()])
    cond = [df[lc] == d[f"__k{i}"] for i, (lc, _) in enumerate(on)]
    return df.join(d, cond, "left").drop(*[f"__k{i}" for i in range(len(on))])


def point_in_time_join(
    df: DataFrame,
    versions: DataFrame,
    key: tuple[str, str],
    at: str,
    take: dict[str, str],
    from_col: str = "active_from",
    to_col: str = "active_to",
) -> DataFrame:
    """As-of join: each row meets the version of its key with ``from <= at < to``.

    The key equality stays in the join condition so this plans as a hash or
    sort-merge join with the interval as a residual filter, never a nested
    loop.  Versions of a key do not overlap, so at most one matches.
    """
    left_key, version_key = key
    v = versions.select(
        F.col(version_key).alias("__vk"), F.col(from_col).alias("__vf"), F.col(to_col).alias("__vt"),
        *[F.col(src).alias(out) for out, src in take.items()],
    )
    cond = [df[left_key] == v["__vk"], v["__vf"] <= df[at], df[at] < v["__vt"]]
    return table_sized(df).join(v, cond, "left").drop("__vk", "__vf", "__vt")


def any_null(cols: list[str]) -> Column:
    """True when any of the columns is NULL."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def exact_mean(total: Column, count: Column) -> Column:
    """``total / count`` as ``decimal(38,18)``, rounded half up; NULL when count is 0."""
    return F.when(count > 0, (total.cast("decimal(20,0)") / count.cast("decimal(20,0)")).cast("decimal(38,18)"))


def group_average(df: DataFrame, group_cols: list[str], value_col: str, out_col: str) -> DataFrame:
    """Exact mean of an integer column per group (a partial + final aggregate)."""
    return df.groupBy(*group_cols).agg(
        exact_mean(F.sum(value_col), F.count(value_col)).alias(out_col)
    )


def attach_group_average(df: DataFrame, group_cols: list[str], value_col: str, out_col: str) -> DataFrame:
    """Attach each group's exact mean to every detail row.

    The mean is aggregated first (map-side partial sums, so a hot group never
    lands whole in one task) and joined back on the group keys.  Rows with a
    NULL key match no group and get NULL.
    """
    avg = group_average(df.where(~any_null(group_cols)), group_cols, value_col, out_col)
    avg = avg.select(*[F.col(c).alias(f"__g{i}") for i, c in enumerate(group_cols)], out_col)
    cond = [df[c] == avg[f"__g{i}"] for i, c in enumerate(group_cols)]
    return df.join(avg, cond, "left").drop(*[f"__g{i}" for i in range(len(group_cols))])
