"""Declarative constraint checks returning ``(constraint, violations)``.

Row rules are counted in one pass with ``count_if``; a rule that evaluates to
NULL passes, as a SQL CHECK does.  Uniqueness is a grouped count and foreign
keys are anti joins.  Every named constraint yields a row, zero included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import any_null


def row_violations(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """``rules`` maps a constraint name to a predicate that is TRUE on a violation."""
    counts = df.agg(*[F.count_if(F.coalesce(rule, F.lit(False))).alias(f"c{i}") for i, rule in enumerate(rules.values())])
    stack = ", ".join(f"'{name}', c{i}" for i, name in enumerate(rules.keys()))
    return counts.selectExpr(f"stack({len(rules)}, {stack}) as (`constraint`, violations)").select(
        "constraint", F.col("violations").cast("long")
    )


def duplicate_keys(df: DataFrame, key_cols: list[str], name: str, extra_rows: bool = True) -> DataFrame:
    """Rows beyond the first per key (or keys with duplicates when ``extra_rows`` is False).

    A NULL in any key column equals nothing, so such rows never collide.
    """
    keyed = df.where(~any_null(key_cols))
    per_key = keyed.groupBy(*key_cols).count().where("count > 1")
    measure = F.sum(F.col("count") - 1) if extra_rows else F.count(F.lit(1))
    return per_key.agg(F.coalesce(measure, F.lit(0)).cast("long").alias("violations")).select(
        F.lit(name).alias("constraint"), "violations"
    )


def missing_references(df: DataFrame, col: str, ref: DataFrame, ref_col: str, name: str) -> DataFrame:
    """Non-NULL values of ``col`` absent from ``ref_col``."""
    present = df.where(F.col(col).isNotNull()).select(F.col(col).alias("__v"))
    missing = present.join(ref.select(F.col(ref_col).alias("__v")), "__v", "left_anti")
    return missing.agg(F.count(F.lit(1)).cast("long").alias("violations")).select(F.lit(name).alias("constraint"), "violations")


def enforce(checks: DataFrame, what: str) -> None:
    """Raise when any constraint is violated; the message lists them."""
    bad = [(r["constraint"], r["violations"]) for r in checks.where("violations > 0").collect()]
    if bad:
        raise ValueError(f"{what} violates constraints: {bad}")
