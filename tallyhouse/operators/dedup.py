"""Row reduction: one row per key, or one copy of each distinct row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key_cols: list[str], order_cols: list[str]) -> DataFrame:
    """Keep, per key, the row with the greatest ``order_cols`` (compared in order).

    Runs as a hash aggregate with ``max_by``, so each partition reduces its rows
    before the shuffle and a hot key costs one row per partition on the wire,
    never a whole group in one task.
    """
    others = [c for c in df.columns if c not in key_cols]
    packed = F.struct(*[F.col(c) for c in others])
    order = F.struct(*[F.col(c) for c in order_cols])
    return df.groupBy(*key_cols).agg(F.max_by(packed, order).alias("__row")).select(*key_cols, "__row.*")


def first_per_key(df: DataFrame, key_cols: list[str], order_cols: list[str]) -> DataFrame:
    """Keep, per key, the row with the smallest ``order_cols``."""
    others = [c for c in df.columns if c not in key_cols]
    packed = F.struct(*[F.col(c) for c in others])
    order = F.struct(*[F.col(c) for c in order_cols])
    return df.groupBy(*key_cols).agg(F.min_by(packed, order).alias("__row")).select(*key_cols, "__row.*")


def distinct_values(df: DataFrame) -> DataFrame:
    """Each distinct row once (byte-exact comparison of text)."""
    return df.distinct()
