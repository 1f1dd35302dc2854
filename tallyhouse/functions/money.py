"""Exact money arithmetic on decimals.

Amounts stay ``decimal`` end to end; Spark's ``round`` on a decimal rounds
half away from zero (``0.125`` -> ``0.13``), which is the rounding the
settlement and payout rules use.  ``bround`` (banker's rounding) is never used.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(14,2)"


def dec(value: str | Decimal, precision: int = 10, scale: int = 4) -> Column:
    """A decimal literal, built from text so it never passes through a float."""
    return F.lit(Decimal(str(value))).cast(f"decimal({precision},{scale})")


def money(col: Column, type_name: str = MONEY) -> Column:
    """Round half away from zero to two places and store as money."""
    return F.round(col, 2).cast(type_name)


def fee(amount: Column, rate: str = "0.25") -> Column:
    """A processing fee: ``round(rate * amount, 2)``."""
    return money(dec(rate, 3, 2) * amount)
