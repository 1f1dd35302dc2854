"""Courier pay per delivery by rating tier.

A delivery pays ``greatest(sum * share, minimum)`` where share and minimum
depend on the courier's average rating; a NULL rating pays nothing and a NULL
sum pays the minimum, since ``greatest`` skips NULLs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.money import dec


@dataclass(frozen=True)
class Tier:
    lower: str      # inclusive lower bound of the average rating
    share: str      # share of the order sum
    minimum: str    # minimum pay per delivery


# Courier pay tiers by average rating, lowest first: below 4 pays 5% with a
# minimum of 100, from 4 pays 7% (150), from 4.5 pays 8% (175), from 4.9 pays
# 10% (200).
DEFAULT_TIERS: tuple[Tier, ...] = (
    Tier("0", "0.05", "100"),
    Tier("4", "0.07", "150"),
    Tier("4.5", "0.08", "175"),
    Tier("4.9", "0.10", "200"),
)

PAY_TYPE = "decimal(20,4)"


def tier_pay(amount: Column, tier: Tier) -> Column:
    """Pay for one delivery under one tier, exact to four places."""
    return F.greatest((amount * dec(tier.share, 2, 2)).cast(PAY_TYPE), dec(tier.minimum, 20, 4))


def tier_index(rating: Column, tiers: tuple[Tier, ...] = DEFAULT_TIERS) -> Column:
    """0-based index of the tier a rating falls in; NULL for a NULL rating.

    Tier edges belong to the higher tier.  Ratings below the first bound fall
    in the first tier.
    """
    expr = F.when(rating.isNull(), F.lit(None).cast("int"))
    for i in range(len(tiers) - 1, 0, -1):
        expr = expr.when(rating >= dec(tiers[i].lower, 38, 18), F.lit(i))
    return expr.otherwise(F.lit(0))


def pay(amount: Column, rating: Column, tiers: tuple[Tier, ...] = DEFAULT_TIERS) -> Column:
    """``greatest(amount * share, minimum)`` of the rating's tier; 0 for a NULL rating."""
    idx = tier_index(rating, tiers)
    expr = F.when(idx.isNull(), dec("0", 20, 4))
    for i, t in enumerate(tiers):
        expr = expr.when(idx == i, tier_pay(amount, t))
    return expr.cast(PAY_TYPE)
