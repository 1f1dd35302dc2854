"""Marts: the daily restaurant settlement and the monthly courier ledger.

Both are rebuilt in full on every run, so groups that vanish from the facts
vanish from the mart.  All money stays decimal and is rounded once per value,
half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import MONEY, dec, money
from tallyhouse.functions.payout import DEFAULT_TIERS, Tier, tier_index, tier_pay
from tallyhouse.operators.constraints import duplicate_keys, enforce, missing_references, row_violations
from tallyhouse.operators.joins import any_null, exact_mean, table_sized
from tallyhouse.plans.store import Warehouse
from tallyhouse.session import materialize

FEE_RATE = "0.25"
TIP_SHARE = "0.95"
CLOSED = "CLOSED"


def settlement_input(sales: DataFrame, dim_orders: DataFrame, dim_restaurants: DataFrame) -> DataFrame:
    """Sales lines of closed orders with their restaurant version and date."""
    closed = dim_orders.where(F.col("order_status") == F.lit(CLOSED)).select(
        "order_key", "ts", "restaurant_key", "restaurant_from"
    )
    lines = sales.join(table_sized(closed), "order_key", "inner")
    names = dim_restaurants.select(
        F.col("restaurant_id").alias("__rid"), F.col("active_from").alias("__rfrom"), "restaurant_name"
    )
    cond = [lines["restaurant_key"] == names["__rid"], lines["restaurant_from"] == names["__rfrom"]]
    return lines.join(names, cond, "left").drop("__rid", "__rfrom").withColumn("settlement_date", F.to_date("ts"))


def _settle(lines: DataFrame, keys: list[str], fee_rate: str, *more: Column) -> DataFrame:
    """Item units, sales, bonuses, fee and reward of each group of sales lines."""
    g = lines.groupBy(*keys).agg(
        F.sum("count").cast("bigint").alias("orders_count"),
        F.sum("total_sum").alias("__total"),
        F.sum("bonus_payment").alias("__paid"),
        F.sum("bonus_grant").alias("__granted"),
        *more,
    )
    rate = dec(fee_rate, 3, 2)
    return g.select(
        "restaurant_key",
        *[c for c in ("restaurant_from",) if c in keys],
        "restaurant_name",
        "settlement_date",
        "orders_count",
        F.col("__total").cast(MONEY).alias("orders_total_sum"),
        F.col("__paid").cast(MONEY).alias("orders_bonus_payment_sum"),
        F.col("__granted").cast(MONEY).alias("orders_bonus_granted_sum"),
        money(rate * F.col("__total")).alias("order_processing_fee"),
        money(F.col("__total") - rate * F.col("__total") - F.col("__paid")).alias("restaurant_reward_sum"),
    )


def settlement_report(sales: DataFrame, dim_orders: DataFrame, dim_restaurants: DataFrame, fee_rate: str = FEE_RATE) -> DataFrame:
    """The settlement per restaurant version and day."""
    lines = settlement_input(sales, dim_orders, dim_restaurants)
    return _settle(lines, ["restaurant_key", "restaurant_from", "restaurant_name", "settlement_date"], fee_rate)


def settlement_by_restaurant(sales: DataFrame, dim_orders: DataFrame, dim_restaurants: DataFrame, fee_rate: str = FEE_RATE) -> DataFrame:
    """The settlement per restaurant and day, under the name of the latest version among its lines."""
    lines = settlement_input(sales, dim_orders, dim_restaurants)
    return _settle(lines, ["restaurant_key", "settlement_date"], fee_rate, F.max_by("restaurant_name", "restaurant_from").alias("restaurant_name"))


def load_settlement_report(wh: Warehouse, sales: DataFrame, dim_orders: DataFrame, dim_restaurants: DataFrame) -> DataFrame:
    return wh.write("settlement_report", settlement_report(sales, dim_orders, dim_restaurants))


LEDGER_KEYS = ["courier_key", "courier_name", "settlement_year", "settlement_month"]


def ledger_input(fact_delivery: DataFrame, dim_couriers: DataFrame, dim_orders: DataFrame) -> DataFrame:
    """Deliveries with courier name and the year and month of their order."""
    couriers = dim_couriers.select(F.col("courier_key").alias("__ck"), F.col("name").alias("courier_name"))
    orders = dim_orders.select(F.col("order_key").alias("__ok"), F.col("ts").alias("__ots"))
    d = fact_delivery.join(couriers, fact_delivery["courier_key"] == couriers["__ck"], "left").drop("__ck")
    d = d.join(table_sized(orders), d["order_key"] == orders["__ok"], "left").drop("__ok")
    return d.withColumn("settlement_year", F.year("__ots")).withColumn("settlement_month", F.month("__ots")).drop("__ots")


def courier_ledger(
    fact_delivery: DataFrame,
    dim_couriers: DataFrame,
    dim_orders: DataFrame,
    tiers: tuple[Tier, ...] = DEFAULT_TIERS,
    fee_rate: str = FEE_RATE,
    tip_share: str = TIP_SHARE,
) -> DataFrame:
    """Monthly payout per courier.

    The pay of a delivery depends on its group's average rating, which is only
    known after aggregating.  Instead of joining the average back to every
    delivery, each delivery's pay is computed under every tier (a handful of
    columns), summed per group in the same aggregation, and the group's tier
    picks the right sum.  One aggregation, no join back, and map-side partial
    sums keep a very busy courier from landing in one task.  Distinct orders
    are counted by a first aggregation on (group, order) instead of a
    ``count(distinct)`` expansion.
    """
    d = ledger_input(fact_delivery, dim_couriers, dim_orders)
    pays = [tier_pay(F.col("sum"), t).alias(f"__pay{i}") for i, t in enumerate(tiers)]
    d = d.select(*LEDGER_KEYS, "order_key", "sum", "tip_sum", "rate", *pays)
    per_order = d.groupBy(*LEDGER_KEYS, "order_key").agg(
        F.sum("sum").alias("__total"),
        F.sum("tip_sum").alias("__tips"),
        F.sum("rate").alias("__rate_sum"),
        F.count("rate").alias("__rate_n"),
        *[F.sum(f"__pay{i}").alias(f"__pay{i}") for i in range(len(tiers))],
    )
    g = per_order.groupBy(*LEDGER_KEYS).agg(
        F.count("order_key").cast("int").alias("orders_count"),
        F.sum("__total").alias("__total"),
        F.sum("__tips").alias("__tips"),
        F.sum("__rate_sum").alias("__rate_sum"),
        F.sum("__rate_n").alias("__rate_n"),
        *[F.sum(f"__pay{i}").alias(f"__pay{i}") for i in range(len(tiers))],
    )
    rate_avg = F.when(~any_null(["courier_key", "courier_name", "settlement_year", "settlement_month"]), exact_mean(F.col("__rate_sum"), F.col("__rate_n")))
    g = g.withColumn("rate_avg", rate_avg)
    idx = tier_index(F.col("rate_avg"), tiers)
    pay_sum = F.when(idx.isNull(), dec("0", 20, 4))
    for i in range(len(tiers)):
        pay_sum = pay_sum.when(idx == i, F.col(f"__pay{i}"))
    order_sum = money(pay_sum)
    tips = F.col("__tips").cast(MONEY)
    return g.select(
        "courier_key",
        "courier_name",
        "settlement_year",
        "settlement_month",
        "orders_count",
        F.col("__total").cast(MONEY).alias("order_total_sum"),
        "rate_avg",
        money(dec(fee_rate, 3, 2) * F.col("__total")).alias("order_processing_fee"),
        order_sum.alias("courier_order_sum"),
        tips.alias("courier_tips_sum"),
        money(order_sum + dec(tip_share, 3, 2) * tips).alias("courier_reward_sum"),
    )


LEDGER_AMOUNTS = [
    "orders_count",
    "order_total_sum",
    "order_processing_fee",
    "courier_order_sum",
    "courier_tips_sum",
    "courier_reward_sum",
]


def ledger_checks(ledger: DataFrame, dim_couriers: DataFrame) -> DataFrame:
    """Declared constraints of the ledger, one row per constraint."""
    rules = {f"{c}_nonneg": F.col(c) < 0 for c in LEDGER_AMOUNTS}
    rules["rate_avg_range"] = (F.col("rate_avg") < 0) | (F.col("rate_avg") > 5)
    rules["month_range"] = (F.col("settlement_month") < 1) | (F.col("settlement_month") > 12)
    rules["year_range"] = (F.col("settlement_year") < 2022) | (F.col("settlement_year") > 2500)
    unique = duplicate_keys(ledger, ["courier_key", "settlement_year", "settlement_month"], "unique_key")
    exists = missing_references(ledger, "courier_key", dim_couriers, "courier_key", "courier_exists")
    return unique.unionByName(row_violations(ledger, rules)).unionByName(exists)


def load_courier_ledger(wh: Warehouse, fact_delivery: DataFrame, dim_couriers: DataFrame, dim_orders: DataFrame) -> DataFrame:
    """Check the new ledger's constraints, then replace the mart."""
    ledger = courier_ledger(fact_delivery, dim_couriers, dim_orders)
    ledger = materialize(ledger)
    enforce(ledger_checks(ledger, dim_couriers), "courier_ledger")
    return wh.write("courier_ledger", ledger)
