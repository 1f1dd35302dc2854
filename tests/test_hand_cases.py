"""Hand-computed payout, ledger and settlement cases on small made-up rows."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.payout import pay
from tallyhouse.plans.marts import courier_ledger, ledger_checks, settlement_report


@pytest.mark.parametrize(
    "amount,rating,expected",
    [
        ("1000", "3.99", "100"),
        ("3000", "3.99", "150"),
        ("1000", "4.0", "150"),
        ("3000", "4.0", "210"),
        ("1000", "4.5", "175"),
        ("3000", "4.89996", "240"),
        ("1000", "4.9", "200"),
        ("3000", "4.9", "300"),
        ("3000", None, "0"),
        (None, "4.0", "150"),
    ],
)
def test_payout_tiers(spark, amount, rating, expected):
    df = spark.createDataFrame([(amount, rating)], "a string, r string").select(
        F.col("a").cast("decimal(17,2)").alias("a"), F.col("r").cast("decimal(38,18)").alias("r")
    )
    got = df.select(pay(F.col("a"), F.col("r")).alias("p")).first()["p"]
    assert got == D(expected)


def _dims(spark):
    couriers = spark.createDataFrame([(1, "c1", "Courier One")], "id long, courier_key string, name string")
    orders = spark.createDataFrame(
        [
            (1, "o1", "CLOSED", None, dt.datetime(2023, 5, 3, 10), "r1", dt.datetime(2022, 1, 1)),
            (2, "o2", "CLOSED", None, dt.datetime(2023, 5, 20, 12), "r1", dt.datetime(2022, 1, 1)),
            (3, "o3", "CANCELLED", None, dt.datetime(2023, 5, 3, 11), "r1", dt.datetime(2022, 1, 1)),
        ],
        "id long, order_key string, order_status string, user_key string, ts timestamp_ntz, restaurant_key string, restaurant_from timestamp_ntz",
    )
    return couriers, orders


def test_ledger_example(spark):
    couriers, orders = _dims(spark)
    facts = spark.createDataFrame(
        [(1, "d1", "c1", "o1", 4, D("1000.00"), D("100.00")), (2, "d2", "c1", "o2", 5, D("3000.00"), D("10.10"))],
        "id long, delivery_key string, courier_key string, order_key string, rate int, sum decimal(17,2), tip_sum decimal(17,2)",
    )
    row = courier_ledger(facts, couriers, orders).first()
    assert row["orders_count"] == 2
    assert row["order_total_sum"] == D("4000.00")
    assert row["rate_avg"] == D("4.5")
    assert row["order_processing_fee"] == D("1000.00")
    assert row["courier_order_sum"] == D("415.00")
    assert row["courier_tips_sum"] == D("110.10")
    assert row["courier_reward_sum"] == D("519.60")
    checks = {r["constraint"]: r["violations"] for r in ledger_checks(courier_ledger(facts, couriers, orders), couriers).collect()}
    assert len(checks) == 11 and sum(checks.values()) == 0


def test_ledger_unknown_courier_gets_tips_only(spark):
    couriers, orders = _dims(spark)
    facts = spark.createDataFrame(
        [(1, "d1", None, "o1", 5, D("1000.00"), D("20.00"))],
        "id long, delivery_key string, courier_key string, order_key string, rate int, sum decimal(17,2), tip_sum decimal(17,2)",
    )
    row = courier_ledger(facts, couriers, orders).first()
    assert row["rate_avg"] is None
    assert row["courier_order_sum"] == D("0.00")
    assert row["courier_reward_sum"] == D("19.00")


def test_settlement_example(spark):
    _, orders = _dims(spark)
    rests = spark.createDataFrame(
        [(1, "r1", "Cafe", dt.datetime(2022, 1, 1), dt.datetime(2100, 1, 1))],
        "id long, restaurant_id string, restaurant_name string, active_from timestamp_ntz, active_to timestamp_ntz",
    )
    sales = spark.createDataFrame(
        [
            ("o1", "p1", None, 2, D("100.00"), D("200.00"), D("30.00"), D("5.00")),
            ("o1", "p2", None, 1, D("50.00"), D("50.00"), D("0"), D("0")),
            ("o3", "p1", None, 4, D("100.00"), D("400.00"), D("0"), D("0")),
        ],
        "order_key string, product_key string, product_from timestamp_ntz, count int, price decimal(14,2), "
        "total_sum decimal(14,2), bonus_payment decimal(14,2), bonus_grant decimal(14,2)",
    )
    row = settlement_report(sales, orders, rests).first()
    assert row["orders_count"] == 3
    assert row["orders_total_sum"] == D("250.00")
    assert row["orders_bonus_payment_sum"] == D("30.00")
    assert row["orders_bonus_granted_sum"] == D("5.00")
    assert row["order_processing_fee"] == D("62.50")
    assert row["restaurant_reward_sum"] == D("157.50")


def test_half_rounds_away_from_zero(spark):
    from tallyhouse.functions.money import fee

    df = spark.createDataFrame([(D("0.50"),)], "x decimal(14,2)")
    assert df.select(fee(F.col("x")).alias("f")).first()["f"] == D("0.13")
