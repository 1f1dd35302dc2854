"""Jobs over the delivery-service listings and the delivery fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import casts as C
from tallyhouse.functions import json as J
from tallyhouse.functions.calendar import parts
from tallyhouse.functions.payout import pay
from tallyhouse.operators.joins import attach_group_average as attach_average
from tallyhouse.operators.joins import exact_mean, lookup
from tallyhouse.operators.keys import assign_surrogate_keys as assign_ids
from tallyhouse.operators.keys import number_rows
from tallyhouse.plans.jobs import new_pipeline
from tallyhouse.plans.marts import ledger_input
from tallyhouse.plans.typed import delivery_checks, split_deliveries, split_named
from tallyhouse.session import read_table
from tallyhouse.sources.listing import landed_listing, read_listing

CAST_ORDER = ["order_ts", "delivery_ts", "rate", "sum", "tip_sum"]


def good_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed deliveries that pass every rule of the typed table."""
    good, _ = split_deliveries(read_table(spark, source_dir, "delivery_api"), "body")
    return good


def good_couriers(spark: SparkSession, source_dir: str) -> DataFrame:
    good, _ = split_named(read_table(spark, source_dir, "courier_api"), "body")
    return good


def strict_casts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every delivery record cast strictly, with the names of the fields that failed."""
    listing = read_table(spark, source_dir, "delivery_api")
    doc = J.parse(F.col("body"))
    order_ts, order_ok = C.timestamp_value(doc, "$.order_ts")
    delivery_ts, delivery_ok = C.timestamp_value(doc, "$.delivery_ts")
    rate, rate_ok = C.int_value(doc, "$.rate")
    total, sum_ok = C.decimal_value(doc, "$.sum", 17, 2)
    tip, tip_ok = C.decimal_value(doc, "$.tip_sum", 17, 2)
    oks = [order_ok, delivery_ok, rate_ok, sum_ok, tip_ok]
    failed = F.concat_ws(",", *[F.when(ok == F.lit(False), F.lit(name)) for name, ok in zip(CAST_ORDER, oks)])
    return listing.select(
        "rec_no",
        order_ts.alias("order_ts"),
        delivery_ts.alias("delivery_ts"),
        rate.alias("rate"),
        total.alias("sum"),
        tip.alias("tip_sum"),
        F.when(failed != "", failed).alias("errors"),
    )


def calendar_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar parts of each delivery time."""
    listing = read_table(spark, source_dir, "delivery_api")
    ts, _ = C.timestamp_value(J.parse(F.col("body")), "$.delivery_ts")
    p = parts(F.col("delivery_ts"))
    return listing.select("rec_no", ts.alias("delivery_ts")).select(
        "rec_no", "delivery_ts", *[p[k].alias(k) for k in ("year", "month", "day", "time", "date")]
    )


def tiered_payout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pay of each good delivery under its own rating."""
    d = good_deliveries(spark, source_dir)
    return d.select("delivery_id", "sum", F.col("rate").alias("rating"), pay(F.col("sum"), F.col("rate")).alias("pay"))


def exact_average(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deliveries and exact mean rating per courier."""
    d = good_deliveries(spark, source_dir)
    return d.groupBy("courier_id").agg(
        F.count(F.lit(1)).alias("deliveries"), exact_mean(F.sum("rate"), F.count("rate")).alias("rate_avg")
    )


def distinct_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct orders and raw records per courier id, over unvalidated records.

    Distinct orders are counted by first grouping on (courier, order), so a
    very busy courier is spread over many tasks before the final count.
    """
    listing = read_table(spark, source_dir, "delivery_api")
    doc = J.parse(F.col("body"))
    rows = listing.select(J.text(doc, "$.courier_id").alias("courier_id"), J.text(doc, "$.order_id").alias("order_id"))
    per_order = rows.groupBy("courier_id", "order_id").agg(F.count(F.lit(1)).alias("n"))
    return per_order.groupBy("courier_id").agg(
        F.count("order_id").alias("orders"), F.sum("n").cast("bigint").alias("records")
    )


def lookup_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each good delivery with its courier's name, NULL when the courier is unknown."""
    d = good_deliveries(spark, source_dir).select("delivery_id", "courier_id")
    return lookup(d, good_couriers(spark, source_dir), [("courier_id", "object_id")], {"courier_name": "name"})


def check_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations of the typed delivery table's constraints in the raw listing."""
    return delivery_checks(read_table(spark, source_dir, "delivery_api"), "body")


def assign_surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ids for courier keys: listed couriers 1, 2, ... then unseen delivery couriers."""
    couriers = read_table(spark, source_dir, "courier_api")
    known_keys = couriers.select(J.text(J.parse(F.col("body")), "$._id").alias("courier_key")).where("courier_key is not null").distinct()
    known = number_rows(known_keys, ["courier_key"], 0, "id")
    deliveries = read_table(spark, source_dir, "delivery_api")
    wanted = deliveries.select(J.text(J.parse(F.col("body")), "$.courier_id").alias("courier_key"))
    return assign_ids(wanted, known, ["courier_key"]).select("courier_key", "id", "is_new")


def extract_paginated(spark: SparkSession, source_dir: str, limit: int = 50) -> DataFrame:
    """Read the delivery listing page by page; each record with its number and page."""
    listing = read_table(spark, source_dir, "delivery_api")
    pages = read_listing(spark, landed_listing(listing, "to_json(struct(rec_no, body))"), limit)
    record = F.from_json("body", "rec_no long, body string")
    return pages.select(record["rec_no"].alias("rec_no"), "page_no", record["body"].alias("body"))


def attach_group_average(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each delivery with its courier's exact mean rating for the order's month."""
    p = new_pipeline(spark, source_dir, "attach_group_average")
    p.build(["fact_delivery"])
    d = ledger_input(p.table("fact_delivery"), p.table("dim_couriers"), p.table("dim_orders"))
    d = d.select("delivery_key", "courier_key", "settlement_year", "settlement_month", "rate")
    return attach_average(d, ["courier_key", "settlement_year", "settlement_month"], "rate", "rate_avg")


def unresolved_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Good deliveries whose courier or order is unknown to the dimensions."""
    p = new_pipeline(spark, source_dir, "unresolved_deliveries")
    p.build(["fact_delivery"])
    fact = p.table("fact_delivery").select("delivery_key", "courier_key", "order_key")
    ods = p.table("ods_deliveries").select("delivery_id", "courier_id", "order_id")
    d = ods.join(fact, ods["delivery_id"] == fact["delivery_key"], "inner")
    out = d.select(
        "delivery_id",
        "courier_id",
        "order_id",
        F.col("courier_key").isNull().alias("missing_courier"),
        F.col("order_key").isNull().alias("missing_order"),
    )
    return out.where(F.col("missing_courier") | F.col("missing_order"))
