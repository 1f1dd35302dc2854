"""Jobs that exercise the keyed merges and the star-schema joins on real inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.calendar import ts_lit

from tallyhouse.functions import json as J
from tallyhouse.operators import incremental as inc
from tallyhouse.operators.dedup import latest_per_key
from tallyhouse.operators.joins import point_in_time_join as as_of_join
from tallyhouse.operators.joins import table_sized
from tallyhouse.operators.merge import scd1_merge as type1_merge
from tallyhouse.operators.merge import snapshot_merge as merge_snapshot
from tallyhouse.operators.merge import upsert as upsert_rows
from tallyhouse.operators.scd2 import scd2_merge as type2_merge
from tallyhouse.plans.document_jobs import restaurant_listing_pairs, latest_documents
from tallyhouse.plans.jobs import STAGING_CAPS, new_pipeline
from tallyhouse.plans.marts import courier_ledger, ledger_checks as ledger_constraint_checks
from tallyhouse.plans.model import HISTORY_END, HISTORY_START, bonus_lines, order_lines
from tallyhouse.plans.staging import DOC_SOURCES, ID_SOURCES
from tallyhouse.session import read_table

SPLIT_AT = dt.datetime(2023, 1, 1)


def _users(docs: DataFrame) -> DataFrame:
    doc = J.parse(F.col("object_value"))
    return docs.select(
        F.col("object_id").alias("user_key"),
        "update_ts",
        "object_value",
        J.text(doc, "$.name").alias("name"),
        J.text(doc, "$.login").alias("login"),
    )


def upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users as of 2023 updated by the newest rows from 2023 on."""
    users = _users(read_table(spark, source_dir, "user_docs"))
    before = users.where(F.col("update_ts") < ts_lit(SPLIT_AT))
    after = users.where(F.col("update_ts") >= ts_lit(SPLIT_AT))
    target = latest_per_key(before, ["user_key"], ["update_ts", "object_value"]).select("user_key", "name", "login", "update_ts")
    batch = latest_per_key(after, ["user_key"], ["update_ts", "object_value"]).select("user_key", "name", "login", "update_ts")
    return upsert_rows(target, batch, ["user_key"])


def scd1_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Two batches of users merged as a type-1 table with stable ids."""
    users = _users(read_table(spark, source_dir, "user_docs"))
    b1 = latest_per_key(users.where(F.col("update_ts") < ts_lit(SPLIT_AT)), ["user_key"], ["update_ts", "object_value"])
    b2 = latest_per_key(users.where(F.col("update_ts") >= ts_lit(SPLIT_AT)), ["user_key"], ["update_ts", "object_value"])
    t1 = type1_merge(None, b1.select("user_key", "name", "login"), ["user_key"])
    t2 = type1_merge(t1, b2.select("user_key", "name", "login"), ["user_key"])
    return t2.select("user_key", "id", "name", "login")


def scd2_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Name and login history of every user as type-2 versions."""
    users = _users(read_table(spark, source_dir, "user_docs"))
    merged = type2_merge(
        None, users, ["user_key"], ["name", "login"], "update_ts", ["object_value"], ts_lit(HISTORY_START), ts_lit(HISTORY_END)
    )
    return merged.select("id", "user_key", "name", "login", "active_from", "active_to")


def snapshot_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Restaurant names from the order system as of 2023, then the service listing of 2024."""
    docs = read_table(spark, source_dir, "restaurant_docs").where(F.col("update_ts") < ts_lit(SPLIT_AT))
    first = latest_documents(docs).select("object_id", J.text(J.parse(F.col("object_value")), "$.name").alias("name"))
    second = restaurant_listing_pairs(spark, source_dir)
    t1 = merge_snapshot(None, first, ["object_id"], ["name"], SPLIT_AT, id_col=None)
    t2 = merge_snapshot(t1, second, ["object_id"], ["name"], dt.datetime(2024, 1, 1), id_col=None)
    return t2.select("object_id", "name", "updated_ts")


def composite_left_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines of each order's newest document with their bonus payment lines."""
    lines = order_lines(latest_documents(read_table(spark, source_dir, "order_docs")))
    bonus = bonus_lines(read_table(spark, source_dir, "bonus_outbox"))
    cond = (lines["order_key"] == bonus["order_id"]) & (lines["item_id"] == bonus["product_id"])
    return lines.join(table_sized(bonus), cond, "left").select("order_key", "item_id", "quantity", "bonus_payment", "bonus_grant")


def point_in_time_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order with the restaurant version valid at its document's update time."""
    p = new_pipeline(spark, source_dir, "point_in_time_join")
    p.build(["dim_restaurants"])
    latest = latest_documents(read_table(spark, source_dir, "order_docs"))
    orders = latest.select(
        F.col("object_id").alias("order_key"), J.text(J.parse(F.col("object_value")), "$.restaurant.id").alias("restaurant_id"), "update_ts"
    )
    return as_of_join(
        orders,
        p.table("dim_restaurants"),
        ("restaurant_id", "restaurant_id"),
        "update_ts",
        {"restaurant_from": "active_from", "restaurant_name": "restaurant_name"},
    ).select("order_key", "restaurant_id", "update_ts", "restaurant_from", "restaurant_name")


def star_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines of closed orders with their date and restaurant version."""
    p = new_pipeline(spark, source_dir, "star_join")
    p.build(["fact_product_sales", "dim_timestamps"])
    sales = p.table("fact_product_sales")
    orders = p.table("dim_orders")
    times = p.table("dim_timestamps").select(F.col("ts").alias("__ts"), F.col("date").alias("settlement_date"))
    rests = p.table("dim_restaurants").select(
        F.col("restaurant_id").alias("__rid"), F.col("active_from").alias("__rfrom"), "restaurant_name"
    )
    closed = orders.select("order_key", "order_status", "ts", "restaurant_key", "restaurant_from")
    j = sales.join(table_sized(closed), (sales["order_key"] == closed["order_key"]) & (closed["order_status"] == F.lit("CLOSED")), "inner").drop(closed["order_key"])
    j = j.join(table_sized(times), j["ts"] == times["__ts"], "inner")
    j = j.join(rests, (j["restaurant_key"] == rests["__rid"]) & (j["restaurant_from"] == rests["__rfrom"]), "left")
    return j.select(
        "order_key", "product_key", "count", "total_sum", "bonus_payment", "restaurant_key", "restaurant_from", "restaurant_name", "settlement_date"
    )


def orphan_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines that match no product version, with the reason."""
    p = new_pipeline(spark, source_dir, "orphan_sales_lines")
    p.build(["fact_product_sales"])
    sales = p.table("fact_product_sales").where(F.col("product_from").isNull())
    orders = p.table("dim_orders").select(F.col("order_key").alias("__ok"), "order_status", "restaurant_key")
    j = sales.join(table_sized(orders), sales["order_key"] == orders["__ok"], "left")
    reason = F.when(F.col("restaurant_key").isNull(), F.lit("no_restaurant_version")).otherwise(F.lit("no_product_version"))
    return j.select("order_key", "product_key", "order_status", reason.alias("reason"))


def ledger_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Constraint violations of the courier ledger computed from the sources."""
    p = new_pipeline(spark, source_dir, "ledger_checks")
    p.build(["fact_delivery"])
    ledger = courier_ledger(p.table("fact_delivery"), p.table("dim_couriers"), p.table("dim_orders"))
    return ledger_constraint_checks(ledger, p.table("dim_couriers"))


def extract_by_id(spark: SparkSession, source_dir: str, cursor: int = -1, cap: int = 10_000) -> DataFrame:
    """The next outbox batch above an id cursor."""
    outbox = read_table(spark, source_dir, "bonus_outbox").select("id", "event_ts", "event_type", "event_value")
    return inc.extract_by_id(outbox, cursor, cap, "id")


def advance_watermark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cursor table after every staging load has caught up in batches."""
    names = [*ID_SOURCES, *DOC_SOURCES]
    p = new_pipeline(spark, source_dir, "advance_watermark", caps=STAGING_CAPS)
    p.build(names)
    return p.wh.cursors().where(F.col("workflow_key").isin(*names))
