"""Runnable jobs: each takes a Spark session and the folder of source tables.

Warehouse jobs build the tables they need into a fresh warehouse under the
session's ``spark.checkpoint.dir`` and return the finished table.  Operator
jobs apply one operator to the source tables and return its result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.refresh import LOAD_ORDER, WarehousePipeline
from tallyhouse.plans.store import Warehouse
from tallyhouse.plans import staging
from tallyhouse.session import scratch_root
from tallyhouse.sources.tables import SourceTables

# Batch sizes the staging loads use when run on their own.
STAGING_CAPS = {
    "stg_bonus_ranks": staging.RANKS_BATCH,
    "stg_bonus_users": staging.BONUS_USERS_BATCH,
    "stg_bonus_events": staging.EVENTS_BATCH,
    "stg_order_restaurants": staging.DOCS_BATCH,
    "stg_order_users": staging.DOCS_BATCH,
    "stg_order_orders": staging.DOCS_BATCH,
}


def new_pipeline(spark: SparkSession, source_dir: str, label: str, run_ts: dt.datetime | None = None, caps=None) -> WarehousePipeline:
    wh = Warehouse(spark, scratch_root(spark, label))
    return WarehousePipeline(wh, SourceTables(spark, source_dir), run_ts, caps)


def build_table(spark: SparkSession, source_dir: str, name: str, caps=None) -> DataFrame:
    """Build ``name`` and everything it needs into a fresh warehouse; return it."""
    p = new_pipeline(spark, source_dir, name, caps=caps)
    p.build([name])
    return p.table(name)


def stg_bonus_ranks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage loyalty ranks by id cursor, 10 per run, until caught up."""
    return build_table(spark, source_dir, "stg_bonus_ranks", caps=STAGING_CAPS)


def stg_bonus_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the loyalty-to-order user map by id cursor, 1,000 per run."""
    return build_table(spark, source_dir, "stg_bonus_users", caps=STAGING_CAPS)


def stg_bonus_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the loyalty outbox by id cursor, 10,000 events per run."""
    return build_table(spark, source_dir, "stg_bonus_events", caps=STAGING_CAPS)


def stg_order_restaurants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage restaurant documents by update-time cursor; newest version per document."""
    return build_table(spark, source_dir, "stg_order_restaurants", caps=STAGING_CAPS)


def stg_order_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage user documents by update-time cursor; newest version per document."""
    return build_table(spark, source_dir, "stg_order_users", caps=STAGING_CAPS)


def stg_order_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage order documents by update-time cursor; newest version per document."""
    return build_table(spark, source_dir, "stg_order_orders", caps=STAGING_CAPS)


def stg_delivery_couriers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the raw courier table with the paged service listing."""
    return build_table(spark, source_dir, "stg_delivery_couriers", caps=STAGING_CAPS)


def stg_delivery_restaurants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the raw service restaurant table with the paged listing."""
    return build_table(spark, source_dir, "stg_delivery_restaurants", caps=STAGING_CAPS)


def stg_delivery_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the raw delivery table with the paged listing."""
    return build_table(spark, source_dir, "stg_delivery_deliveries", caps=STAGING_CAPS)


def ods_couriers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed couriers with change stamps; bad records quarantined."""
    return build_table(spark, source_dir, "ods_couriers")


def ods_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed deliveries with change stamps; bad records quarantined."""
    return build_table(spark, source_dir, "ods_deliveries")


def ods_restaurants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed service restaurants with change stamps; bad records quarantined."""
    return build_table(spark, source_dir, "ods_restaurants")


def dim_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-1 user dimension with stable ids."""
    return build_table(spark, source_dir, "dim_users")


def dim_restaurants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-2 restaurant name history."""
    return build_table(spark, source_dir, "dim_restaurants")


def dim_timestamps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Time dimension of order creation times."""
    return build_table(spark, source_dir, "dim_timestamps")


def dim_couriers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-1 courier dimension with stable ids."""
    return build_table(spark, source_dir, "dim_couriers")


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-2 dish name and price history per restaurant version."""
    return build_table(spark, source_dir, "dim_products")


def dim_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-1 order dimension: status, user, time and restaurant version."""
    return build_table(spark, source_dir, "dim_orders")


def fact_product_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales fact: one row per order line and bonus match."""
    return build_table(spark, source_dir, "fact_product_sales")


def fact_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery fact with resolved courier and order keys."""
    return build_table(spark, source_dir, "fact_delivery")


def settlement_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily settlement per restaurant version."""
    return build_table(spark, source_dir, "settlement_report")


def courier_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly courier payout ledger."""
    return build_table(spark, source_dir, "courier_ledger")


def warehouse_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """One full pass of every load into a fresh warehouse: ``(table_name, row_count)``."""
    p = new_pipeline(spark, source_dir, "refresh")
    p.build(LOAD_ORDER)
    return p.row_counts()
