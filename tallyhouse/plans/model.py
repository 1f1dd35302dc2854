"""Model layer: dimensions and facts of the food-delivery star schema.

Dimensions read the order-system exports above their own update-time cursor
(every version of a document is a change), so no intermediate version is lost
between runs.  Type-1 dimensions keep only current values; type-2 dimensions
keep validity intervals.  Surrogate ids never change once given.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions import casts as C
from tallyhouse.functions import json as J
from tallyhouse.functions.calendar import parts, ts_lit
from tallyhouse.functions.money import MONEY
from tallyhouse.operators.dedup import latest_per_key
from tallyhouse.operators.incremental import incremental_window
from tallyhouse.operators.joins import lookup, point_in_time_join, table_sized
from tallyhouse.operators.keys import max_id, number_rows
from tallyhouse.operators.merge import scd1_changes
from tallyhouse.operators.scd2 import scd2_merge
from tallyhouse.plans.store import Warehouse

HISTORY_START = dt.datetime(2022, 1, 1)
HISTORY_END = dt.datetime(2100, 1, 1)
SECONDS_TS = C.TS_SECONDS_TEXT


def _window(wh: Warehouse, name: str, docs: DataFrame, start: dt.datetime = HISTORY_START):
    """The documents above a load's cursor, and their last time; on a first load without any, no rows."""
    rows, hi = incremental_window(docs, wh.cursor_ts(name, start), "update_ts")
    return (docs.limit(0) if hi is None else rows), hi


# -- users (type 1) ------------------------------------------------------------
def user_rows(docs: DataFrame) -> DataFrame:
    doc = J.parse(F.col("object_value"))
    return docs.select(
        F.col("object_id").alias("user_id"),
        "update_ts",
        "object_value",
        J.text(doc, "$.name").alias("user_name"),
        J.text(doc, "$.login").alias("user_login"),
    )


def load_dim_users(wh: Warehouse, user_docs: DataFrame) -> DataFrame | None:
    rows, hi = _window(wh, "dim_users", user_docs)
    if hi is None and wh.has("dim_users"):
        return wh.table("dim_users")
    latest = latest_per_key(user_rows(rows), ["user_id"], ["update_ts", "object_value"])
    batch = latest.select("user_id", "user_name", "user_login")
    return wh.upsert("dim_users", scd1_changes(wh.table("dim_users"), batch, ["user_id"]), ["user_id"], [], last_ts=hi)


# -- restaurants (type 2 on name) ----------------------------------------------
def load_dim_restaurants(wh: Warehouse, restaurant_docs: DataFrame) -> DataFrame | None:
    rows, hi = _window(wh, "dim_restaurants", restaurant_docs)
    if hi is None and wh.has("dim_restaurants"):
        return wh.table("dim_restaurants")
    doc = J.parse(F.col("object_value"))
    changes = rows.select(
        F.col("object_id").alias("restaurant_id"), "update_ts", "object_value", J.text(doc, "$.name").alias("restaurant_name")
    )
    merged = scd2_merge(
        wh.table("dim_restaurants"),
        changes,
        ["restaurant_id"],
        ["restaurant_name"],
        "update_ts",
        ["object_value"],
        ts_lit(HISTORY_START),
        ts_lit(HISTORY_END),
    )
    return wh.write("dim_restaurants", merged, last_ts=hi)


# -- timestamps ----------------------------------------------------------------
def order_dates(docs: DataFrame) -> DataFrame:
    """Distinct order creation times (JSON ``date``); missing or malformed dates give none."""
    doc = J.parse(F.col("object_value"))
    ts = C.text_timestamp(J.text(doc, "$.date"), SECONDS_TS)
    return docs.select(ts.alias("ts")).where(F.col("ts").isNotNull()).distinct()


def time_rows(ts_df: DataFrame) -> DataFrame:
    p = parts(F.col("ts"))
    return ts_df.select("id", "ts", *[p[k].alias(k) for k in ("year", "month", "day", "time", "date")])


def load_dim_timestamps(wh: Warehouse, order_docs: DataFrame) -> DataFrame | None:
    rows, hi = _window(wh, "dim_timestamps", order_docs)
    if hi is None and wh.has("dim_timestamps"):
        return wh.table("dim_timestamps")
    stored = wh.table("dim_timestamps")
    candidates = order_dates(rows)
    if stored is not None:
        candidates = candidates.join(stored.select("ts"), "ts", "left_anti")
    numbered = time_rows(number_rows(candidates, ["ts"], max_id(stored), "id"))
    table = numbered if stored is None else stored.unionByName(numbered)
    return wh.write("dim_timestamps", table, last_ts=hi)


# -- couriers (type 1) ---------------------------------------------------------
def load_dim_couriers(wh: Warehouse, ods_couriers: DataFrame) -> DataFrame:
    """Compare all couriers: load times can repeat or step back, so that they can't tell what changed."""
    batch = ods_couriers.select(F.col("object_id").alias("courier_key"), "name")
    hi = ods_couriers.agg(F.max("updated_ts")).first()[0]
    return wh.upsert("dim_couriers", scd1_changes(wh.table("dim_couriers"), batch, ["courier_key"]), ["courier_key"], [], last_ts=hi)


# -- products (type 2 per restaurant version) ----------------------------------
def menu_items(docs: DataFrame) -> DataFrame:
    """One row per menu element: dish id, name and price (number or quoted number).

    ``doc_no`` orders a restaurant's documents of one instant by their text, so
    that the text itself isn't repeated with every dish.
    """
    doc = J.parse(F.col("object_value"))
    docs = docs.withColumn("doc_no", F.dense_rank().over(Window.partitionBy("object_id", "update_ts").orderBy("object_value")))
    exploded = docs.select("object_id", "update_ts", "doc_no", F.posexplode(J.array(doc, "$.menu")).alias("pos", "item"))
    price, _ = C.decimal_value(F.col("item"), "$.price", 14, 2)
    return exploded.select(
        "object_id",
        "update_ts",
        "doc_no",
        "pos",
        J.text(F.col("item"), "$._id").alias("product_id"),
        J.text(F.col("item"), "$.name").alias("product_name"),
        price.cast(MONEY).alias("product_price"),
    )


def pass_ends_on(products: DataFrame, dim_restaurants: DataFrame) -> DataFrame:
    """End the products of restaurant versions that have ended since."""
    ends = dim_restaurants.select(
        F.col("restaurant_id").alias("restaurant_key"), F.col("active_from").alias("restaurant_from"), F.col("active_to").alias("__end")
    )
    joined = products.join(ends, ["restaurant_key", "restaurant_from"], "left")
    return joined.withColumn("active_to", F.least("active_to", "__end")).select(*products.columns)


def load_dim_products(wh: Warehouse, restaurant_docs: DataFrame, dim_restaurants: DataFrame) -> DataFrame | None:
    rows, hi = _window(wh, "dim_products", restaurant_docs)
    if hi is None and wh.has("dim_products"):
        return wh.table("dim_products")
    items = menu_items(rows)
    keyed = point_in_time_join(
        items,
        dim_restaurants,
        ("object_id", "restaurant_id"),
        "update_ts",
        {"restaurant_key": "restaurant_id", "restaurant_from": "active_from", "restaurant_to": "active_to"},
    ).where(F.col("restaurant_key").isNotNull())
    stored = wh.table("dim_products")
    merged = scd2_merge(
        None if stored is None else pass_ends_on(stored, dim_restaurants),
        keyed,
        ["restaurant_key", "restaurant_from", "product_id"],
        ["product_name", "product_price"],
        "update_ts",
        ["doc_no", "pos"],
        F.col("restaurant_from"),
        F.col("restaurant_to"),
    )
    cols = ["id", "restaurant_key", "restaurant_from", "product_id", "product_name", "product_price", "active_from", "active_to"]
    return wh.write("dim_products", merged.select(*cols), last_ts=hi)


# -- orders (type 1) -----------------------------------------------------------
def order_rows(docs: DataFrame) -> DataFrame:
    doc = J.parse(F.col("object_value"))
    return docs.select(
        F.col("object_id").alias("order_key"),
        "update_ts",
        "object_value",
        J.text(doc, "$.final_status").alias("order_status"),
        J.text(doc, "$.user.id").alias("user_ref"),
        J.text(doc, "$.restaurant.id").alias("restaurant_ref"),
        C.text_timestamp(J.text(doc, "$.date"), SECONDS_TS).alias("ts"),
    )


def orders_to_resolve(wh: Warehouse, refs: DataFrame, rows: DataFrame, dim_users: DataFrame, dim_restaurants: DataFrame) -> DataFrame:
    """The orders of new documents, and those that name a user or restaurant that is new or has changed since."""
    users, restaurants = wh.table_as_read_by("dim_orders", "dim_users"), wh.table_as_read_by("dim_orders", "dim_restaurants")
    if users is None or restaurants is None:
        return refs
    new_users = table_sized(dim_users.select("user_id").join(table_sized(users.select("user_id")), "user_id", "left_anti"))
    versions = [d.select("restaurant_id", "active_from", "active_to") for d in (dim_restaurants, restaurants)]
    moved = versions[0].subtract(versions[1]).unionByName(versions[1].subtract(versions[0])).select("restaurant_id")
    keys = rows.select(F.col("object_id").alias("order_key"))
    for changed, ref in ((new_users, "user_ref"), (moved, "restaurant_ref")):
        keys = keys.unionByName(refs.join(changed.toDF(ref), ref, "left_semi").select("order_key"))
    return refs.join(keys, "order_key", "left_semi")


def resolve_orders(refs: DataFrame, dim_users: DataFrame, dim_restaurants: DataFrame) -> DataFrame:
    """Resolve the user and the restaurant version that orders name; unknown ones give NULL."""
    with_user = lookup(refs, table_sized(dim_users), [("user_ref", "user_id")], {"user_key": "user_id"})
    with_rest = point_in_time_join(
        with_user,
        dim_restaurants,
        ("restaurant_ref", "restaurant_id"),
        "update_ts",
        {"restaurant_key": "restaurant_id", "restaurant_from": "active_from"},
    )
    return with_rest.select("order_key", "order_status", "user_key", "ts", "restaurant_key", "restaurant_from")


def load_dim_orders(wh: Warehouse, order_docs: DataFrame, dim_users: DataFrame, dim_restaurants: DataFrame) -> DataFrame:
    """Merge new document versions, each with its user and restaurant version.

    Users and restaurant versions can arrive after the orders that name them.
    ``dim_orders_refs`` keeps what an order's newest document refers to, so that
    such orders, and only they, are looked up again without reading documents.
    """
    rows, hi = _window(wh, "dim_orders", order_docs)
    if hi is None and wh.unchanged("dim_orders"):
        return wh.table("dim_orders")
    refs = wh.table("dim_orders_refs")
    if hi is not None or refs is None:
        latest = latest_per_key(order_rows(rows), ["order_key"], ["update_ts", "object_value"])
        refs = wh.upsert("dim_orders_refs", latest, ["order_key"], ["update_ts", "object_value"])
    todo = orders_to_resolve(wh, refs, rows, dim_users, dim_restaurants)
    batch = resolve_orders(todo, dim_users, dim_restaurants)
    return wh.upsert("dim_orders", scd1_changes(wh.table("dim_orders"), batch, ["order_key"]), ["order_key"], [], last_ts=hi)


# -- sales fact ----------------------------------------------------------------
def order_lines(docs: DataFrame) -> DataFrame:
    """One row per order_items element: item id, price as money, quantity as int."""
    doc = J.parse(F.col("object_value"))
    exploded = docs.select("object_id", "update_ts", F.explode(J.array(doc, "$.order_items")).alias("item"))
    price, _ = C.decimal_value(F.col("item"), "$.price", 14, 2)
    quantity, _ = C.int_value(F.col("item"), "$.quantity")
    return exploded.select(
        F.col("object_id").alias("order_key"),
        "update_ts",
        J.text(F.col("item"), "$.id").alias("item_id"),
        price.cast(MONEY).alias("price"),
        quantity.alias("quantity"),
    )


def bonus_lines(events: DataFrame, *carry: str) -> DataFrame:
    """One row per product payment of ``bonus_transaction`` events, with the event columns in ``carry``."""
    doc = J.parse(F.col("event_value"))
    tx = events.where(F.col("event_type") == "bonus_transaction").select(
        *carry, J.text(doc, "$.order_id").alias("order_id"), F.explode(J.array(doc, "$.product_payments")).alias("p")
    )
    pay, _ = C.decimal_value(F.col("p"), "$.bonus_payment", 14, 2)
    grant, _ = C.decimal_value(F.col("p"), "$.bonus_grant", 14, 2)
    return tx.select(
        *carry,
        "order_id",
        J.text(F.col("p"), "$.product_id").alias("product_id"),
        pay.cast(MONEY).alias("bonus_payment"),
        grant.cast(MONEY).alias("bonus_grant"),
    )


def build_product_sales(
    staged_orders: DataFrame, dim_orders: DataFrame, staged_events: DataFrame, dim_products: DataFrame
) -> DataFrame:
    """The sales fact, rebuilt in full: one row per order line (per bonus match)."""
    docs = staged_orders.join(table_sized(dim_orders.select(F.col("order_key").alias("object_id"))), "object_id", "left_semi")
    lines = order_lines(docs)
    orders = dim_orders.select("order_key", "restaurant_key", "restaurant_from")
    lines = lines.join(table_sized(orders), "order_key", "left")
    bonus = bonus_lines(staged_events)
    with_bonus = lines.join(
        table_sized(bonus), (lines["order_key"] == bonus["order_id"]) & (lines["item_id"] == bonus["product_id"]), "left"
    )
    products = dim_products.select(
        F.col("restaurant_key").alias("__rk"),
        F.col("restaurant_from").alias("__rf"),
        F.col("product_id").alias("__pid"),
        F.col("active_from").alias("product_from"),
        F.col("active_to").alias("__pto"),
    )
    cond = [
        with_bonus["restaurant_key"] == products["__rk"],
        with_bonus["restaurant_from"] == products["__rf"],
        with_bonus["item_id"] == products["__pid"],
        products["product_from"] <= with_bonus["update_ts"],
        with_bonus["update_ts"] < products["__pto"],
    ]
    joined = with_bonus.join(table_sized(products), cond, "left")
    zero = F.lit(0).cast(MONEY)
    return joined.select(
        "order_key",
        F.col("item_id").alias("product_key"),
        "product_from",
        F.col("quantity").alias("count"),
        "price",
        (F.col("price") * F.col("quantity")).cast(MONEY).alias("total_sum"),
        F.coalesce("bonus_payment", zero).alias("bonus_payment"),
        F.coalesce("bonus_grant", zero).alias("bonus_grant"),
    )


def load_fact_product_sales(
    wh: Warehouse, staged_orders: DataFrame, dim_orders: DataFrame, staged_events: DataFrame, dim_products: DataFrame
) -> DataFrame:
    return wh.write("fact_product_sales", build_product_sales(staged_orders, dim_orders, staged_events, dim_products))


# -- delivery fact -------------------------------------------------------------
def resolve_deliveries(deliveries: DataFrame, dim_couriers: DataFrame, dim_orders: DataFrame) -> DataFrame:
    """Resolve courier and order keys; a key unknown to its dimension gives NULL."""
    d = lookup(deliveries, dim_couriers, [("courier_id", "courier_key")], {"courier_key": "courier_key"})
    d = lookup(d, table_sized(dim_orders), [("order_id", "order_key")], {"order_key": "order_key"})
    return d.select(
        F.col("delivery_id").alias("delivery_key"), "courier_key", "order_key", "rate", "sum", "tip_sum"
    )


def deliveries_to_resolve(wh: Warehouse, ods_deliveries: DataFrame) -> DataFrame:
    """Typed deliveries that are new or have changed, and those whose courier or order was unknown so far."""
    before, fact = wh.table_as_read_by("fact_delivery", "ods_deliveries"), wh.table("fact_delivery")
    if before is None or fact is None:
        return ods_deliveries
    changed = ods_deliveries.subtract(before).select("delivery_id")
    pending = fact.where(F.col("courier_key").isNull() | F.col("order_key").isNull()).select(F.col("delivery_key").alias("delivery_id"))
    return ods_deliveries.join(changed.unionByName(pending), "delivery_id", "left_semi")


def load_fact_delivery(wh: Warehouse, ods_deliveries: DataFrame, dim_couriers: DataFrame, dim_orders: DataFrame) -> DataFrame:
    """Add new, changed and newly resolved deliveries, with their courier and order as known now."""
    batch = resolve_deliveries(deliveries_to_resolve(wh, ods_deliveries), dim_couriers, dim_orders)
    hi = ods_deliveries.agg(F.max("updated_ts")).first()[0]
    return wh.upsert("fact_delivery", scd1_changes(wh.table("fact_delivery"), batch, ["delivery_key"]), ["delivery_key"], [], last_ts=hi)
