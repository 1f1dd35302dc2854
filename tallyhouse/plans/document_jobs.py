"""Jobs over the order-system document exports (JSON document per row)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.calendar import ts_lit

from tallyhouse.functions import casts as C
from tallyhouse.functions import json as J
from tallyhouse.functions.money import MONEY, fee
from tallyhouse.operators.dedup import distinct_values as distinct_rows
from tallyhouse.operators.dedup import latest_per_key
from tallyhouse.operators import incremental as inc
from tallyhouse.operators.merge import changed_rows as subtract_rows
from tallyhouse.plans.document_rules import bad_documents
from tallyhouse.plans.model import SECONDS_TS, order_dates
from tallyhouse.plans.store import Warehouse
from tallyhouse.session import read_table, scratch_root

DOC_COLS = ["object_id", "update_ts", "object_value"]


def latest_documents(docs: DataFrame) -> DataFrame:
    """Each document's newest row: greatest update_ts, ties by greatest text."""
    return latest_per_key(docs.select(*DOC_COLS), ["object_id"], ["update_ts", "object_value"])


def project_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """User documents as typed columns; malformed JSON or a bad time fails the job."""
    docs = read_table(spark, source_dir, "user_docs")
    doc = J.parse(F.col("object_value"), strict=True)
    raw_ts = J.text(doc, "$.update_ts")
    parsed = C.text_timestamp(raw_ts, SECONDS_TS)
    checked_ts = F.when(raw_ts.isNotNull() & parsed.isNull(), F.raise_error(F.concat(F.lit("bad update_ts: "), raw_ts))).otherwise(parsed)
    return docs.select(
        "object_id",
        "update_ts",
        F.when(~J.is_object(doc), F.raise_error(F.lit("document is not a JSON object"))).otherwise(J.text(doc, "$.name")).alias("name"),
        J.text(doc, "$.login").alias("login"),
        checked_ts.cast("timestamp_ntz").alias("doc_update_ts"),
    )


def explode_json_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per menu element of every restaurant document."""
    docs = read_table(spark, source_dir, "restaurant_docs")
    doc = J.parse(F.col("object_value"))
    items = docs.select("object_id", "update_ts", F.explode(J.array(doc, "$.menu")).alias("item"))
    price, _ = C.decimal_value(F.col("item"), "$.price", 14, 2)
    return items.select(
        "object_id",
        "update_ts",
        J.text(F.col("item"), "$._id").alias("dish_id"),
        J.text(F.col("item"), "$.name").alias("dish_name"),
        price.cast(MONEY).alias("price"),
    )


def filter_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Closed order versions written in the first quarter of 2023."""
    docs = read_table(spark, source_dir, "order_docs")
    status = J.text(J.parse(F.col("object_value")), "$.final_status")
    return docs.where(
        (F.col("update_ts") >= ts_lit(dt.datetime(2023, 1, 1)))
        & (F.col("update_ts") < ts_lit(dt.datetime(2023, 4, 1)))
        & (status == F.lit("CLOSED"))
    ).select(*DOC_COLS)


def literal_number(text_col: Column, key: str, doc: Column) -> Column:
    """A top-level numeric field as written (``105.00`` stays ``105.00``).

    The parsed value loses trailing zeros, so the digits are taken from the
    document text, after all other strings and everything nested (to eight levels)
    are cut out of it, and kept only when they parse to the same value as the
    field itself; a quoted value is returned without its quotes.
    """
    # Whole strings are read from left to right, so that no match begins at a closing quote.
    flat = F.regexp_replace(text_col, rf'("{key}"\s*:)|"[^"\\]*+(?:\\.[^"\\]*+)*+"', "$1")
    flat = F.regexp_replace(flat, r"^\s*\{|\}\s*$", "")
    for _ in range(8):
        flat = F.regexp_replace(flat, r"\{[^{}\[\]]*\}|\[[^{}\[\]]*\]", "0")
    digits = F.regexp_extract(flat, f'(?s).*"{key}"\\s*:\\s*(-?[0-9][0-9.eE+-]*)', 1)
    path = f"$.{key}"
    kind = J.variant_type(doc, path)
    as_text = J.text(doc, path)
    same = digits.try_cast("decimal(38,10)") == F.try_variant_get(doc, path, "decimal(38,10)")
    numeric = kind.startswith("DECIMAL") | kind.isin(*J.INTEGRAL_VARIANT_TYPES) | kind.isin("DOUBLE", "FLOAT")
    return F.when(numeric & (digits != "") & F.coalesce(same, F.lit(False)), digits).otherwise(as_text)


def json_path(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top-level and nested order fields as exact text."""
    docs = read_table(spark, source_dir, "order_docs")
    doc = J.parse(F.col("object_value"))
    return docs.select(
        "object_id",
        "update_ts",
        J.text(doc, "$.user.id").alias("user_id"),
        J.text(doc, "$.restaurant.id").alias("restaurant_id"),
        J.text(doc, "$.final_status").alias("final_status"),
        J.text(doc, "$.date").alias("order_date"),
        literal_number(F.col("object_value"), "cost", doc).alias("cost"),
    )


def to_document_envelope(spark: SparkSession, source_dir: str) -> DataFrame:
    """Canonical envelope: the document re-serialised with keys sorted at every depth.

    VARIANT stores object keys sorted and writes non-ASCII text as itself, so
    two documents equal as values get the same text.
    """
    docs = read_table(spark, source_dir, "order_docs")
    canonical = J.parse(F.col("object_value")).cast("string")
    return docs.select("object_id", canonical.alias("object_value"), "update_ts")


def distinct_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct order export row once."""
    return distinct_rows(read_table(spark, source_dir, "order_docs").select("object_id", "update_ts", "object_value"))


def first_n_by_cursor(spark: SparkSession, source_dir: str, n: int = 1000) -> DataFrame:
    """The n earliest order document versions."""
    docs = read_table(spark, source_dir, "order_docs").select("object_id", "update_ts", "object_value")
    return inc.first_n_by_cursor(docs, ["update_ts", "object_id", "object_value"], n)


def extract_by_timestamp(
    spark: SparkSession, source_dir: str, cursor: dt.datetime = dt.datetime(2022, 1, 1), cap: int = 10_000
) -> DataFrame:
    """The next batch of order documents above a time cursor, ties kept together."""
    docs = read_table(spark, source_dir, "order_docs").select("object_id", "update_ts", "object_value")
    return inc.extract_by_timestamp(docs, cursor, cap, "update_ts")


def incremental_window(spark: SparkSession, source_dir: str, lo: dt.datetime | None = dt.datetime(2023, 7, 1)) -> DataFrame:
    """Order document rows in ``(lo, hi]`` with ``hi`` fixed before reading."""
    docs = read_table(spark, source_dir, "order_docs").select("object_id", "update_ts", "object_value")
    rows, hi = inc.incremental_window(docs, lo, "update_ts")
    return rows.withColumn("window_hi", ts_lit(hi))


def high_water_mark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest order document time, latest outbox id and time, last listing position."""
    cols = ["orders_max_update_ts", "outbox_max_id", "outbox_max_event_ts", "deliveries_max_rec_no"]
    types = {"orders_max_update_ts": "timestamp_ntz", "outbox_max_id": "bigint", "outbox_max_event_ts": "timestamp_ntz", "deliveries_max_rec_no": "bigint"}

    def one(df: DataFrame, values: dict[str, Column]) -> DataFrame:
        return df.agg(*[(values[c] if c in values else F.lit(None)).cast(types[c]).alias(c) for c in cols])

    orders = one(read_table(spark, source_dir, "order_docs"), {"orders_max_update_ts": F.max("update_ts")})
    outbox = one(read_table(spark, source_dir, "bonus_outbox"), {"outbox_max_id": F.max("id"), "outbox_max_event_ts": F.max("event_ts")})
    listing = one(read_table(spark, source_dir, "delivery_api"), {"deliveries_max_rec_no": F.max("rec_no")})
    return orders.unionByName(outbox).unionByName(listing).agg(*[F.max(c).alias(c) for c in cols])


def _line_value(item: Column) -> Column:
    price, _ = C.decimal_value(item, "$.price", 14, 2)
    quantity, _ = C.int_value(item, "$.quantity")
    return F.coalesce((price * quantity).cast("decimal(24,2)"), F.lit(0).cast("decimal(24,2)"))


def grouped_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, item value and largest cost per restaurant, day and final status."""
    latest = latest_documents(read_table(spark, source_dir, "order_docs"))
    doc = J.parse(F.col("object_value"))
    items = F.coalesce(J.array(doc, "$.order_items"), F.array().cast("array<variant>"))
    cost, _ = C.decimal_value(doc, "$.cost", 14, 2)
    per_order = latest.select(
        J.text(doc, "$.restaurant.id").alias("restaurant_id"),
        F.to_date(C.text_timestamp(J.text(doc, "$.date"))).alias("order_date"),
        J.text(doc, "$.final_status").alias("final_status"),
        F.aggregate(items, F.lit(0).cast("decimal(24,2)"), lambda acc, x: (acc + _line_value(x)).cast("decimal(24,2)")).alias("items_value"),
        cost.cast(MONEY).alias("cost"),
    )
    return per_order.groupBy("restaurant_id", "order_date", "final_status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("items_value").cast("decimal(24,2)").alias("items_total"),
        F.max("cost").alias("max_cost"),
    )


def money_math(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order line: total, 25% fee rounded half away from zero, remainder."""
    docs = read_table(spark, source_dir, "order_docs")
    doc = J.parse(F.col("object_value"))
    items = docs.select("object_id", "update_ts", F.explode(J.array(doc, "$.order_items")).alias("item"))
    price, _ = C.decimal_value(F.col("item"), "$.price", 14, 2)
    quantity, _ = C.int_value(F.col("item"), "$.quantity")
    lines = items.select(
        "object_id",
        "update_ts",
        J.text(F.col("item"), "$.id").alias("item_id"),
        price.cast(MONEY).alias("price"),
        quantity.alias("quantity"),
    )
    total = (F.col("price") * F.col("quantity")).cast(MONEY)
    return lines.select(
        "*",
        total.alias("line_total"),
        fee(total).alias("fee"),
        (total - fee(total)).cast(MONEY).alias("net"),
    )


def new_rows_only(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order creation times not present among those stored before 2023."""
    docs = read_table(spark, source_dir, "order_docs")
    stored = order_dates(docs.where(F.col("update_ts") < ts_lit(dt.datetime(2023, 1, 1))))
    return order_dates(docs).join(stored, "ts", "left_anti")


def changed_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Service restaurant pairs that differ from the order system's current ones."""
    listing = read_table(spark, source_dir, "restaurant_api")
    doc = J.parse(F.col("body"))
    snapshot = listing.select(J.text(doc, "$._id").alias("object_id"), J.text(doc, "$.name").alias("name"))
    latest = latest_documents(read_table(spark, source_dir, "restaurant_docs"))
    stored = latest.select("object_id", J.text(J.parse(F.col("object_value")), "$.name").alias("name"))
    return subtract_rows(snapshot, stored, ["object_id", "name"])


INVALID_SOURCES = ("restaurant_docs", "user_docs", "order_docs")


def invalid_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Document rows that cannot be staged or typed, with the first reason, written to a table of their own."""
    out = None
    for source in INVALID_SOURCES:
        bad = bad_documents(read_table(spark, source_dir, source), source)
        rows = bad.select(F.lit(source).alias("source"), "object_id", "update_ts", "reason")
        out = rows if out is None else out.unionByName(rows)
    return Warehouse(spark, scratch_root(spark, "invalid_documents")).write("document_quarantine", out)


def restaurant_listing_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Service restaurants as distinct (object_id, name) pairs; an id listed
    with two different names (NULL counting as a name) is left out."""
    listing = read_table(spark, source_dir, "restaurant_api")
    doc = J.parse(F.col("body"))
    pairs = listing.select(J.text(doc, "$._id").alias("object_id"), J.text(doc, "$.name").alias("name")).distinct()
    clashing = pairs.groupBy("object_id").count().where("count > 1").select("object_id")
    return pairs.join(clashing, pairs["object_id"].eqNullSafe(clashing["object_id"]), "left_anti")
