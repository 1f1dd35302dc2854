"""Reports that check the warehouse's sources against each other and follow late changes.

Each job takes a Spark session and the folder of source tables.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions import casts as C
from tallyhouse.functions import json as J
from tallyhouse.functions.calendar import ts_lit
from tallyhouse.functions.money import MONEY, dec, money
from tallyhouse.operators.joins import lookup, table_sized
from tallyhouse.plans.delivery_jobs import good_deliveries
from tallyhouse.plans.document_jobs import invalid_documents, latest_documents
from tallyhouse.plans.jobs import new_pipeline
from tallyhouse.plans.marts import CLOSED, FEE_RATE, settlement_by_restaurant
from tallyhouse.plans.model import HISTORY_START, SECONDS_TS, bonus_lines
from tallyhouse.plans.refresh import LOAD_ORDER, TABLE_KEYS, WarehousePipeline
from tallyhouse.plans.typed import split_deliveries, split_named
from tallyhouse.session import read_table, settle

WIDE = "decimal(24,2)"


def _zero(col: Column | str) -> Column:
    return F.coalesce(col, F.lit(0)).cast(WIDE)


def _amount(doc: Column, path: str) -> Column:
    """A money field; missing, null and malformed values count as 0."""
    return _zero(C.decimal_value(doc, path, 14, 2)[0])


def _total(items: Column, amount) -> Column:
    """The sum of ``amount`` over the elements of a JSON array, 0 without any."""
    return F.coalesce(F.aggregate(items, F.lit(0).cast(WIDE), lambda total, x: (total + amount(x)).cast(WIDE)), F.lit(0).cast(WIDE))


def _line_amount(item: Column) -> Column:
    price, _ = C.decimal_value(item, "$.price", 14, 2)
    quantity, _ = C.int_value(item, "$.quantity")
    return _zero(price * quantity)


def order_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All versions of the documents that the orders dimension reads."""
    return read_table(spark, source_dir, "order_docs").where(F.col("update_ts") > ts_lit(HISTORY_START))


def settlement_report_by_restaurant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily settlement with one row per restaurant and day, whatever its name was."""
    p = new_pipeline(spark, source_dir, "settlement_by_restaurant")
    p.build(["fact_product_sales"])
    report = settlement_by_restaurant(p.table("fact_product_sales"), p.table("dim_orders"), p.table("dim_restaurants"))
    return p.wh.write("settlement_report_by_restaurant", report)


def waiting_times(deliveries: DataFrame) -> DataFrame:
    """Count, median and 90th percentile of ``seconds`` per restaurant and month.

    Equal waiting times are counted first, so that the sort of a busy group
    holds one row per second of waiting, not one per delivery.
    """
    keys = ["restaurant_key", "order_month"]
    counts = deliveries.groupBy(*keys, "seconds").agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy(*keys)
    upto = F.sum("n").over(group.orderBy("seconds").rowsBetween(Window.unboundedPreceding, 0))
    ranked = counts.select("*", upto.alias("upto"), F.sum("n").over(group).alias("all"))
    return ranked.groupBy(*keys).agg(
        F.sum("n").alias("deliveries"),
        F.min(F.when(F.col("upto") * 100 >= F.col("all") * 50, F.col("seconds"))).alias("median_seconds"),
        F.min(F.when(F.col("upto") * 100 >= F.col("all") * 90, F.col("seconds"))).alias("p90_seconds"),
    )


def delivery_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long customers of each restaurant wait for a delivery, by month of the order."""
    p = new_pipeline(spark, source_dir, "delivery_times")
    p.build(["dim_orders"])
    micros = [F.unix_micros(F.col(c).cast("timestamp")) for c in ("delivery_ts", "order_ts")]
    waited = micros[0] - micros[1]
    known = lookup(good_deliveries(spark, source_dir), p.table("dim_orders"), [("order_id", "order_key")], {"restaurant_key": "restaurant_key"})
    return waiting_times(
        known.select(
            "restaurant_key",
            F.trunc(F.to_date("order_ts"), "month").alias("order_month"),
            F.floor(waited / F.lit(1_000_000)).cast("long").alias("seconds"),
        )
    )


def late_dimension_repairs(spark: SparkSession, source_dir: str, known_before: dt.datetime = dt.datetime(2023, 1, 1)) -> DataFrame:
    """Orders whose user or restaurant version changes once late users and restaurants arrive.

    The first pass sees users and restaurants written before ``known_before``,
    the second all of them; both load the same warehouse.
    """
    full = new_pipeline(spark, source_dir, "late_dimensions")
    early = full.src
    for name in ("user_docs", "restaurant_docs"):
        early = early.with_table(name, full.src[name].where(F.col("update_ts") < ts_lit(known_before)))
    WarehousePipeline(full.wh, early, full.run_ts).build(["dim_orders"])
    looked_up = ["user_key", "restaurant_key", "restaurant_from"]
    before = full.table("dim_orders").select("order_key", *[F.col(c).alias(f"old_{c}") for c in looked_up])
    full.build(["dim_orders"])
    both = before.join(full.table("dim_orders"), "order_key")
    same = F.lit(True)
    for c in looked_up:
        same = same & F.col(f"old_{c}").eqNullSafe(F.col(c))
    return both.where(~same).select("order_key", *[x for c in looked_up for x in (f"old_{c}", c)])


def table_changes(before: DataFrame, after: DataFrame, keys: list[str] | None) -> DataFrame:
    """One row: how many rows of a table were added, changed and removed.

    Rows meet by ``keys``, nulls being equal.  Without keys whole rows are
    compared, and each copy counts.  Surrogate ids and change stamps don't count.
    """
    cols = [c for c in before.columns if c in (keys or []) or c not in ("id", "updated_ts")]
    others = F.struct(*[c for c in cols if c not in (keys or [])], F.lit(0))
    old = F.col("__old")
    both = before.select(*cols, F.lit(True).alias("__old")).unionByName(after.select(*cols, F.lit(False).alias("__old")))
    rows = both.groupBy(*(keys or cols)).agg(
        F.count_if(old).alias("n_old"), F.count_if(~old).alias("n_new"), F.max(F.when(old, others)).alias("was"), F.max(F.when(~old, others)).alias("is")
    )
    more = F.col("n_new") - F.col("n_old")
    differ = (F.col("n_old") > 0) & (F.col("n_new") > 0) & ~F.col("was").eqNullSafe(F.col("is"))
    counts = {"added": F.greatest(more, F.lit(0)), "changed": differ.cast("long"), "removed": F.greatest(-more, F.lit(0))}
    return rows.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(n) for n, c in counts.items()])


def refresh_changes(spark: SparkSession, source_dir: str, loaded_before: dt.datetime = dt.datetime(2023, 7, 1)) -> DataFrame:
    """What a refresh does to each table of a loaded warehouse when new order-system documents arrive.

    The first pass sees the documents written before ``loaded_before``, the
    second all of them.  Tables that the second pass didn't write aren't compared.
    """
    full = new_pipeline(spark, source_dir, "refresh_changes")
    early = full.src
    for name in ("restaurant_docs", "user_docs", "order_docs"):
        early = early.with_table(name, full.src[name].where(F.col("update_ts") < ts_lit(loaded_before)))
    WarehousePipeline(full.wh, early, full.run_ts).build()
    before = {name: full.wh.commit(name) for name in LOAD_ORDER}
    full.build()
    found = []
    for name in LOAD_ORDER:
        if full.wh.commit(name).version == before[name].version:
            counts = spark.range(1).select(*[F.lit(0).cast("long").alias(c) for c in ("added", "changed", "removed")])
        else:
            counts = table_changes(full.wh.as_of(before[name]), full.table(name), TABLE_KEYS.get(name))
        found.append(counts.select(F.lit(name).alias("table_name"), "added", "changed", "removed"))
    return reduce(DataFrame.unionByName, found)


def loyalty_statement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each loyalty member's closed orders, money paid, balance, rank and earned rank."""
    doc = J.parse(F.col("object_value"))
    orders = latest_documents(order_documents(spark, source_dir)).where(J.text(doc, "$.final_status") == F.lit(CLOSED))
    paid = orders.select(J.text(doc, "$.user.id").alias("user_key"), _amount(doc, "$.payment").alias("payment"))
    paid = paid.groupBy("user_key").agg(F.count(F.lit(1)).alias("closed_orders"), F.sum("payment").alias("paid_sum"))

    event = J.parse(F.col("event_value"))
    events = read_table(spark, source_dir, "bonus_outbox").where(F.col("event_type").isin("user_balance", "user_rank"))
    events = events.select(
        J.text(event, "$.user_id").try_cast("long").alias("id"),
        "event_type",
        F.struct("event_ts", F.col("id").alias("event_id"), "event_value").alias("at"),
        C.decimal_value(event, "$.balance", 14, 2)[0].alias("balance"),
        J.text(event, "$.rank_name").alias("rank_name"),
    )

    def latest(value: str, kind: str) -> Column:
        return F.max_by(value, F.when(F.col("event_type") == kind, F.col("at")))

    standing = events.groupBy("id").agg(latest("balance", "user_balance").alias("balance"), latest("rank_name", "user_rank").alias("current_rank"))

    rank = F.struct(F.col("min_payment_threshold").alias("least"), "id", "name")
    ranks = read_table(spark, source_dir, "bonus_ranks").where("min_payment_threshold is not null")
    ranks = ranks.agg(F.sort_array(F.collect_list(rank)).alias("ranks"))  # the handful of ranks is one fixed list
    members = read_table(spark, source_dir, "bonus_users").select("id", F.col("order_user_id").alias("user_key"))
    found = members.join(paid, "user_key", "left").join(standing, "id", "left")
    found = found.withColumns({"paid_sum": _zero("paid_sum"), "ranks": ranks.scalar()})
    reached = F.filter("ranks", lambda r: r["least"] <= F.col("paid_sum").cast("double"))
    return found.select(
        F.col("id").alias("loyalty_id"),
        "user_key",
        F.coalesce("closed_orders", F.lit(0)).cast("long").alias("closed_orders"),
        F.col("paid_sum").cast(MONEY).alias("paid_sum"),
        F.col("balance").cast(MONEY).alias("balance"),
        "current_rank",
        F.try_element_at(reached, F.lit(-1))["name"].alias("earned_rank"),
    )


def quarantine_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per bad record of every load, with the load's name and the reason."""
    loads = [
        ("ods_couriers", "courier_api", split_named, "$._id"),
        ("ods_restaurants", "restaurant_api", split_named, "$._id"),
        ("ods_deliveries", "delivery_api", split_deliveries, "$.delivery_id"),
    ]
    kinds = {"missing": "missing", "bad": "bad_value", "long": "too_long", "conflicting": "conflict"}
    kind = F.substring_index("reason", "_", 1)
    reason = F.when(F.col("reason") == "not_json", F.col("reason"))
    for prefix, name in kinds.items():
        reason = reason.when(kind == prefix, F.lit(name))
    staged = {"restaurant_docs": "stg_order_restaurants", "user_docs": "stg_order_users", "order_docs": "stg_order_orders"}
    load = F.coalesce(*[F.when(F.col("source") == source, F.lit(name)) for source, name in staged.items()])
    out = invalid_documents(spark, source_dir).select(load.alias("load"), F.col("object_id").alias("record_key"), "reason")
    for name, source, split, key in loads:
        _, bad = split(read_table(spark, source_dir, source), "body")
        record_key = J.text(J.parse(F.col("object_value")), key)
        out = out.unionByName(bad.select(F.lit(name).alias("load"), record_key.alias("record_key"), reason.alias("reason")))
    return out


def source_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose money differs between the order, loyalty and delivery systems."""
    doc, event = J.parse(F.col("object_value")), J.parse(F.col("event_value"))
    orders = latest_documents(order_documents(spark, source_dir)).select(
        F.col("object_id").alias("order_key"),
        F.lit(True).alias("known"),
        _amount(doc, "$.cost").alias("cost"),
        _amount(doc, "$.bonus_payment").alias("bonus"),
        _total(J.array(doc, "$.order_items"), _line_amount).alias("lines"),
    )
    events = read_table(spark, source_dir, "bonus_outbox").where(F.col("event_type") == "bonus_transaction")
    loyalty = events.select(
        J.text(event, "$.order_id").alias("order_key"),
        _total(J.array(event, "$.product_payments"), lambda p: _amount(p, "$.bonus_payment")).alias("paid"),
    )
    loyalty = loyalty.where(F.col("order_key").isNotNull()).groupBy("order_key").agg(F.sum("paid").alias("loyalty"))
    delivery = good_deliveries(spark, source_dir).groupBy(F.col("order_id").alias("order_key")).agg(F.sum("sum").alias("delivery"))
    both = orders.join(loyalty, "order_key", "full").join(delivery, "order_key", "full")

    def compare(name: str, ours: str, theirs: Column, applies: Column) -> Column:
        differs = applies & (F.col("known").isNull() | (F.col(ours) != theirs))
        return F.when(differs, F.struct(F.lit(name).alias("comparison"), F.col(ours).cast(MONEY).alias("order_amount"), theirs.cast(MONEY).alias("other_amount")))

    known = F.col("known").isNotNull()
    found = F.array(
        compare("lines", "cost", F.col("lines"), known),
        compare("loyalty", "bonus", _zero("loyalty"), known | F.col("loyalty").isNotNull()),
        compare("delivery", "cost", _zero("delivery"), F.col("delivery").isNotNull()),
    )
    return both.select("order_key", F.explode(F.array_compact(found)).alias("c")).select("order_key", "c.*")


def settlement_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """What restaurants are still owed, or owe, for months that changed after their close.

    A month closes at the first instant of the next one.  The settled side takes
    each order's newest document and the bonus events from before that instant,
    the current side the newest of all.
    """
    doc = J.parse(F.col("object_value"))
    date = C.text_timestamp(J.text(doc, "$.date"), SECONDS_TS)
    versions = settle(
        order_documents(spark, source_dir).select(
            F.col("object_id").alias("order_key"),
            F.struct("update_ts", "object_value").alias("version"),
            F.trunc(F.to_date(date), "month").alias("month"),
        )
    )
    months = versions.where(F.col("month").isNotNull()).select("order_key", F.col("month").alias("settlement_month")).distinct()
    close = F.add_months("settlement_month", 1).cast("timestamp_ntz")
    newest = F.max_by(F.struct("version", "month"), "version").alias("newest")
    settled = versions.join(months, "order_key").where(F.col("version.update_ts") < close).groupBy("order_key", "settlement_month").agg(newest)
    settled = settled.where(F.col("newest.month") == F.col("settlement_month")).withColumn("settled", F.lit(True))
    current = versions.groupBy("order_key").agg(newest).withColumn("settlement_month", F.col("newest.month")).withColumn("settled", F.lit(False))
    sides = settled.unionByName(current.where(F.col("settlement_month").isNotNull()))
    sides = sides.select("order_key", "settlement_month", "settled", F.col("newest.version.object_value").alias("object_value"))
    closed = sides.where(J.text(doc, "$.final_status") == F.lit(CLOSED))

    price, _ = C.decimal_value(F.col("item"), "$.price", 14, 2)
    quantity, _ = C.int_value(F.col("item"), "$.quantity")
    lines = closed.select(
        "order_key", "settlement_month", "settled", J.text(doc, "$.restaurant.id").alias("restaurant_id"), F.explode(J.array(doc, "$.order_items")).alias("item")
    ).select("*", J.text(F.col("item"), "$.id").alias("item_id"), (price * quantity).cast(MONEY).alias("total"))
    bonus = bonus_lines(read_table(spark, source_dir, "bonus_outbox"), "event_ts")
    matches = (F.col("order_key") == F.col("order_id")) & (F.col("item_id") == F.col("product_id")) & (~F.col("settled") | (F.col("event_ts") < close))
    sales = lines.drop("item").join(table_sized(bonus), matches, "left")

    def reward(side: Column) -> Column:
        total, paid = (F.coalesce(F.sum(F.when(side, F.col(c))), F.lit(0)).cast(WIDE) for c in ("total", "bonus_payment"))
        return money(total - dec(FEE_RATE, 3, 2) * total - paid)

    rewards = sales.groupBy("restaurant_id", "settlement_month").agg(
        reward(F.col("settled")).alias("settled_reward"), reward(~F.col("settled")).alias("current_reward")
    )
    return rewards.where("settled_reward <> current_reward").withColumn("correction", (F.col("current_reward") - F.col("settled_reward")).cast(MONEY))
