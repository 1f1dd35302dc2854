"""Typed layer: strict columns from raw delivery-service records.

Records are parsed once, every field is cast strictly, and a record that
breaks a rule of the typed table (missing field, failed cast, id longer than
24 characters, or a key carried by two different records) goes to a
quarantine table with its reason instead of failing the load.  Good records
are merged as a snapshot: only new or changed rows take the run time, and rows
missing from a snapshot stay.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import casts as C
from tallyhouse.functions import json as J
from tallyhouse.operators.constraints import row_violations
from tallyhouse.operators.merge import snapshot_merge
from tallyhouse.plans.store import Warehouse
from tallyhouse.session import settle

MAX_ID_LENGTH = 24

DELIVERY_FIELDS = ["order_id", "order_ts", "delivery_id", "courier_id", "address", "delivery_ts", "rate", "sum", "tip_sum"]
DELIVERY_TEXT = ["order_id", "delivery_id", "courier_id", "address"]
DELIVERY_IDS = ["order_id", "delivery_id", "courier_id"]
DELIVERY_TIMES = ["order_ts", "delivery_ts"]
DELIVERY_MONEY = ["sum", "tip_sum"]


def _first_reason(checks: list[tuple[Column, str]]) -> Column:
    expr = None
    for cond, reason in checks:
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def typed_deliveries(raw: DataFrame, body_col: str = "object_value") -> DataFrame:
    """Parse delivery records: the nine typed fields plus ``*_ok`` flags.

    ``*_ok`` is NULL for a missing or null field, False for a failed cast.
    """
    doc = J.parse(F.col(body_col))
    cols = [F.col("*"), J.is_object(doc).alias("__is_object")]
    for f in DELIVERY_TEXT:
        value = J.text(doc, f"$.{f}")
        cols += [value.alias(f), F.when(value.isNotNull(), F.lit(True)).alias(f"{f}_ok")]
    for f in DELIVERY_TIMES:
        value, ok = C.timestamp_value(doc, f"$.{f}")
        cols += [value.alias(f), ok.alias(f"{f}_ok")]
    rate, rate_ok = C.int_value(doc, "$.rate")
    cols += [rate.alias("rate"), rate_ok.alias("rate_ok")]
    for f in DELIVERY_MONEY:
        value, ok = C.decimal_value(doc, f"$.{f}", 17, 2)
        cols += [value.alias(f), ok.alias(f"{f}_ok")]
    return raw.select(*cols)


def delivery_reason() -> Column:
    """The first rule a typed delivery record breaks, or NULL for a good record."""
    checks: list[tuple[Column, str]] = [(~F.col("__is_object"), "not_json")]
    checks += [(F.col(f"{f}_ok").isNull(), f"missing_{f}") for f in DELIVERY_FIELDS]
    checks += [(~F.col(f"{f}_ok"), f"bad_{f}") for f in DELIVERY_FIELDS]
    checks += [(F.length(f) > MAX_ID_LENGTH, f"long_{f}") for f in DELIVERY_IDS]
    return _first_reason(checks)


def split_deliveries(raw: DataFrame, body_col: str = "object_value") -> tuple[DataFrame, DataFrame]:
    """(good typed deliveries, one row per delivery_id; quarantined records).

    Exact repeats count once.  A delivery_id with two different good records
    is quarantined in all of its records.
    """
    typed = typed_deliveries(raw, body_col).withColumn("reason", delivery_reason())
    return _split(typed, ["delivery_id"], DELIVERY_FIELDS, body_col)


def _split(typed: DataFrame, key_cols: list[str], value_cols: list[str], body_col: str) -> tuple[DataFrame, DataFrame]:
    # Both halves read the typed fields; parsing again in each, and in its filter, costs several times as much.
    typed = settle(typed)
    ok = typed.where(F.col("reason").isNull())
    distinct_good = ok.select(*value_cols).distinct()
    conflicted = distinct_good.groupBy(*key_cols).count().where("count > 1").select(*key_cols)
    good = distinct_good.join(conflicted, key_cols, "left_anti")
    clash = ok.join(conflicted, key_cols, "left_semi").withColumn("reason", F.lit("conflicting_records"))
    bad = typed.where(F.col("reason").isNotNull()).unionByName(clash)
    keep = [c for c in ("id", "rec_no") if c in typed.columns]
    quarantine = bad.select(*keep, F.col(body_col).alias("object_value"), "reason")
    return good, quarantine


def split_named(raw: DataFrame, body_col: str = "object_value") -> tuple[DataFrame, DataFrame]:
    """(good ``(object_id, name)`` pairs, quarantined records) of a courier or
    restaurant listing.  Text is kept exactly: case, spaces and Unicode."""
    doc = J.parse(F.col(body_col))
    typed = raw.select(
        "*",
        J.is_object(doc).alias("__is_object"),
        J.text(doc, "$._id").alias("object_id"),
        J.text(doc, "$.name").alias("name"),
    )
    reason = _first_reason(
        [
            (~F.col("__is_object"), "not_json"),
            (F.col("object_id").isNull(), "missing__id"),
            (F.col("name").isNull(), "missing_name"),
            (F.length("object_id") > MAX_ID_LENGTH, "long__id"),
        ]
    )
    return _split(typed.withColumn("reason", reason), ["object_id"], ["object_id", "name"], body_col)


def load_named(wh: Warehouse, name: str, raw: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Merge a typed (object_id, name) snapshot and write its quarantine."""
    good, quarantine = split_named(raw)
    wh.write(f"{name}_quarantine", quarantine)
    merged = snapshot_merge(wh.table(name), good, ["object_id"], ["name"], run_ts)
    return wh.write(name, merged.select("id", "object_id", "name", "updated_ts"))


def delivery_checks(raw: DataFrame, body_col: str = "object_value") -> DataFrame:
    """Constraint violations of a raw delivery snapshot, one row per constraint.

    Exact repeated records count once.  ``unique_delivery_id`` counts
    delivery_ids carried by two or more different records.
    """
    distinct_raw = raw.select(body_col).distinct()
    typed = typed_deliveries(distinct_raw, body_col)
    rules: dict[str, Column] = {}
    for f in DELIVERY_FIELDS:
        rules[f"not_null_{f}"] = F.col(f"{f}_ok").isNull()
    for f in ["order_ts", "delivery_ts", "rate", "sum", "tip_sum"]:
        rules[f"cast_{f}"] = ~F.col(f"{f}_ok")
    for f in DELIVERY_IDS:
        rules[f"max_length_{f}"] = F.length(f) > MAX_ID_LENGTH
    counts = row_violations(typed, rules)
    dup = (
        typed.where(F.col("delivery_id").isNotNull())
        .groupBy("delivery_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.count_if(F.col("n") > 1).cast("long").alias("violations"))
        .select(F.lit("unique_delivery_id").alias("constraint"), "violations")
    )
    return counts.unionByName(dup)


def load_deliveries(wh: Warehouse, raw: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Type, check and merge the delivery snapshot; bad records are quarantined."""
    good, quarantine = split_deliveries(raw)
    wh.write("ods_deliveries_quarantine", quarantine)
    values = [f for f in DELIVERY_FIELDS if f != "delivery_id"]
    merged = snapshot_merge(wh.table("ods_deliveries"), good, ["delivery_id"], values, run_ts)
    cols = ["id", *DELIVERY_FIELDS, "updated_ts"]
    return wh.write("ods_deliveries", merged.select(*cols))
