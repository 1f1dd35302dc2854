"""Rows that arrive late, repeated run times and empty sources.  All rows are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from tallyhouse.functions import json as J
from tallyhouse.plans import model, report_jobs, typed
from tallyhouse.plans.document_jobs import literal_number
from tallyhouse.plans.refresh import LOAD_ORDER, WarehousePipeline
from tallyhouse.plans.store import Warehouse
from tallyhouse.session import scratch_root
from tallyhouse.sources.tables import SourceTables


def _without_ids(df):
    return sorted(map(str, df.drop("id").collect()))


def test_orders_find_users_and_restaurants_that_arrive_later(spark, sf001):
    src = SourceTables(spark, sf001)
    cut = dt.datetime(2022, 6, 1)
    early = {n: src[n].where(F.col("update_ts") < F.lit(cut)) for n in ("user_docs", "restaurant_docs")}
    twice = Warehouse(spark, scratch_root(spark, "late"))
    partial = src.with_table("user_docs", early["user_docs"]).with_table("restaurant_docs", early["restaurant_docs"])
    WarehousePipeline(twice, partial).build(["dim_orders"])
    before = _without_ids(twice.table("dim_orders"))
    WarehousePipeline(twice, src).build(["dim_orders"])
    once = Warehouse(spark, scratch_root(spark, "once"))
    WarehousePipeline(once, src).build(["dim_orders"])
    assert _without_ids(twice.table("dim_orders")) == _without_ids(once.table("dim_orders")) != before


def test_two_passes_equal_one_and_write_what_changed(spark, sf001):
    src, cut = SourceTables(spark, sf001), dt.datetime(2023, 11, 1)
    early = src
    for name in ("user_docs", "restaurant_docs", "order_docs"):
        early = early.with_table(name, src[name].where(F.col("update_ts") < F.lit(cut)))
    early_deliveries = src["delivery_api"].where(F.crc32(J.text(J.parse("body"), "$.delivery_id")) % 5 > 0)
    twice, once = Warehouse(spark, scratch_root(spark, "twice")), Warehouse(spark, scratch_root(spark, "once"))
    tables = ["dim_users", "dim_restaurants", "dim_products", "dim_orders", "fact_delivery", "settlement_report", "courier_ledger"]
    WarehousePipeline(twice, early.with_table("delivery_api", early_deliveries), cut).build(tables)
    ids = {r.order_key: r.id for r in twice.table("dim_orders").collect()}
    WarehousePipeline(twice, src, cut).build(tables)
    WarehousePipeline(once, src, cut).build(tables)
    for name in tables:
        assert _without_ids(twice.table(name)) == _without_ids(once.table(name)), name
    after = {r.order_key: r.id for r in twice.table("dim_orders").collect()}
    assert ids.items() <= after.items() and len(set(after.values())) == len(after)
    for name in ("dim_users", "dim_orders", "fact_delivery"):
        first, second = twice.commit(name).parts
        assert 0 < second[1] < first[1] / 2, name


def test_changes_of_a_table_are_counted(spark):
    schema = "id long, k string, v int, updated_ts int"
    old = [(1, "a", 1, 0), (2, "b", None, 0), (3, None, 3, 0), (4, "d", 4, 0)]
    new = [(9, "a", 1, 5), (2, "b", 2, 5), (3, None, None, 5), (5, "e", 4, 5), (6, "f", 4, 5)]
    before, after = spark.createDataFrame(old, schema), spark.createDataFrame(new, schema)
    assert tuple(report_jobs.table_changes(before, after, ["k"]).first()) == (2, 2, 1)
    assert tuple(report_jobs.table_changes(before.union(before), before, None).first()) == (0, 0, 4)
    assert tuple(report_jobs.table_changes(before.limit(0), before.limit(0), ["k"]).first()) == (0, 0, 0)


def test_a_refresh_reports_what_it_changes(spark, sf001):
    src, cut = SourceTables(spark, sf001), dt.datetime(2023, 7, 1)
    found = {r.table_name: (r.added, r.changed, r.removed) for r in report_jobs.refresh_changes(spark, sf001, cut).collect()}
    assert list(found) == list(LOAD_ORDER)
    users = src["user_docs"].where(F.col("update_ts") > F.lit(dt.datetime(2022, 1, 1)))
    early = {r[0] for r in users.where(F.col("update_ts") < F.lit(cut)).select("object_id").collect()}
    late = {r[0] for r in users.where(F.col("update_ts") >= F.lit(cut)).select("object_id").collect()}
    assert found["stg_order_users"] == (len(late - early), len(late & early), 0)
    assert found["dim_users"][0] == len(late - early) and found["dim_users"][2] == 0
    assert all(found[n] == (0, 0, 0) for n in LOAD_ORDER if n.startswith(("stg_bonus", "stg_delivery", "ods")))
    assert found["fact_delivery"][0] == found["fact_delivery"][2] == 0 < found["fact_delivery"][1]


def test_products_end_with_their_restaurant_version(spark):
    # a made-up restaurant that is renamed after its menu was loaded
    docs = [("r1", dt.datetime(2022, m, 1), f'{{"_id": "r1", "name": "{n}", "menu": {menu}}}') for m, n, menu in ((2, "A", '[{"_id": "d1", "name": "Soup", "price": 3}]'), (5, "B", "[]"))]
    schema = "object_id string, update_ts timestamp_ntz, object_value string"
    wh = Warehouse(spark, scratch_root(spark, "renamed"))
    for n in (1, 2):
        seen = spark.createDataFrame(docs[:n], schema)
        model.load_dim_products(wh, seen, model.load_dim_restaurants(wh, seen))
    assert [r.active_to for r in wh.table("dim_products").collect()] == [dt.datetime(2022, 4, 30, 23, 59, 59, 999000)]


def test_rename_with_a_repeated_run_time_reaches_couriers(spark):
    wh, run = Warehouse(spark, scratch_root(spark, "rename")), dt.datetime(2023, 1, 1)
    for name in ("Ann", "Anna"):
        raw = spark.createDataFrame([(1, f'{{"_id": "c1", "name": "{name}"}}')], "id long, object_value string")
        typed.load_named(wh, "ods_couriers", raw, run)
        model.load_dim_couriers(wh, wh.table("ods_couriers"))
        assert [tuple(r) for r in wh.table("dim_couriers").collect()] == [(1, "c1", name)]


def test_refresh_with_empty_documents_fills_tables_later(spark, sf001):
    src, wh = SourceTables(spark, sf001), Warehouse(spark, scratch_root(spark, "empty"))
    empty = src
    for name in ("user_docs", "restaurant_docs", "order_docs"):
        empty = empty.with_table(name, src[name].limit(0))
    WarehousePipeline(wh, empty).build()
    assert all(wh.has(name) for name in LOAD_ORDER)
    assert wh.row_count("dim_users") == wh.row_count("dim_orders") == 0
    WarehousePipeline(wh, src).build(["dim_orders"])
    assert wh.row_count("dim_users") > 0 and wh.row_count("dim_orders") > 0


def test_literal_number_takes_the_top_level_field(spark):
    texts = [
        ('{"items":[{"cost":7.5}],"cost": 105.00}', "105.00"),
        ('{"note":"\\"cost\\": 3","a":{"b":[{"cost":105}]},"cost":105.0}', "105.0"),
        ('{"cost":"7.10"}', "7.10"),
        ('{"other":1}', None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in texts], "t string")
    found = df.select(literal_number(F.col("t"), "cost", J.parse("t"))).collect()
    assert [r[0] for r in found] == [want for _, want in texts]


def test_a_repeated_key_keeps_the_document_readable(spark):
    row = spark.createDataFrame([('{"a": 1, "b": "x", "a": 2}',)], "t string").select(J.text(J.parse("t"), "$.a"), J.text(J.parse("t"), "$.b")).first()
    assert tuple(row) == ("2", "x")
