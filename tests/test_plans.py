"""Physical plans of the warehouse transformations stay JVM-side and join by key."""

import contextlib
import io
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions import casts, json
from tallyhouse.operators.joins import point_in_time_join
from tallyhouse.operators.merge import scd1_changes
from tallyhouse.plans import document_jobs, marts, merge_jobs, model, report_jobs
from tallyhouse.plans.document_rules import bad_documents
from tallyhouse.plans.refresh import WarehousePipeline
from tallyhouse.plans.store import Warehouse
from tallyhouse.sources.tables import SourceTables

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def pipeline(spark, sf001):
    root = os.path.join(spark.conf.get("spark.checkpoint.dir"), "plans-" + next(tempfile._get_candidate_names()))
    p = WarehousePipeline(Warehouse(spark, root), SourceTables(spark, sf001))
    p.build()
    return p


def test_mart_and_fact_plans(pipeline):
    t = pipeline.table
    frames = {
        "ledger": marts.courier_ledger(t("fact_delivery"), t("dim_couriers"), t("dim_orders")),
        "settlement": marts.settlement_report(t("fact_product_sales"), t("dim_orders"), t("dim_restaurants")),
        "sales": model.build_product_sales(t("stg_order_orders"), t("dim_orders"), t("stg_bonus_events"), t("dim_products")),
        "deliveries": model.resolve_deliveries(t("ods_deliveries"), t("dim_couriers"), t("dim_orders")),
    }
    for name, df in frames.items():
        plan = _plan(df)
        for bad in FORBIDDEN:
            assert bad not in plan, f"{name} plans {bad}"


def test_cursor_filters_reach_the_scan(spark, sf001):
    df = document_jobs.incremental_window(spark, sf001)
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(update_ts), LessThanOrEqual(update_ts" in plan
    assert "GreaterThan(update_ts" in plan


def test_bonus_lines_are_not_broadcast(spark, sf001):
    assert "Broadcast" not in _plan(merge_jobs.composite_left_join(spark, sf001))


def test_menu_items_are_not_broadcast(pipeline):
    items = model.menu_items(pipeline.src["restaurant_docs"])
    versions = point_in_time_join(items, pipeline.table("dim_restaurants"), ("object_id", "restaurant_id"), "update_ts", {"restaurant_key": "restaurant_id"})
    assert "Broadcast" not in _plan(versions.where("restaurant_key is not null"))


def test_sales_lines_meet_orders_bonuses_and_products_by_shuffle(pipeline):
    t = pipeline.table
    sales = model.build_product_sales(t("stg_order_orders"), t("dim_orders"), t("stg_bonus_events"), t("dim_products"))
    assert _plan(sales).count("SortMergeJoin LeftOuter") == 3


def test_orders_meet_users_by_shuffle(pipeline):
    t = pipeline.table
    assert _plan(model.resolve_orders(t("dim_orders_refs"), t("dim_users"), t("dim_restaurants"))).count("SortMergeJoin LeftOuter") == 2


def test_deliveries_meet_orders_by_shuffle(pipeline):
    t = pipeline.table
    assert _plan(model.resolve_deliveries(t("ods_deliveries"), t("dim_couriers"), t("dim_orders"))).count("SortMergeJoin LeftOuter") == 1
    assert _plan(marts.ledger_input(t("fact_delivery"), t("dim_couriers"), t("dim_orders"))).count("SortMergeJoin LeftOuter") == 1


def test_users_are_not_broadcast(pipeline):
    users = pipeline.table("dim_users")
    assert "Broadcast" not in _plan(scd1_changes(users, users.drop("id"), ["user_id"]))
    refs, restaurants = pipeline.table("dim_orders_refs"), pipeline.table("dim_restaurants")
    todo = model.orders_to_resolve(pipeline.wh, refs, pipeline.src["order_docs"].limit(0), users, restaurants)
    assert "SortMergeJoin LeftAnti" in _plan(todo)


def test_corrected_lines_meet_bonuses_by_shuffle(spark, sf001):
    assert "SortMergeJoin LeftOuter" in _plan(report_jobs.settlement_corrections(spark, sf001))


def test_documents_are_parsed_once_to_find_bad_ones(spark, sf001):
    documents = spark.read.parquet(os.path.join(sf001, "order_docs.parquet"))
    steps = _plan(bad_documents(documents, "order_docs")).split("\n\n")
    assert [s.split()[1] for s in steps if "parseJson" in s] == ["Generate"]


def test_types_of_fields_are_looked_up_few_times(spark, sf001):
    documents = spark.read.parquet(os.path.join(sf001, "order_docs.parquet")).select(F.explode(F.array(json.parse("object_value"))).alias("doc"))
    for good, lookups in ((json.is_object(F.col("doc")), 0), (casts.decimal_value(F.col("doc"), "$.cost", 14, 2)[1], 2), (casts.int_value(F.col("doc"), "$.cost")[1], 2)):
        assert _plan(documents.where(~good)).count("SchemaOfVariant.schemaOfVariant(") == lookups
