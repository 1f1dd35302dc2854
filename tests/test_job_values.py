"""Jobs whose results are stated in full, on a few rows made up for these tests (bad ones included)."""

import datetime as dt
import json
import os
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse.operators.incremental import batch_ends
from tallyhouse.plans import delivery_jobs, document_jobs, jobs
from tallyhouse.plans.staging import quarantine_documents, stage_by_id, stage_by_id_once, stage_documents
from tallyhouse.plans.store import Warehouse
from tallyhouse.session import read_table, scratch_root

AT = dt.datetime(2022, 5, 1, 10, 0, 0, 123456)

ORDERS = [
    ("a", '{"_id":"a","items":[{"cost":7.5}],"cost": 105.00,"user":{"id":"u1"},"restaurant":{"id":"r1"},"final_status":"CLOSED","date":"2022-05-01 09:00:00"}'),
    ("b", '{"_id":"b","cost":"12.50","user":{},"é":{"z":1,"b":[2,1]},"date":null}'),
    ("c", '{"_id":"x","cost":1}'),
    ("d", '{"_id":"d","date":"yesterday","cost":"much"}'),
    ("e", '{"_id":"e","order_items":[{"price":"1.5","quantity":1.5}]}'),
    ("f", "[1]"),
]
USERS = [("u1", '{"_id":"u1","name":"Ann ","login":"ann","update_ts":"2022-05-01 10:00:00"}'), ("u2", '{"_id":"u2","name":null}')]
DELIVERIES = [
    (3, {"order_ts": "2022-01-01 00:00:00", "delivery_ts": "2022-01-01 01:02:03.5", "rate": "4", "sum": 10.005, "tip_sum": 2}),
    (7, {"order_ts": "1 May", "delivery_ts": None, "rate": "4.5", "sum": "x", "tip_sum": "-1.005"}),
    (9, {}),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    out = str(tmp_path_factory.mktemp("made"))
    docs = lambda rows: pa.table({"object_id": [r[0] for r in rows], "update_ts": pa.array([AT] * len(rows), pa.timestamp("us")), "object_value": [r[1] for r in rows]})
    tables = {
        "order_docs": docs(ORDERS),
        "user_docs": docs(USERS),
        "restaurant_docs": docs([("r1", '{"_id":"r1","menu":[{"price":"1,5"}]}'), ("r2", '{"_id":"r2","menu":[]}')]),
        "delivery_api": pa.table({"rec_no": [r[0] for r in DELIVERIES], "body": [json.dumps(r[1]) for r in DELIVERIES]}),
    }
    for name, table in tables.items():
        pq.write_table(table, os.path.join(out, f"{name}.parquet"))
    return out


def test_json_path_takes_the_top_level_cost_as_written(spark, folder):
    found = {r.object_id: (r.user_id, r.restaurant_id, r.final_status, r.order_date, r.cost) for r in document_jobs.json_path(spark, folder).collect()}
    assert found["a"] == ("u1", "r1", "CLOSED", "2022-05-01 09:00:00", "105.00")
    assert found["b"] == (None, None, None, None, "12.50")
    assert found["f"] == (None,) * 5


def test_envelope_keeps_the_value_and_sorts_its_keys(spark, folder):
    found = {r.object_id: r.object_value for r in document_jobs.to_document_envelope(spark, folder).collect()}
    assert {k: json.loads(v) for k, v in found.items()} == {k: json.loads(v) for k, v in ORDERS}
    assert [k for k, _ in json.loads(found["b"], object_pairs_hook=list)] == ["_id", "cost", "date", "user", "é"]
    assert '"é"' in found["b"]


def test_invalid_documents_have_their_first_reason(spark, folder):
    found = {(r.source, r.object_id, r.reason) for r in document_jobs.invalid_documents(spark, folder).collect()}
    assert found == {
        ("order_docs", "c", "id_mismatch"),
        ("order_docs", "d", "bad_time"),
        ("order_docs", "e", "bad_number"),
        ("order_docs", "f", "not_json"),
        ("restaurant_docs", "r1", "bad_number"),
    }


def test_project_json_types_user_documents(spark, folder):
    found = {tuple(r) for r in document_jobs.project_json(spark, folder).collect()}
    assert found == {("u1", AT, "Ann ", "ann", dt.datetime(2022, 5, 1, 10)), ("u2", AT, None, None, None)}


def test_strict_casts_name_the_fields_that_fail(spark, folder):
    found = {r.rec_no: tuple(r)[1:] for r in delivery_jobs.strict_casts(spark, folder).collect()}
    assert found[3] == (dt.datetime(2022, 1, 1), dt.datetime(2022, 1, 1, 1, 2, 3, 500000), 4, Decimal("10.01"), Decimal("2.00"), None)
    assert found[7] == (None, None, None, None, Decimal("-1.01"), "order_ts,rate,sum")
    assert found[9] == (None,) * 6


def test_pages_follow_the_listing(spark, folder):
    found = delivery_jobs.extract_paginated(spark, folder, limit=2).collect()
    assert {(r.rec_no, r.page_no) for r in found} == {(3, 0), (7, 0), (9, 1)}


def test_id_batches_write_only_their_own_rows(spark):
    root = scratch_root(spark, "batches")
    source = spark.range(0, 50, 2).selectExpr("id", "'v' || id AS value")
    assert stage_by_id_once(Warehouse(spark, root), "stg", source, 10)
    wh = Warehouse(spark, root)  # a later run resumes from the log
    staged = stage_by_id(wh, "stg", source, 10)
    assert sorted(map(tuple, staged.collect())) == sorted(map(tuple, source.collect()))
    assert [spark.read.parquet(f"{root}/stg/v{v:06d}").count() for v in (1, 2, 3)] == [10, 10, 5]
    assert not stage_by_id_once(wh, "stg", source, 10)
    assert Warehouse(spark, root).table("stg").count() == 25
    assert wh.write("stg", source.limit(3)).count() == 3 == Warehouse(spark, root).table("stg").count()


def test_a_load_far_behind_needs_few_writes(spark):
    wh = Warehouse(spark, scratch_root(spark, "behind"))
    rows = spark.range(100).selectExpr("'d' || id AS object_id", "'{}' AS object_value", "timestamp_ntz'2023-01-01' + make_interval(0, 0, 0, 0, id div 3) AS update_ts")
    assert stage_by_id(wh, "ids", spark.range(100), 2).count() == 100
    assert stage_documents(wh, "docs", rows, 2).count() == 100
    assert wh.cursor_id("ids") == 99 and wh.cursor_ts("docs") == dt.datetime(2023, 1, 2, 9)
    assert wh.commit("ids").version <= 6 and wh.commit("docs").version <= 6


def test_batches_end_after_rows_tied_on_the_cursor(spark):
    rows = spark.createDataFrame([(t,) for t in (0, 1, 1, 1, 2, 3, 3)], "t int")
    assert batch_ends(rows, 0, 2, "t") == [1, 2, 3]


def test_costs_of_exported_orders_keep_their_digits(spark, sf001):
    found = {(r.object_id, r.update_ts, r.cost) for r in document_jobs.json_path(spark, sf001).collect()}
    rows = pq.read_table(os.path.join(sf001, "order_docs.parquet")).to_pylist()
    assert found == {(r["object_id"], r["update_ts"], json.loads(r["object_value"], parse_float=str, parse_int=str).get("cost")) for r in rows}


def test_bad_documents_are_quarantined_once(spark, folder):
    wh = Warehouse(spark, scratch_root(spark, "quarantine"))
    docs = spark.read.parquet(os.path.join(folder, "order_docs.parquet"))
    want = [("c", "id_mismatch"), ("d", "bad_time"), ("e", "bad_number"), ("f", "not_json")]
    late = spark.createDataFrame([("g", AT + dt.timedelta(days=1), '{"cost": 1234567890123456}')], "object_id string, update_ts timestamp_ntz, object_value string")
    for rows, bad in ((docs, want), (docs, want), (docs.unionByName(late), [*want, ("g", "bad_number")])):
        stage_documents(wh, "orders", rows, None)
        quarantine_documents(wh, "orders", "order_docs", rows)
        assert sorted((r.object_id, r.reason) for r in wh.table("orders_quarantine").collect()) == bad


@pytest.mark.parametrize("name, job", [("courier_api", jobs.stg_delivery_couriers), ("restaurant_api", jobs.stg_delivery_restaurants), ("delivery_api", jobs.stg_delivery_deliveries)])
def test_staged_listings_equal_the_export(spark, sf01, name, job):
    want = [r.body for r in read_table(spark, sf01, name).orderBy("rec_no").collect()]
    assert [tuple(r) for r in job(spark, sf01).orderBy("id").collect()] == list(enumerate(want, 1))


def test_paginated_records_keep_their_number_and_page(spark, sf01):
    want = read_table(spark, sf01, "delivery_api").orderBy("rec_no").collect()
    found = delivery_jobs.extract_paginated(spark, sf01).orderBy("rec_no").collect()
    assert [tuple(r) for r in found] == [(r.rec_no, i // 50, r.body) for i, r in enumerate(want)]
