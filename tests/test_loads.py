"""Incremental loads: batches, replays, restarts and strict parsing on small made-up rows."""

import datetime as dt
import os
import tempfile

import pytest

from tallyhouse.operators.incremental import extract_by_timestamp
from tallyhouse.operators.merge import scd1_merge, upsert
from tallyhouse.plans.refresh import LOAD_ORDER, WarehousePipeline
from tallyhouse.plans.staging import stage_documents, stage_listing
from tallyhouse.plans.store import Warehouse, parts_to_keep
from tallyhouse.plans.typed import split_deliveries
from tallyhouse.sources import listing
from tallyhouse.sources.listing import fetch_with_retries, read_listing
from tallyhouse.sources.tables import SourceTables

T = dt.datetime


def _root(spark, label):
    return os.path.join(spark.conf.get("spark.checkpoint.dir"), label + "-" + next(tempfile._get_candidate_names()))


def test_ties_at_the_cap_stay_together(spark):
    docs = spark.createDataFrame(
        [("a", T(2022, 2, 1), "{}"), ("b", T(2022, 2, 1), "{}"), ("c", T(2022, 2, 1), "{}"), ("d", T(2022, 3, 1), "{}")],
        "object_id string, update_ts timestamp_ntz, object_value string",
    )
    first = extract_by_timestamp(docs, T(2022, 1, 1), 2)
    assert sorted(r["object_id"] for r in first.collect()) == ["a", "b", "c"]
    second = extract_by_timestamp(docs, T(2022, 2, 1), 2)
    assert [r["object_id"] for r in second.collect()] == ["d"]


def test_staging_keeps_newest_whatever_the_batch_size(spark):
    # made-up document versions, including an exact repeat and a same-time tie
    rows = [
        ("u1", T(2022, 2, 1, 0, 0, 0, 1), '{"_id": "u1", "name": "A"}'),
        ("u1", T(2022, 2, 1, 0, 0, 0, 1), '{"_id": "u1", "name": "A"}'),
        ("u1", T(2022, 3, 1), '{"_id": "u1", "name": "B"}'),
        ("u1", T(2022, 3, 1), '{"_id": "u1", "name": "C"}'),
        ("u2", T(2021, 12, 31), '{"_id": "u2", "name": "old"}'),
        ("u3", T(2022, 2, 1, 0, 0, 0, 2), '{"_id": "u3", "name": null}'),
    ]
    docs = spark.createDataFrame(rows, "object_id string, update_ts timestamp_ntz, object_value string")
    results = []
    for cap in (1, 2, None):
        wh = Warehouse(spark, _root(spark, "stage"))
        out = stage_documents(wh, "stg", docs, cap)
        results.append(sorted(tuple(r) for r in out.collect()))
        again = stage_documents(wh, "stg", docs, cap)
        assert sorted(tuple(r) for r in again.collect()) == results[-1]
        assert wh.cursor_ts("stg") == T(2022, 3, 1)
    assert results[0] == results[1] == results[2]
    assert [r[0] for r in results[0]] == ["u1", "u3"]
    assert results[0][0][1] == '{"_id": "u1", "name": "C"}'


def test_upsert_to_null_sticks_and_ids_are_stable(spark):
    target = scd1_merge(None, spark.createDataFrame([("k1", "x"), ("k2", "y")], "k string, v string"), ["k"])
    batch = spark.createDataFrame([("k2", None), ("k0", "z")], "k string, v string")
    merged = scd1_merge(target, batch, ["k"])
    got = {r["k"]: (r["id"], r["v"]) for r in merged.collect()}
    assert got == {"k1": (1, "x"), "k2": (2, None), "k0": (3, "z")}
    again = scd1_merge(merged, batch, ["k"])
    assert {r["k"]: (r["id"], r["v"]) for r in again.collect()} == got


def test_upsert_newer_wins(spark):
    target = spark.createDataFrame([("k", 2, "new")], "k string, ts int, v string")
    batch = spark.createDataFrame([("k", 1, "old")], "k string, ts int, v string")
    assert upsert(target, batch, ["k"], newer_by=["ts"]).first()["v"] == "new"
    assert upsert(target, batch, ["k"]).first()["v"] == "old"


def test_delivery_rules(spark):
    # made-up delivery records covering each rule
    good = '{"order_id": "o1", "order_ts": "2022-01-06 08:15:19.000000", "delivery_id": "%s", "courier_id": "c1", "address": "x", "delivery_ts": "2022-01-06 10:29:19.5", "rate": %s, "sum": %s, "tip_sum": 1}'
    rows = [
        (1, good % ("d1", "4", "10.005")),
        (2, good % ("d1", '"4"', "10.005")),
        (3, good % ("d2", "4.5", "1")),
        (4, good % ("d3", "5", '"2.50"')),
        (5, good % ("d4", "5", "1")),
        (6, good % ("d4", "3", "1")),
        (7, good % ("d5" * 13, "5", "1")),
        (8, "not json"),
        (9, good.replace('"address": "x", ', "") % ("d6", "5", "1")),
    ]
    raw = spark.createDataFrame(rows, "rec_no long, body string")
    ok, bad = split_deliveries(raw, "body")
    got = {r["delivery_id"]: (r["rate"], r["sum"]) for r in ok.collect()}
    assert set(got) == {"d1", "d3"}
    assert str(got["d1"][1]) == "10.01" and str(got["d3"][1]) == "2.50"
    reasons = {r["rec_no"]: r["reason"] for r in bad.collect()}
    assert reasons == {3: "bad_rate", 5: "conflicting_records", 6: "conflicting_records", 7: "long_delivery_id", 8: "not_json", 9: "missing_address"}


def test_page_retries_are_bounded():
    calls = []

    def flaky(offset, limit, params):
        calls.append(offset)
        if len(calls) == 1:
            raise IOError("made-up transient failure")
        return list(range(offset, offset + limit))

    assert fetch_with_retries(flaky, 50, 50, {}, retries=3) == list(range(50, 100))

    def broken(offset, limit, params):
        raise IOError("made-up persistent failure")

    with pytest.raises(RuntimeError):
        fetch_with_retries(broken, 0, 50, {}, retries=3)


def _snapshot(wh):
    out = {}
    for name in LOAD_ORDER:
        df = wh.table(name)
        out[name] = sorted(tuple(str(v) for v in r) for r in df.collect())
    return out


def test_refresh_rerun_and_resume(spark, sf001):
    run_ts = T(2024, 2, 1)
    src = SourceTables(spark, sf001)
    whole = Warehouse(spark, _root(spark, "whole"))
    WarehousePipeline(whole, src, run_ts).build()
    first = _snapshot(whole)
    WarehousePipeline(whole, src, run_ts).build()
    assert _snapshot(whole) == first

    stopped = Warehouse(spark, _root(spark, "stopped"))
    partial = WarehousePipeline(stopped, src, run_ts)
    for name in LOAD_ORDER[:14]:
        partial.run_load(name)
    WarehousePipeline(Warehouse(spark, stopped.root), src, run_ts).build()
    assert _snapshot(Warehouse(spark, stopped.root)) == first


def _service(folder, count, failing=None, times=1, limit=10):
    """A made-up service of ``count`` records that notes each call, and fails ``times`` times at one offset."""

    def fetch(offset, size, params):
        assert params["sort_field"] == "id" and params["sort_direction"] == "asc" and size == limit
        os.makedirs(folder, exist_ok=True)
        calls = len([f for f in os.listdir(folder) if f.startswith(f"{offset}-")])
        open(os.path.join(folder, f"{offset}-{calls}"), "w").close()
        if offset == failing and calls < times:
            raise IOError("made-up failure")
        return [{"_id": f"id{i}", "name": "é"} for i in range(offset, min(count, offset + size))]

    return fetch


def test_each_page_is_read_once_up_to_the_first_empty_one(spark):
    folder = _root(spark, "calls")
    found = read_listing(spark, _service(folder, 395, failing=50), limit=10, retries=3, wait_seconds=0, partitions=2)
    rows = sorted(map(tuple, found.collect()))
    assert rows == [(i + 1, i // 10, f'{{"_id": "id{i}", "name": "é"}}') for i in range(395)]
    assert found.count() == 395  # counting doesn't fetch again
    calls = sorted(tuple(map(int, f.split("-"))) for f in os.listdir(folder))
    # 40 pages with records, one of them asked for twice, and one empty page for each partition
    assert calls == sorted([(10 * i, 0) for i in range(41)] + [(50, 1), (480, 0)])


def test_a_stored_listing_stays_until_all_pages_are_read(spark):
    wh, options = Warehouse(spark, _root(spark, "listing")), {"limit": 10, "retries": 2, "wait_seconds": 0, "partitions": 2}
    assert stage_listing(wh, "raw", _service(_root(spark, "calls"), 25), **options).count() == 25
    loaded, version = wh.cursor_ts("raw"), wh.commit("raw").version
    with pytest.raises(Exception, match="failed 2 times"):
        stage_listing(wh, "raw", _service(_root(spark, "calls"), 250, failing=240, times=99), **options)

    def growing(offset, limit, params):  # a made-up service whose middle pages are gone by the time they are read
        return [] if 50 <= offset < 160 else ["{}"] * min(limit, max(0, 200 - offset))

    with pytest.raises(RuntimeError, match="changed while it was read"):
        stage_listing(wh, "raw", growing, **options)
    assert wh.table("raw").count() == 25 and wh.cursor_ts("raw") == loaded
    stage_listing(wh, "raw", _service(_root(spark, "calls"), 25), **options)
    assert wh.commit("raw").version == version and wh.cursor_ts("raw") > loaded
    assert stage_listing(wh, "raw", _service(_root(spark, "calls"), 0), **options).count() == 0


def test_landed_listings_are_served_in_order(spark, monkeypatch):
    monkeypatch.setattr(listing, "FILE_RECORDS", 7)
    made = spark.createDataFrame([(3 * i, f"record {i}") for i in range(100)], "rec_no long, body string").repartition(5)
    fetch = listing.landed_listing(made)
    assert len(fetch.files) > 10
    assert [r for at in range(0, 120, 9) for r in fetch(at, 9, {})] == [f"record {i}" for i in range(100)]
    assert listing.landed_listing(made.limit(0))(0, 9, {}) == []


def test_writes_grow_with_batches_not_with_the_table(spark):
    wh, written = Warehouse(spark, _root(spark, "parts")), []
    schema = "k long, ts int, v string"
    want = {}
    for n in range(24):
        batch = {(7 * n + i) % 90: (n if i else 0, f"{n}-{i}") for i in range(10)}  # every first row is late
        wh.upsert("t", spark.createDataFrame([(k, *r) for k, r in batch.items()], schema), ["k"], ["ts", "v"])
        want |= {k: max(r, want.get(k, r)) for k, r in batch.items()}
        written.append(wh.commit("t").parts[-1][1])
    assert {r.k: (r.ts, r.v) for r in wh.table("t").collect()} == want
    assert len(wh.commit("t").parts) <= 6 and sorted(written)[12] <= 30
    again = Warehouse(spark, wh.root)
    assert again.commit("t") == wh.commit("t") and again.table("t").count() == len(want)


def test_parts_stay_few_and_rows_are_seldom_rewritten():
    parts, written = [], 0
    for _ in range(5000):
        kept = parts_to_keep(parts)
        parts = parts[:kept] + [sum(parts[kept:]) + 1]
        written += parts[-1]
    assert sum(parts) == 5000 and len(parts) <= 14 and written <= 14 * 5000


def test_a_pass_over_unchanged_sources_writes_no_table(spark, sf001):
    wh = Warehouse(spark, _root(spark, "unchanged"))
    for day in (1, 2):
        WarehousePipeline(wh, SourceTables(spark, sf001), T(2024, 2, day)).build()
        versions = {n: wh.commit(n).version for n in LOAD_ORDER}
        assert set(versions.values()) == {1}
