"""Type-2 histories equal a brute-force, one-change-at-a-time application."""

import datetime as dt
import json
import os

import pyarrow.parquet as pq

from tallyhouse.plans import jobs, merge_jobs
from tallyhouse.streaming import streams

START = dt.datetime(2022, 1, 1)
END = dt.datetime(2100, 1, 1)
GAP = dt.timedelta(milliseconds=1)


def apply_in_order(changes, start=START, end=END):
    """changes: iterable of (key, t, tie, values) -> {key: [[from, to, values], ...]}."""
    hist = {}
    for key, t, _tie, values in sorted(changes, key=lambda c: (c[1], c[2])):
        versions = hist.get(key)
        if versions is None:
            s, e = (start(key, t) if callable(start) else start), (end(key, t) if callable(end) else end)
            hist[key] = [[s, e, values]]
            continue
        for v in versions:
            if v[0] <= t < v[1]:
                if v[2] != values:
                    if t == v[0]:
                        v[2] = values
                    else:
                        versions.append([t, v[1], values])
                        v[1] = t - GAP
                break
    return hist


def _docs(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def _flatten(hist):
    return sorted((k, v[2], v[0], v[1]) for k, vs in hist.items() for v in vs)


def test_dim_restaurants_matches_sequential(spark, sf01):
    rows = [r for r in _docs(sf01, "restaurant_docs") if r["update_ts"] > START]
    changes = [(r["object_id"], r["update_ts"], r["object_value"], json.loads(r["object_value"]).get("name")) for r in rows]
    want = _flatten(apply_in_order(changes))
    got_df = jobs.dim_restaurants(spark, sf01)
    got = sorted((r["restaurant_id"], r["restaurant_name"], r["active_from"], r["active_to"]) for r in got_df.collect())
    assert got == want
    ids = [r["id"] for r in got_df.collect()]
    assert len(ids) == len(set(ids))


def test_stream_history_equals_batch_history(spark, sf01):
    batch = sorted(tuple(r) for r in jobs.dim_restaurants(spark, sf01).collect())
    stream = sorted(tuple(r) for r in streams.stream_restaurant_history(spark, sf01).select("id", "restaurant_id", "restaurant_name", "active_from", "active_to").collect())
    assert stream == batch


def test_user_history_matches_sequential(spark, sf001):
    rows = _docs(sf001, "user_docs")
    changes = []
    for r in rows:
        d = json.loads(r["object_value"])
        changes.append((r["object_id"], r["update_ts"], r["object_value"], (d.get("name"), d.get("login"))))
    want = _flatten(apply_in_order(changes))
    got = sorted(
        (r["user_key"], (r["name"], r["login"]), r["active_from"], r["active_to"]) for r in merge_jobs.scd2_merge(spark, sf001).collect()
    )
    assert got == want


def test_dim_products_matches_sequential(spark, sf01):
    rests = jobs.dim_restaurants(spark, sf01).collect()
    versions = {}
    for r in rests:
        versions.setdefault(r["restaurant_id"], []).append((r["active_from"], r["active_to"]))
    changes = []
    for r in _docs(sf01, "restaurant_docs"):
        if r["update_ts"] <= START:
            continue
        t = r["update_ts"]
        holder = [v for v in versions.get(r["object_id"], []) if v[0] <= t < v[1]]
        if not holder:
            continue
        rv = holder[0]
        for pos, item in enumerate(json.loads(r["object_value"]).get("menu") or []):
            price = item.get("price")
            price = None if price is None else round(float(price) * 100)
            key = (r["object_id"], rv[0], rv[1], item.get("_id"))
            changes.append((key, t, (r["object_value"], pos), (item.get("name"), price)))
    want = sorted(
        ((k[0], k[1], k[3]), v[2], v[0], v[1])
        for k, vs in apply_in_order(changes, start=lambda k, t: k[1], end=lambda k, t: k[2]).items()
        for v in vs
    )
    got = sorted(
        (
            (r["restaurant_key"], r["restaurant_from"], r["product_id"]),
            (r["product_name"], None if r["product_price"] is None else int(r["product_price"] * 100)),
            r["active_from"],
            r["active_to"],
        )
        for r in jobs.dim_products(spark, sf01).collect()
    )
    assert got == want
