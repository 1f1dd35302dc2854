"""The order dimension, sales fact and settlement equal a plain-Python recomputation."""

import datetime as dt
import json
import os
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

from tallyhouse.plans import jobs

START = dt.datetime(2022, 1, 1)
SECONDS = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
CENTS = Decimal("0.01")


def _docs(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def _latest(rows):
    best = {}
    for r in rows:
        k = r["object_id"]
        if k not in best or (r["update_ts"], r["object_value"]) > (best[k]["update_ts"], best[k]["object_value"]):
            best[k] = r
    return best


def _money(v):
    return None if v is None else Decimal(str(v)).quantize(CENTS, ROUND_HALF_UP)


def _expected(spark, folder):
    rests = jobs.dim_restaurants(spark, folder).collect()
    prods = jobs.dim_products(spark, folder).collect()
    users = {r["user_id"] for r in jobs.dim_users(spark, folder).collect()}
    latest = _latest([r for r in _docs(folder, "order_docs") if r["update_ts"] > START])
    orders = {}
    for k, r in latest.items():
        d = json.loads(r["object_value"])
        rid = (d.get("restaurant") or {}).get("id")
        hit = [v for v in rests if v["restaurant_id"] == rid and v["active_from"] <= r["update_ts"] < v["active_to"]]
        date = d.get("date")
        ts = dt.datetime.strptime(date, "%Y-%m-%d %H:%M:%S") if isinstance(date, str) and SECONDS.match(date) else None
        uid = (d.get("user") or {}).get("id")
        orders[k] = {
            "status": d.get("final_status"),
            "user_key": uid if uid in users else None,
            "ts": ts,
            "rv": (hit[0]["restaurant_id"], hit[0]["active_from"]) if hit else (None, None),
            "name": hit[0]["restaurant_name"] if hit else None,
            "doc": d,
            "update_ts": r["update_ts"],
        }
    bonus = defaultdict(list)
    for e in _docs(folder, "bonus_outbox"):
        if e["event_type"] != "bonus_transaction":
            continue
        v = json.loads(e["event_value"])
        for p in v.get("product_payments") or []:
            bonus[(v.get("order_id"), p.get("product_id"))].append((_money(p.get("bonus_payment")), _money(p.get("bonus_grant"))))
    sales = []
    for k, o in orders.items():
        for item in o["doc"].get("order_items") or []:
            price, qty = _money(item.get("price")), item.get("quantity")
            qty = int(qty) if qty is not None else None
            pf = [
                p["active_from"]
                for p in prods
                if (p["restaurant_key"], p["restaurant_from"]) == o["rv"]
                and p["product_id"] == item.get("id")
                and p["active_from"] <= o["update_ts"] < p["active_to"]
            ]
            total = None if price is None or qty is None else (price * qty).quantize(CENTS)
            for pay, grant in bonus.get((k, item.get("id")), [(None, None)]):
                sales.append((k, item.get("id"), pf[0] if pf else None, qty, price, total, pay or Decimal(0), grant or Decimal(0)))
    return orders, sales


def test_sales_and_settlement(spark, sf01):
    orders, sales = _expected(spark, sf01)
    got_orders = {r["order_key"]: r for r in jobs.dim_orders(spark, sf01).collect()}
    assert set(got_orders) == set(orders)
    for k, o in orders.items():
        g = got_orders[k]
        assert (g["order_status"], g["user_key"], g["ts"], g["restaurant_key"], g["restaurant_from"]) == (
            o["status"], o["user_key"], o["ts"], *o["rv"]
        ), k
    got_sales = Counter(tuple(r) for r in jobs.fact_product_sales(spark, sf01).collect())
    assert got_sales == Counter(sales)

    groups = defaultdict(lambda: [0, Decimal(0), Decimal(0), Decimal(0)])
    for k, product, _pf, qty, _price, total, pay, grant in sales:
        o = orders[k]
        if o["status"] != "CLOSED":
            continue
        g = groups[(o["rv"][0], o["rv"][1], o["name"], o["ts"].date() if o["ts"] else None)]
        g[0] += qty or 0
        g[1] += total or 0
        g[2] += pay
        g[3] += grant
    want = set()
    for key, (count, total, pay, grant) in groups.items():
        fee = (Decimal("0.25") * total).quantize(CENTS, ROUND_HALF_UP)
        reward = (total - Decimal("0.25") * total - pay).quantize(CENTS, ROUND_HALF_UP)
        want.add((*key, count, total.quantize(CENTS), pay.quantize(CENTS), grant.quantize(CENTS), fee, reward))
    got = {tuple(r) for r in jobs.settlement_report(spark, sf01).collect()}
    assert got == want
