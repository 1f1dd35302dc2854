"""The reports equal plain Python over the same tables, odd rows included."""

import datetime as dt
import json
import os
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from tallyhouse.plans import report_jobs
from tallyhouse.plans.delivery_jobs import good_deliveries
from tallyhouse.plans.jobs import build_table

START = dt.datetime(2022, 1, 1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def rows(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def parsed(text):
    try:
        doc = json.loads(text, parse_float=Decimal)
    except (TypeError, ValueError):
        return {}
    return doc if isinstance(doc, dict) else {}


def cents(value):
    return Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP)


def amount(value):
    return cents(0 if value is None else value)


def newest(docs):
    found = {}
    for d in docs:
        at = (d["update_ts"], d["object_value"])
        if d["update_ts"] > START and at > found.get(d["object_id"], (START, "")):
            found[d["object_id"]] = at
    return {k: parsed(text) for k, (_, text) in found.items()}


def transactions(folder):
    for e in rows(folder, "bonus_outbox"):
        if e["event_type"] == "bonus_transaction":
            yield e["event_ts"], parsed(e["event_value"])


def test_reconciliation(spark, folder):
    orders = newest(rows(folder, "order_docs"))
    loyalty, delivered = defaultdict(Decimal), defaultdict(Decimal)
    for _, e in transactions(folder):
        if e.get("order_id") is not None:
            loyalty[e["order_id"]] += sum((amount(p.get("bonus_payment")) for p in e.get("product_payments") or []), Decimal(0))
    for d in good_deliveries(spark, folder).collect():
        delivered[d["order_id"]] += d["sum"]
    want = set()
    for key in orders.keys() | loyalty.keys() | delivered.keys():
        doc = orders.get(key)
        pairs = {"loyalty": ("bonus_payment", loyalty.get(key)), "delivery": ("cost", delivered.get(key))}
        if doc is not None:
            pairs["loyalty"] = ("bonus_payment", loyalty.get(key, Decimal(0)))
            pairs["lines"] = ("cost", sum((amount(i.get("price")) * int(i.get("quantity") or 0) for i in doc.get("order_items") or []), Decimal(0)))
        for name, (field, other) in pairs.items():
            ours = None if doc is None else amount(doc.get(field))
            if other is not None and ours != other:
                want.add((key, name, ours, cents(other)))
    got = [tuple(r) for r in report_jobs.source_reconciliation(spark, folder).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_corrections(spark, folder):
    docs = rows(folder, "order_docs")
    bonus = defaultdict(list)
    for at, e in transactions(folder):
        for p in e.get("product_payments") or []:
            bonus[e.get("order_id"), p.get("product_id")].append((at, amount(p.get("bonus_payment"))))

    def rewards(month, known_before):
        sums = defaultdict(lambda: [Decimal(0), Decimal(0)])
        for key, doc in newest(d for d in docs if d["update_ts"] < known_before).items():
            if doc.get("final_status") == "CLOSED" and (doc.get("date") or "").startswith(month):
                group = sums[(doc.get("restaurant") or {}).get("id")]
                for item in doc.get("order_items") or []:
                    found = [paid for at, paid in bonus[key, item.get("id")] if at < known_before]
                    for paid in found or [Decimal(0)]:
                        group[0] += amount(item.get("price")) * int(item.get("quantity") or 0)
                        group[1] += paid
        return {k: cents(total - total / 4 - paid) for k, (total, paid) in sums.items()}

    want = set()
    for n in range(24):
        first, after = (dt.datetime(2022 + m // 12, m % 12 + 1, 1) for m in (n, n + 1))
        then, now = (rewards(f"{first:%Y-%m}", end) for end in (after, dt.datetime.max))
        for key in then.keys() | now.keys():
            a, b = then.get(key, Decimal(0)), now.get(key, Decimal(0))
            if a != b:
                want.add((key, first.date(), a, b, b - a))
    got = [tuple(r) for r in report_jobs.settlement_corrections(spark, folder).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_loyalty_statement(spark, folder):
    count, paid, last = Counter(), defaultdict(Decimal), {}
    for doc in newest(rows(folder, "order_docs")).values():
        if doc.get("final_status") == "CLOSED":
            user = (doc.get("user") or {}).get("id")
            count[user] += 1
            paid[user] += amount(doc.get("payment"))
    for e in sorted(rows(folder, "bonus_outbox"), key=lambda e: (e["event_ts"], e["id"])):
        doc = parsed(e["event_value"])
        last[e["event_type"], doc.get("user_id")] = doc
    ranks = sorted((r["min_payment_threshold"], r["id"], r["name"]) for r in rows(folder, "bonus_ranks"))
    want = Counter()
    for m in rows(folder, "bonus_users"):
        user = m["order_user_id"]
        total = paid[user] if user is not None else Decimal(0)
        balance = last.get(("user_balance", m["id"]), {}).get("balance")
        rank = last.get(("user_rank", m["id"]), {}).get("rank_name")
        earned = [name for least, _, name in ranks if least <= total]
        want[m["id"], user, count[user] if user is not None else 0, cents(total), None if balance is None else cents(balance), rank, earned[-1] if earned else None] += 1
    assert Counter(tuple(r) for r in report_jobs.loyalty_statement(spark, folder).collect()) == want


def test_delivery_times(spark, folder):
    restaurant = {r["order_key"]: r["restaurant_key"] for r in build_table(spark, folder, "dim_orders").collect()}
    waits = defaultdict(list)
    for d in good_deliveries(spark, folder).collect():
        seconds = (d["delivery_ts"] - d["order_ts"]) // dt.timedelta(seconds=1)
        waits[restaurant.get(d["order_id"]), d["order_ts"].date().replace(day=1)].append(seconds)
    want = {(*k, len(w), sorted(w)[-(-len(w) * 50 // 100) - 1], sorted(w)[-(-len(w) * 90 // 100) - 1]) for k, w in waits.items()}
    got = [tuple(r) for r in report_jobs.delivery_times(spark, folder).collect()]
    assert len(got) == len(want) and set(got) == want


def test_settlement_by_restaurant_adds_up(spark, folder):
    got = report_jobs.settlement_report_by_restaurant(spark, folder).collect()
    sums, name = defaultdict(lambda: [0, 0, 0, 0]), {}
    columns = ["orders_count", "orders_total_sum", "orders_bonus_payment_sum", "orders_bonus_granted_sum"]
    for r in sorted(build_table(spark, folder, "settlement_report").collect(), key=lambda r: r["restaurant_from"] or START):
        key = r["restaurant_key"], r["settlement_date"]
        sums[key] = [a + r[c] for a, c in zip(sums[key], columns)]
        name[key] = r["restaurant_name"]
    assert len(got) == len(sums)
    for r in got:
        key = r["restaurant_key"], r["settlement_date"]
        _, total, paid, _ = sums[key]
        assert [r[c] for c in columns] == sums[key] and r["restaurant_name"] == name[key]
        assert (r["order_processing_fee"], r["restaurant_reward_sum"]) == (cents(total / 4), cents(total - total / 4 - paid))


def test_late_users_and_restaurants_are_listed(spark, folder):
    final = {r["order_key"]: r for r in build_table(spark, folder, "dim_orders").collect()}
    got = report_jobs.late_dimension_repairs(spark, folder).collect()
    assert got and len({r["order_key"] for r in got}) == len(got)
    for r in got:
        now = [final[r["order_key"]][c] for c in ("user_key", "restaurant_key", "restaurant_from")]
        assert [r["user_key"], r["restaurant_key"], r["restaurant_from"]] == now != [r["old_user_key"], r["old_restaurant_key"], r["old_restaurant_from"]]


def test_quarantine_names_load_key_and_reason(spark, tmp_path):
    import pyarrow as pa

    # Broken records made up for this test.
    good = {"order_id": "o", "order_ts": "2022-01-01 00:00:00", "delivery_id": "d", "courier_id": "c", "address": "a", "delivery_ts": "2022-01-01 01:00:00", "rate": 5, "sum": 1, "tip_sum": 0}
    deliveries = [good, good, {**good, "delivery_id": "e", "rate": "x"}, {**good, "delivery_id": "f" * 25}, {**good, "delivery_id": None}]
    couriers = ["[]", '{"_id": "c", "name": "Ann"}', '{"_id": "c", "name": "Bea"}', '{"_id": "k"}', '{"_id": "k"}']
    tables = {"delivery_api": [json.dumps(d) for d in deliveries], "courier_api": couriers, "restaurant_api": ['{"_id": "r", "name": ""}']}
    for name, bodies in tables.items():
        pq.write_table(pa.table({"rec_no": list(range(len(bodies))), "body": bodies}), tmp_path / f"{name}.parquet")
    for name, text in {"order_docs": '{"date": "soon"}', "user_docs": "{", "restaurant_docs": "{}"}.items():
        pq.write_table(pa.table({"object_id": ["x"], "update_ts": pa.array([START], pa.timestamp("us")), "object_value": [text]}), tmp_path / f"{name}.parquet")
    assert Counter(tuple(r) for r in report_jobs.quarantine_report(spark, str(tmp_path)).collect()) == Counter(
        [
            ("ods_deliveries", "e", "bad_value"),
            ("ods_deliveries", "f" * 25, "too_long"),
            ("ods_deliveries", None, "missing"),
            ("ods_couriers", None, "not_json"),
            ("ods_couriers", "c", "conflict"),
            ("ods_couriers", "c", "conflict"),
            ("ods_couriers", "k", "missing"),
            ("ods_couriers", "k", "missing"),
            ("stg_order_orders", "x", "bad_time"),
            ("stg_order_users", "x", "not_json"),
        ]
    )
