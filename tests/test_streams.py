"""Streaming merges: split and shuffled arrivals, restarts and replays."""

import os
import random
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse.plans import jobs
from tallyhouse.plans.store import Warehouse
from tallyhouse.streaming.streams import merge_documents, merge_events, run_stream, stream_order_documents, stream_restaurant_history, stream_table


def _split(folder, name, parts, seed):
    table = pq.read_table(os.path.join(folder, f"{name}.parquet"))
    order = list(range(table.num_rows))
    random.Random(seed).shuffle(order)
    out = tempfile.mkdtemp(prefix="stream-src-")
    chunks = [order[i::parts] for i in range(parts)]
    return out, table, chunks


def _write(out, name, table, chunks, which):
    for i in which:
        pq.write_table(table.take(chunks[i]), os.path.join(out, f"{name}-{i:03d}.parquet"))


def test_events_resume_and_replay(spark, sf001):
    out, table, chunks = _split(sf001, "bonus_outbox", 5, 7)
    root = os.path.join(spark.conf.get("spark.checkpoint.dir"), os.path.basename(out))
    wh = Warehouse(spark, root)
    _write(out, "bonus_outbox", table, chunks, [3, 0])
    run_stream(spark, stream_table(spark, out, "bonus_outbox", 1, "bonus_outbox-*.parquet"), wh, "events", merge_events)
    _write(out, "bonus_outbox", table, chunks, [4, 1, 2])
    wh = Warehouse(spark, root)
    run_stream(spark, stream_table(spark, out, "bonus_outbox", 1, "bonus_outbox-*.parquet"), wh, "events", merge_events)
    got = sorted(tuple(r) for r in wh.table("events").collect())
    assert got == sorted(tuple(r) for r in jobs.stg_bonus_events(spark, sf001).collect())
    # replay everything through a fresh checkpoint into the same table: nothing changes
    replay = Warehouse(spark, root)
    stream = stream_table(spark, out, "bonus_outbox", 2, "bonus_outbox-*.parquet")
    q = stream.writeStream.foreachBatch(lambda b, i: merge_events(replay, "events", b)).option(
        "checkpointLocation", os.path.join(root, "_streams", "replay")
    ).trigger(availableNow=True).start()
    q.awaitTermination()
    assert sorted(tuple(r) for r in replay.table("events").collect()) == got


def test_documents_any_order(spark, sf001):
    out, table, chunks = _split(sf001, "order_docs", 4, 11)
    _write(out, "order_docs", table, chunks, [2, 0, 3, 1])
    root = os.path.join(spark.conf.get("spark.checkpoint.dir"), os.path.basename(out))
    wh = Warehouse(spark, root)
    got = run_stream(spark, stream_table(spark, out, "order_docs", 1, "order_docs-*.parquet"), wh, "docs", merge_documents)
    want = jobs.stg_order_orders(spark, sf001)
    # the staged table only keeps versions after the start of history
    got = got.where("update_ts > timestamp_ntz'2022-01-01 00:00:00'")
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())


def test_a_table_can_be_a_file_or_a_folder(spark):
    source = tempfile.mkdtemp(prefix="stream-src-")
    table = pa.table({"id": [1, 2, 3]})
    pq.write_table(table, os.path.join(source, "one.parquet"))
    os.mkdir(os.path.join(source, "many.parquet"))
    for i in range(3):
        pq.write_table(table.slice(i, 1), os.path.join(source, "many.parquet", f"part-{i}.parquet"))
    for name in ("one", "many"):
        root = os.path.join(spark.conf.get("spark.checkpoint.dir"), f"{os.path.basename(source)}-{name}")
        rows = run_stream(spark, stream_table(spark, source, name), Warehouse(spark, root), name, lambda wh, n, batch: wh.append(n, batch))
        assert sorted(r["id"] for r in rows.collect()) == [1, 2, 3]


def _as_folder(folder, name):
    """A copy of a table that is a folder of three files."""
    out, table, chunks = _split(folder, name, 3, 5)
    os.mkdir(os.path.join(out, f"{name}.parquet"))
    _write(os.path.join(out, f"{name}.parquet"), name, table, chunks, range(3))
    return out


def test_restaurant_history_of_a_folder_of_files(spark, sf001):
    cols = ["restaurant_id", "restaurant_name", "active_from", "active_to"]
    got = stream_restaurant_history(spark, _as_folder(sf001, "restaurant_docs")).select(*cols)
    want = jobs.dim_restaurants(spark, sf001).select(*cols)
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())


def test_order_documents_of_a_folder_of_files(spark, sf001):
    got = stream_order_documents(spark, _as_folder(sf001, "order_docs")).where("update_ts > timestamp_ntz'2022-01-01 00:00:00'")
    want = jobs.stg_order_orders(spark, sf001)
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())
