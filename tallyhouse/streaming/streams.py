"""Structured Streaming versions of the warehouse loads.

Sources are read with ``readStream`` and every micro-batch is merged into a
warehouse table with ``foreachBatch``.  Progress lives in the query's
checkpoint, so a restarted query resumes after the last committed batch; the
merges are idempotent (newer-wins for documents, upsert by id for events,
replay of the change log for history), so a batch replayed after a failure
changes nothing.  Arrival order does not matter.  A micro-batch of documents or
events writes its own rows, not the table.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import json as J
from tallyhouse.functions.calendar import ts_lit
from tallyhouse.operators.dedup import latest_per_key
from tallyhouse.operators.keys import number_rows
from tallyhouse.operators.scd2 import scd2_merge
from tallyhouse.plans.model import HISTORY_END, HISTORY_START
from tallyhouse.plans.refresh import LOAD_ORDER, WarehousePipeline
from tallyhouse.plans.store import Warehouse
from tallyhouse.session import scratch_root
from tallyhouse.sources.tables import SourceTables


def stream_table(
    spark: SparkSession, source_dir: str, name: str, max_files: int | None = None, pattern: str | None = None
) -> DataFrame:
    """A source table read as a stream of the Parquet files that make it up:
    ``<name>.parquet``, a file or a folder of files, or what matches ``pattern``."""
    # The braces make the name a pattern, as a stream takes a plain path for a folder.
    path = f"{source_dir.rstrip('/')}/{pattern or f'{{{name}.parquet}}'}"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def merge_documents(wh: Warehouse, name: str, batch: DataFrame) -> None:
    """Newer-wins merge of document rows (greatest update_ts, then greatest text)."""
    newest = latest_per_key(batch.select("object_id", "object_value", "update_ts"), ["object_id"], ["update_ts", "object_value"])
    wh.upsert(name, newest, ["object_id"], ["update_ts", "object_value"])


def merge_events(wh: Warehouse, name: str, batch: DataFrame) -> None:
    """Upsert outbox events by id; an id always carries the same event."""
    values = ["event_ts", "event_type", "event_value"]
    wh.upsert(name, latest_per_key(batch.select("id", *values), ["id"], values), ["id"], values)


RESTAURANT_LOG = "restaurant_changes"


def merge_restaurant_history(wh: Warehouse, name: str, batch: DataFrame) -> None:
    """Add the batch's changes to the change log and replay the touched keys.

    A change that arrives after later ones must split the version it falls in
    exactly as if every change had been applied in time order, so the history
    of each touched restaurant is recomputed from its full change log.
    Versions that survive keep their ids; new versions get ids above the
    largest ever given, so ids are never reused.
    """
    spark = batch.sparkSession
    rows = batch.where(F.col("update_ts") > ts_lit(HISTORY_START)).select("object_id", "update_ts", "object_value").distinct()
    log = wh.upsert(RESTAURANT_LOG, rows, rows.columns, rows.columns)
    touched = rows.select(F.col("object_id").alias("restaurant_id")).distinct()
    doc = J.parse(F.col("object_value"))
    changes = log.select(
        F.col("object_id").alias("restaurant_id"), "update_ts", "object_value", J.text(doc, "$.name").alias("restaurant_name")
    ).join(touched, "restaurant_id", "left_semi")
    replay = scd2_merge(
        None, changes, ["restaurant_id"], ["restaurant_name"], "update_ts", ["object_value"], ts_lit(HISTORY_START), ts_lit(HISTORY_END)
    ).drop("id")
    history = wh.table(name)
    top = wh.cursor_id(name, 0) or 0
    if history is None:
        numbered = number_rows(replay, ["restaurant_id", "active_from"], top, "id")
        table = numbered
    else:
        old = history.join(touched, "restaurant_id", "left_semi").select("restaurant_id", "active_from", F.col("id").alias("__old"))
        matched = replay.join(old, ["restaurant_id", "active_from"], "left")
        fresh = number_rows(matched.where(F.col("__old").isNull()).drop("__old"), ["restaurant_id", "active_from"], top, "id")
        kept = matched.where(F.col("__old").isNotNull()).withColumnRenamed("__old", "id")
        table = history.join(touched, "restaurant_id", "left_anti").unionByName(kept).unionByName(fresh)
    cols = ["id", "restaurant_id", "restaurant_name", "active_from", "active_to"]
    table = table.select(*cols)
    new_top = table.agg(F.max("id")).first()[0] or 0
    wh.write(name, table, last_id=max(int(new_top), int(top)))


def run_stream(
    spark: SparkSession,
    stream: DataFrame,
    wh: Warehouse,
    name: str,
    merge,
) -> DataFrame:
    """Drain a stream into ``name`` with ``merge`` per micro-batch; return the table."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        merge(wh, name, batch)

    query = (
        stream.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", f"{wh.root}/_streams/{name}")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return wh.table(name)


def stream_order_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage order documents from a stream: newest version of each order."""
    wh = Warehouse(spark, scratch_root(spark, "stream_order_documents"))
    return run_stream(spark, stream_table(spark, source_dir, "order_docs"), wh, "stg_order_orders", merge_documents)


def stream_bonus_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the loyalty outbox from a stream, upserted by id."""
    wh = Warehouse(spark, scratch_root(spark, "stream_bonus_events"))
    return run_stream(spark, stream_table(spark, source_dir, "bonus_outbox"), wh, "stg_bonus_events", merge_events)


def stream_restaurant_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-2 restaurant history maintained from a stream of restaurant documents."""
    wh = Warehouse(spark, scratch_root(spark, "stream_restaurant_history"))
    return run_stream(spark, stream_table(spark, source_dir, "restaurant_docs"), wh, "dim_restaurants", merge_restaurant_history)


def run_schedule(
    pipeline_factory,
    passes: int,
    interval_seconds: float = 15 * 60,
    clock=time.monotonic,
    sleep=time.sleep,
) -> list[dt.datetime]:
    """Run refresh passes on a fixed cadence; each pass resumes from saved cursors.

    After an outage the next pass simply catches up, because every load reads
    above its own committed cursor.  Returns the run times used.
    """
    run_times = []
    next_at = clock()
    for _ in range(passes):
        wait = next_at - clock()
        if wait > 0:
            sleep(wait)
        run_ts = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
        pipeline_factory(run_ts).build(LOAD_ORDER)
        run_times.append(run_ts)
        next_at += interval_seconds
    return run_times


def scheduled_refresh(spark: SparkSession, source_dir: str, passes: int = 2, interval_seconds: float = 0.0) -> DataFrame:
    """Refresh passes on a schedule against one warehouse; returns row counts
    after the last pass (``pass_count``, ``table_name``, ``row_count``)."""
    wh = Warehouse(spark, scratch_root(spark, "scheduled_refresh"))
    sources = SourceTables(spark, source_dir)
    runs = run_schedule(lambda ts: WarehousePipeline(wh, sources, ts), passes, interval_seconds)
    counts = WarehousePipeline(wh, sources).row_counts()
    return counts.select(F.lit(len(runs)).cast("int").alias("pass_count"), "table_name", "row_count")
