"""Staging loads: land each source as raw rows, resuming from saved cursors.

* loyalty tables (ranks, users, outbox) are read above an id cursor in
  batches of the lowest ids, each added to the staged rows;
* order-system documents are read above an update-time cursor (microseconds
  kept), in batches that never split rows tied on time, reduced to the newest
  version per document and added to the staged table, in which only a newer
  version replaces another;
* delivery-service listings are read page by page and replace their raw
  table in full, once all pages have been read and if any record changed.

A load that is still behind after a batch plans all further ones at once and
writes two of them together, then four, then eight, so that the number of its
writes hardly grows with the data.

Rows are written before their cursor is committed, so a stop anywhere replays
at most one write, and replaying changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.dedup import latest_per_key
from tallyhouse.operators.incremental import batch_ends, batch_upper_bound, extract_by_id, window_rows
from tallyhouse.plans.document_rules import bad_documents
from tallyhouse.plans.store import Warehouse
from tallyhouse.sources.listing import Fetch, read_listing

DOC_START = dt.datetime(2022, 1, 1)

# Batch sizes per run of the staging loads.
RANKS_BATCH = 10
BONUS_USERS_BATCH = 1_000
EVENTS_BATCH = 10_000
DOCS_BATCH = 10_000

ID_SOURCES = {
    "stg_bonus_ranks": ("bonus_ranks", RANKS_BATCH),
    "stg_bonus_users": ("bonus_users", BONUS_USERS_BATCH),
    "stg_bonus_events": ("bonus_outbox", EVENTS_BATCH),
}
DOC_SOURCES = {
    "stg_order_restaurants": "restaurant_docs",
    "stg_order_users": "user_docs",
    "stg_order_orders": "order_docs",
}
LISTING_SOURCES = {
    "stg_delivery_couriers": "courier_api",
    "stg_delivery_restaurants": "restaurant_api",
    "stg_delivery_deliveries": "delivery_api",
}


def further_writes(source: DataFrame, cursor: Any, cap: int | None, cursor_col: str) -> Iterator[Any]:
    """The last cursor values of the writes that take all further batches: two, four, eight and so on."""
    ends = [] if cap is None else batch_ends(source, cursor, cap, cursor_col)
    last, batches = -1, 2
    while last < len(ends) - 1:
        last, batches = min(last + batches, len(ends) - 1), batches * 2
        yield ends[last]


def stage_by_id_once(wh: Warehouse, name: str, source: DataFrame, cap: int | None) -> bool:
    """One run: the next batch above the id cursor.  False when caught up."""
    cursor = wh.cursor_id(name, -1)
    batch = extract_by_id(source, cursor, cap, "id")
    hi = batch.agg(F.max("id")).first()[0]
    if hi is None:
        return False
    # A row that arrives meanwhile must not push the highest id out of the batch.
    stage_ids_up_to(wh, name, source, hi)
    return True


def stage_ids_up_to(wh: Warehouse, name: str, source: DataFrame, hi: int) -> None:
    """Add the rows above the id cursor up to ``hi``; they aren't staged yet, so that only they are written."""
    wh.append(name, window_rows(source, wh.cursor_id(name, -1), hi, "id"), last_id=int(hi))


def stage_by_id(wh: Warehouse, name: str, source: DataFrame, cap: int | None) -> DataFrame:
    """Repeat runs until nothing is left above the cursor."""
    while stage_by_id_once(wh, name, source, cap):
        for hi in further_writes(source, wh.cursor_id(name), cap, "id"):
            stage_ids_up_to(wh, name, source, hi)
    if wh.table(name) is None:
        wh.write(name, source.limit(0))
    return wh.table(name)


def stage_documents_once(wh: Warehouse, name: str, docs: DataFrame, cap: int | None, start: dt.datetime = DOC_START) -> bool:
    """One run of a document load.  False when caught up."""
    cursor = wh.cursor_ts(name, start)
    hi = batch_upper_bound(docs, cursor, cap, "update_ts")
    if hi is None:
        return False
    stage_documents_up_to(wh, name, docs, hi, start)
    return True


def stage_documents_up_to(wh: Warehouse, name: str, docs: DataFrame, hi: dt.datetime, start: dt.datetime = DOC_START) -> None:
    """Merge the documents above the time cursor up to ``hi``."""
    batch = window_rows(docs, wh.cursor_ts(name, start), hi, "update_ts")
    newest = latest_per_key(batch.select("object_id", "object_value", "update_ts"), ["object_id"], ["update_ts", "object_value"])
    wh.upsert(name, newest, ["object_id"], ["update_ts", "object_value"], last_ts=hi)


def quarantine_documents(wh: Warehouse, name: str, source: str, docs: DataFrame, start: dt.datetime = DOC_START) -> None:
    """Add the bad documents that ``name`` staged since the last call, with their reason, to ``<name>_quarantine``.

    They stay in the staged table too, where their good fields are still of use.
    The quarantine has its own cursor, so that a stop neither loses nor repeats rows.
    """
    table = f"{name}_quarantine"
    lo, hi = wh.cursor_ts(table, start), wh.cursor_ts(name, start)
    if wh.has(table) and hi <= lo:
        return
    wh.append(table, bad_documents(window_rows(docs, lo, hi, "update_ts"), source), last_ts=hi)


def stage_documents(
    wh: Warehouse, name: str, docs: DataFrame, cap: int | None, start: dt.datetime = DOC_START
) -> DataFrame:
    """Repeat document runs until caught up; the staged table keeps the newest
    version of each document (greatest ``update_ts``, then greatest text)."""
    while stage_documents_once(wh, name, docs, cap, start):
        for hi in further_writes(docs, wh.cursor_ts(name), cap, "update_ts"):
            stage_documents_up_to(wh, name, docs, hi, start)
    if wh.table(name) is None:
        wh.write(name, docs.select("object_id", "object_value", "update_ts").limit(0))
    return wh.table(name)


def stage_listing(wh: Warehouse, name: str, fetch: Fetch, **options) -> DataFrame:
    """Replace a raw listing table: one row per record, id = position in the
    listing, object_value = the record as served.

    The stored table stays until every page has been read, and if a page fails
    or the pages don't fit together.  An empty listing empties it.  A listing
    without changes is not written again; only its load time is saved.
    """
    found = read_listing(wh.spark, fetch, **options)
    digest = F.xxhash64(F.sum(F.xxhash64("position", "body").cast("decimal(38,0)")))
    wh.inputs[name] = found.agg(F.count(F.lit(1)).alias("records"), digest.alias("digest")).first().asDict()
    loaded_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    if wh.unchanged(name):
        return wh.confirm(name, loaded_at)
    return wh.write(name, found.select(F.col("position").alias("id"), F.col("body").alias("object_value")), last_ts=loaded_at)
