"""The warehouse refresh: every load, in dependency order, from saved cursors.

Each load reads its inputs (sources or tables written earlier in the pass),
writes its table and commits its cursor.  A stop between any two writes
leaves committed loads committed; the next pass resumes from their cursors.
Each table is committed with the versions of the tables it was made from, and
a load whose inputs haven't changed is skipped, so that a pass over unchanged
sources writes no table.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tallyhouse.plans import marts, model, staging, typed
from tallyhouse.plans.store import Warehouse
from tallyhouse.sources.tables import SourceTables

LOAD_ORDER = (
    "stg_bonus_ranks",
    "stg_bonus_users",
    "stg_bonus_events",
    "stg_order_restaurants",
    "stg_order_users",
    "stg_order_orders",
    "stg_delivery_couriers",
    "stg_delivery_restaurants",
    "stg_delivery_deliveries",
    "ods_couriers",
    "ods_deliveries",
    "ods_restaurants",
    "dim_users",
    "dim_restaurants",
    "dim_timestamps",
    "dim_couriers",
    "dim_products",
    "dim_orders",
    "fact_product_sales",
    "fact_delivery",
    "settlement_report",
    "courier_ledger",
)

DEPENDS_ON = {
    "ods_couriers": ("stg_delivery_couriers",),
    "ods_deliveries": ("stg_delivery_deliveries",),
    "ods_restaurants": ("stg_delivery_restaurants",),
    "dim_couriers": ("ods_couriers",),
    "dim_products": ("dim_restaurants",),
    "dim_orders": ("dim_users", "dim_restaurants"),
    "fact_product_sales": ("stg_order_orders", "stg_bonus_events", "dim_orders", "dim_products"),
    "fact_delivery": ("ods_deliveries", "dim_couriers", "dim_orders"),
    "settlement_report": ("fact_product_sales", "dim_orders", "dim_restaurants"),
    "courier_ledger": ("fact_delivery", "dim_couriers", "dim_orders"),
}

# What identifies a row; the tables that aren't listed have no such columns.
TABLE_KEYS = {
    "stg_bonus_ranks": ["id"],
    "stg_bonus_users": ["id"],
    "stg_bonus_events": ["id"],
    "stg_order_restaurants": ["object_id"],
    "stg_order_users": ["object_id"],
    "stg_order_orders": ["object_id"],
    "ods_couriers": ["object_id"],
    "ods_deliveries": ["delivery_id"],
    "ods_restaurants": ["object_id"],
    "dim_users": ["user_id"],
    "dim_restaurants": ["restaurant_id", "active_from"],
    "dim_timestamps": ["ts"],
    "dim_couriers": ["courier_key"],
    "dim_products": ["restaurant_key", "restaurant_from", "product_id", "active_from"],
    "dim_orders": ["order_key"],
    "fact_delivery": ["delivery_key"],
    "settlement_report": ["restaurant_key", "restaurant_from", "settlement_date"],
    "courier_ledger": ["courier_key", "settlement_year", "settlement_month"],
}

# Loads that read nothing but tables of the warehouse.
DERIVED = {"ods_couriers", "ods_deliveries", "ods_restaurants", "dim_couriers", "fact_product_sales", "fact_delivery", "settlement_report", "courier_ledger"}


def needed_loads(targets: list[str] | tuple[str, ...]) -> list[str]:
    """The loads a set of targets needs, in load order."""
    need: set[str] = set()
    stack = list(targets)
    while stack:
        t = stack.pop()
        if t not in need:
            need.add(t)
            stack.extend(DEPENDS_ON.get(t, ()))
    return [n for n in LOAD_ORDER if n in need]


class WarehousePipeline:
    """Runs the loads of one warehouse against one set of sources.

    ``caps`` maps a staging load to its batch size per run; a load missing
    from it catches up in one batch.  ``run_ts`` stamps typed-layer changes.
    """

    def __init__(
        self,
        wh: Warehouse,
        sources: SourceTables,
        run_ts: dt.datetime | None = None,
        caps: dict[str, int | None] | None = None,
    ):
        self.wh = wh
        self.src = sources
        self.run_ts = run_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
        self.caps = dict(caps or {})

    def table(self, name: str) -> DataFrame:
        df = self.wh.table(name)
        if df is None:
            raise RuntimeError(f"{name} has not been loaded")
        return df

    def run_load(self, name: str) -> None:
        """Run one load, unless it would read the same tables as when its own was written."""
        read = {d: self.wh.commit(d) for d in DEPENDS_ON.get(name, ())}
        self.wh.inputs[name] = {d: c.version if c else 0 for d, c in read.items()}
        if name in DERIVED and self.wh.unchanged(name):
            return
        if name in staging.ID_SOURCES:
            source, _ = staging.ID_SOURCES[name]
            staging.stage_by_id(self.wh, name, self.src[source], self.caps.get(name))
        elif name in staging.DOC_SOURCES:
            source = staging.DOC_SOURCES[name]
            staging.stage_documents(self.wh, name, self.src[source], self.caps.get(name))
            staging.quarantine_documents(self.wh, name, source, self.src[source])
        elif name in staging.LISTING_SOURCES:
            staging.stage_listing(self.wh, name, self.src.service(staging.LISTING_SOURCES[name]))
        elif name == "ods_couriers":
            typed.load_named(self.wh, name, self.table("stg_delivery_couriers"), self.run_ts)
        elif name == "ods_restaurants":
            typed.load_named(self.wh, name, self.table("stg_delivery_restaurants"), self.run_ts)
        elif name == "ods_deliveries":
            typed.load_deliveries(self.wh, self.table("stg_delivery_deliveries"), self.run_ts)
        elif name == "dim_users":
            model.load_dim_users(self.wh, self.src["user_docs"])
        elif name == "dim_restaurants":
            model.load_dim_restaurants(self.wh, self.src["restaurant_docs"])
        elif name == "dim_timestamps":
            model.load_dim_timestamps(self.wh, self.src["order_docs"])
        elif name == "dim_couriers":
            model.load_dim_couriers(self.wh, self.table("ods_couriers"))
        elif name == "dim_products":
            model.load_dim_products(self.wh, self.src["restaurant_docs"], self.table("dim_restaurants"))
        elif name == "dim_orders":
            model.load_dim_orders(self.wh, self.src["order_docs"], self.table("dim_users"), self.table("dim_restaurants"))
        elif name == "fact_product_sales":
            model.load_fact_product_sales(
                self.wh,
                self.table("stg_order_orders"),
                self.table("dim_orders"),
                self.table("stg_bonus_events"),
                self.table("dim_products"),
            )
        elif name == "fact_delivery":
            model.load_fact_delivery(self.wh, self.table("ods_deliveries"), self.table("dim_couriers"), self.table("dim_orders"))
        elif name == "settlement_report":
            marts.load_settlement_report(
                self.wh, self.table("fact_product_sales"), self.table("dim_orders"), self.table("dim_restaurants")
            )
        elif name == "courier_ledger":
            marts.load_courier_ledger(self.wh, self.table("fact_delivery"), self.table("dim_couriers"), self.table("dim_orders"))
        else:
            raise KeyError(name)

    def build(self, targets: list[str] | tuple[str, ...] = LOAD_ORDER, workers: int = 4) -> None:
        """Run the loads the targets need.  Loads whose inputs are ready run
        concurrently (Spark schedules jobs from several threads); a load starts
        only after every load it reads has committed."""
        todo = needed_loads(targets)
        if workers <= 1:
            for name in todo:
                self.run_load(name)
            return
        pending, done, running = list(todo), set(), {}
        with ThreadPoolExecutor(max_workers=workers) as pool:
            while pending or running:
                ready = [n for n in pending if all(d in done or d not in todo for d in DEPENDS_ON.get(n, ()))]
                for name in ready:
                    pending.remove(name)
                    running[pool.submit(self.run_load, name)] = name
                finished, _ = wait(list(running), return_when=FIRST_COMPLETED)
                for f in finished:
                    name = running.pop(f)
                    f.result()
                    done.add(name)

    def row_counts(self, names: tuple[str, ...] = LOAD_ORDER) -> DataFrame:
        schema = StructType([StructField("table_name", StringType(), False), StructField("row_count", LongType(), False)])
        rows = [(n, self.wh.row_count(n)) for n in names]
        return self.wh.spark.createDataFrame(rows, schema)


def warehouse_refresh(spark: SparkSession, wh: Warehouse, sources: SourceTables, run_ts: dt.datetime | None = None) -> DataFrame:
    """One incremental pass over every load; returns ``(table_name, row_count)``."""
    p = WarehousePipeline(wh, sources, run_ts)
    p.build()
    return p.row_counts()
