"""The raw inputs of the warehouse, read from a folder of Parquet tables.

Order-system exports (``restaurant_docs``, ``user_docs``, ``order_docs``):
one row per document version, ``object_id``, ``update_ts``, ``object_value``
(JSON).  Loyalty system: ``bonus_ranks``, ``bonus_users`` and the event outbox
``bonus_outbox``.  Delivery service listings (``courier_api``,
``restaurant_api``, ``delivery_api``): ``rec_no`` (position in the service's
sort order) and ``body`` (JSON record).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import read_table
from tallyhouse.sources.listing import Fetch, landed_listing

SOURCE_NAMES = (
    "bonus_ranks",
    "bonus_users",
    "bonus_outbox",
    "restaurant_docs",
    "user_docs",
    "order_docs",
    "courier_api",
    "restaurant_api",
    "delivery_api",
)


class SourceTables:
    """Lazy access to the source tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str, overrides: dict[str, DataFrame] | None = None, services: dict[str, Fetch] | None = None):
        self.spark = spark
        self.folder = folder
        self._overrides = dict(overrides or {})
        self._services = dict(services or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._overrides:
            return self._overrides[name]
        return read_table(self.spark, self.folder, name)

    def with_table(self, name: str, df: DataFrame) -> "SourceTables":
        """A copy in which ``name`` reads from ``df`` (a changed or partial source)."""
        return SourceTables(self.spark, self.folder, {**self._overrides, name: df}, self._services)

    def service(self, name: str) -> Fetch:
        """The transport that serves a listing page by page: a live service, or the exported table."""
        return self._services.get(name) or landed_listing(self[name])

    def with_service(self, name: str, fetch: Fetch) -> "SourceTables":
        """A copy in which the listing ``name`` is read from a live service."""
        return SourceTables(self.spark, self.folder, self._overrides, {**self._services, name: fetch})
