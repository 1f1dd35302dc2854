"""Service listings, read in pages of limit and offset up to the first empty one.

``read_listing`` reads a listing with a Python data source: each of its
partitions fetches single pages on an executor, tries a failing page again a
bounded number of times and then fails the job.  Pages are read side by side,
so that they are only accepted if they fit together: every partition has to
find the same end, and no page before it may have a gap.

The transport ``fetch(offset, limit, params)`` is passed in and returns a
page's records, so that any client can be used.  ``landed_listing`` makes one
from an exported listing, which it serves as the service did.
"""

from __future__ import annotations

import itertools
import json
import sys
import time
import uuid
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow.fs
import pyarrow.parquet
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tallyhouse.session import scratch_root, settle

# Executors get these classes and functions by value: they don't need the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Fetch = Callable[[int, int, dict[str, Any]], list[Any]]

DEFAULT_PARAMS = {"sort_field": "id", "sort_direction": "asc"}
DEFAULT_LIMIT = 50
DEFAULT_RETRIES = 10
DEFAULT_WAIT = 10.0
#: Neighbouring pages that one partition reads before it skips those of the others.
RUN = 16
#: Records in each file of a landed listing; a task holds one file at a time.
FILE_RECORDS = 20_000


def merged_params(params: dict[str, Any] | None) -> dict[str, Any]:
    """Caller parameters merged over the defaults (sort by id, ascending)."""
    return {**DEFAULT_PARAMS, **(params or {})}


def fetch_with_retries(
    fetch: Fetch,
    offset: int,
    limit: int,
    params: dict[str, Any],
    retries: int = DEFAULT_RETRIES,
    wait_seconds: float = 0.0,
) -> list[Any]:
    """One page, retried up to ``retries`` times; the last error is raised."""
    last: Exception | None = None
    for attempt in range(retries):
        try:
            return list(fetch(offset, limit, params))
        except Exception as err:  # the transport decides what an error is
            last = err
            if wait_seconds and attempt + 1 < retries:
                time.sleep(wait_seconds)
    raise RuntimeError(f"page at offset {offset} failed {retries} times") from last


class _Stripe(InputPartition):
    def __init__(self, index: int, stride: int):
        super().__init__(index)
        self.index = index
        self.stride = stride


class _PagedReader(DataSourceReader):
    def __init__(self, options: dict[str, str], fetch: Fetch):
        self.limit = int(options.get("limit", DEFAULT_LIMIT))
        self.retries = int(options.get("retries", DEFAULT_RETRIES))
        self.wait = float(options.get("wait_seconds", 0))
        self.stride = int(options.get("partitions", 1))
        self.params = merged_params(json.loads(options.get("params", "{}")))
        self.fetch = fetch

    def partitions(self) -> list[InputPartition]:
        return [_Stripe(i, self.stride) for i in range(self.stride)]

    def read(self, partition: _Stripe) -> Iterator[tuple[int | None, int, str | None]]:
        for first in itertools.count(partition.index * RUN, partition.stride * RUN):
            for page in range(first, first + RUN):
                records = fetch_with_retries(self.fetch, page * self.limit, self.limit, self.params, self.retries, self.wait)
                if not records:
                    yield None, page, None
                    return
                for i, record in enumerate(records):
                    body = record if isinstance(record, str) else json.dumps(record, ensure_ascii=False, sort_keys=True)
                    yield page * self.limit + i + 1, page, body


def paged_source(fetch: Fetch, name: str = "paged_service") -> type[DataSource]:
    """A data source class bound to one transport; register it with
    ``spark.dataSource.register(paged_source(fetch))`` and read with
    ``spark.read.format("paged_service").option("limit", 50).load()``.
    The output has ``position`` (from 1), ``page_no`` (from 0) and ``body``, and
    a row without position and body for the empty page where a partition ends.
    """

    class PagedServiceSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def schema(self) -> StructType:
            return StructType(
                [StructField("position", LongType()), StructField("page_no", LongType()), StructField("body", StringType())]
            )

        def reader(self, schema: StructType) -> DataSourceReader:
            return _PagedReader(self.options, fetch)

    return PagedServiceSource


def read_listing(
    spark: SparkSession,
    fetch: Fetch,
    limit: int = DEFAULT_LIMIT,
    retries: int = DEFAULT_RETRIES,
    wait_seconds: float = DEFAULT_WAIT,
    partitions: int | None = None,
    params: dict[str, Any] | None = None,
) -> DataFrame:
    """position, page_no and body of every record of a listing.

    Pages are fetched once, now, and kept in the checkpoint folder.  Raises if a
    page fails ``retries`` times, or if records were added or removed meanwhile
    so that the pages don't fit together.
    """
    name = f"paged_{uuid.uuid4().hex}"
    spark.dataSource.register(paged_source(fetch, name))
    options = {"limit": limit, "retries": retries, "wait_seconds": wait_seconds, "params": json.dumps(params or {})}
    options["partitions"] = partitions or spark.sparkContext.defaultParallelism
    found = settle(spark.read.format(name).options(**options).load())
    ends = F.when(F.col("position").isNull(), F.col("page_no"))
    pages = F.when(F.col("position").isNotNull(), F.col("page_no"))
    end, last_page, records, last = found.agg(F.min(ends), F.max(pages), F.count("position"), F.max("position")).first()
    if records and (last_page >= end or records != last):
        raise RuntimeError(f"the listing changed while it was read: {records} records up to position {last}, an empty page {end}")
    return found.where(F.col("position").isNotNull())


class LandedListing:
    """Serves an exported listing page by page from the files that hold it, in order."""

    def __init__(self, files: list[tuple[str, int]], column: str):
        self.files = files
        self.column = column
        self.held: tuple[str, list[str]] = ("", [])

    def _records(self, path: str) -> list[str]:
        if self.held[0] != path:
            files, place = pyarrow.fs.FileSystem.from_uri(path)
            self.held = path, pyarrow.parquet.read_table(place, columns=[self.column], filesystem=files)[self.column].to_pylist()
        return self.held[1]

    def __call__(self, offset: int, limit: int, params: dict[str, Any]) -> list[str]:
        page, start = [], 0
        for path, count in self.files:
            if start < offset + limit and offset < start + count:
                page += self._records(path)[max(0, offset - start) : offset + limit - start]
            start += count
        return page


def landed_listing(listing: DataFrame, record: str = "body", order_col: str = "rec_no") -> LandedListing:
    """A transport for an exported listing: column ``record`` in the order of ``order_col``."""
    path = scratch_root(listing.sparkSession, "listing")
    ordered = listing.select(order_col, F.expr(record).alias("record")).orderBy(order_col)
    ordered.write.option("maxRecordsPerFile", FILE_RECORDS).parquet(path)
    stored = listing.sparkSession.read.schema(ordered.schema).parquet(path).select(order_col, F.col("_metadata.file_path").alias("file"))
    files = stored.groupBy("file").agg(F.min(order_col).alias("first"), F.count(F.lit(1)).alias("records")).collect()
    return LandedListing([(f["file"], f["records"]) for f in sorted(files, key=lambda f: f["first"])], "record")
