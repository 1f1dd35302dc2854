"""Versioned Parquet tables with load cursors, committed through one log.

Parquet directories cannot be updated in place and a job must not overwrite
the path it is reading, so every load writes a new part ``<root>/<table>/v<version>``
and then appends one row to the commit log ``<root>/_commits/table_name=<table>``:
the parts that make up the table, the load's cursor, and the versions of the
tables it read.  A load that adds or updates rows writes just these.  Of updated
rows with one key the newest counts, which readers find when a table has several
parts.  Small parts of such tables are folded into the next write as soon as
they exceed half of the part before, so that a table of n rows has about log n
parts and each row is rewritten about as often, whatever the size of the batches.

Each table has its own log folder, so loads of different tables can commit
concurrently.  Readers follow the log to the newest committed version.  A crash
after the data write but before the commit leaves an orphan folder that the
next run overwrites, so a rerun gives the same tables (the cursor is saved only
after its data).

One writer per warehouse root is assumed.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import astuple, dataclass, replace
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from tallyhouse.operators.dedup import latest_per_key

COMMIT_SCHEMA = (
    "table_name string, version long, parts array<struct<version: long, rows: long>>, keys array<string>, newer_by array<string>, "
    "last_id long, last_ts timestamp_ntz, inputs map<string, long>, committed_at timestamp_ntz"
)


@dataclass(frozen=True)
class Commit:
    table_name: str
    version: int
    parts: tuple[tuple[int, int], ...]  # version and rows of each
    keys: tuple[str, ...]
    newer_by: tuple[str, ...]
    last_id: int | None
    last_ts: dt.datetime | None
    inputs: dict[str, int] | None


def parts_to_keep(rows: list[int]) -> int:
    """How many of a table's parts stay when the next one is written; the others are folded into it."""
    kept, after = len(rows), rows[-1] if rows else 0
    for at in range(len(rows) - 2, -1, -1):
        if rows[at] >= 2 * after:
            break
        kept, after = at, after + rows[at]
    return kept


def newest(rows: DataFrame, keys: list[str] | tuple[str, ...], newer_by: list[str] | tuple[str, ...]) -> DataFrame:
    """The newest row of each key, with the columns in their order."""
    if set(keys) == set(rows.columns):
        return rows.distinct()
    return latest_per_key(rows, list(keys), list(newer_by)).select(*rows.columns)


class Warehouse:
    """A folder of versioned tables and their load cursors."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._log = f"{self.root}/_commits"
        self._latest: dict[str, Commit] = self._read_log()
        #: The versions of the tables that each load reads in this pass; saved with its own.
        self.inputs: dict[str, dict[str, int]] = {}

    def _read_log(self, name: str | None = None, version: int | None = None) -> dict[str, Commit]:
        """Every table's last commit, or that of one table's version."""
        try:
            log = self.spark.read.schema(COMMIT_SCHEMA).parquet(self._log)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise  # an unreadable log isn't an empty warehouse
            return {}
        if name is not None:
            log = log.where((F.col("table_name") == name) & (F.col("version") == version))
        latest = log.groupBy("table_name").agg(F.max_by(F.struct(*log.columns), F.struct("version", "committed_at")).alias("c")).select("c.*")
        return {
            r["table_name"]: Commit(
                r["table_name"], r["version"], tuple(map(tuple, r["parts"])), tuple(r["keys"]), tuple(r["newer_by"]), r["last_id"], r["last_ts"], r["inputs"]
            )
            for r in latest.collect()
        }

    def _folder(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/v{version:06d}"

    def _rows(self, c: Commit, parts: tuple[tuple[int, int], ...], later: DataFrame | None = None) -> DataFrame:
        """The rows of some parts of a table, and of a batch that follows them; of each key the one that counts."""
        folders = [self._folder(c.table_name, version) for version, _ in parts]
        if c.keys and not c.newer_by:  # the order of writing decides
            rows = [self.spark.read.parquet(f).withColumn("_part", F.lit(i)) for i, f in enumerate(folders)]
            later = later if later is None else later.withColumn("_part", F.lit(len(folders)))
        else:
            rows = [self.spark.read.parquet(*folders)]
        together = reduce(DataFrame.unionByName, rows if later is None else [*rows, later])
        if c.keys and (later is not None or len(parts) > 1):
            together = newest(together, c.keys, c.newer_by or ["_part"])
        return together.drop("_part")

    # -- reading -------------------------------------------------------
    def commit(self, name: str) -> Commit | None:
        return self._latest.get(name)

    def has(self, name: str) -> bool:
        return name in self._latest

    def table(self, name: str) -> DataFrame | None:
        """The newest committed version of a table, or None before its first load."""
        c = self._latest.get(name)
        return None if c is None else self.as_of(c)

    def as_of(self, c: Commit) -> DataFrame:
        """A table as it was committed."""
        return self._rows(c, c.parts)

    def table_as_read_by(self, reader: str, name: str) -> DataFrame | None:
        """The version of a table that ``reader`` was last made from; None if that isn't known."""
        c = self._latest.get(reader)
        version = (c.inputs or {}).get(name) if c else None
        return self.as_of(self._read_log(name, version)[name]) if version else None

    def unchanged(self, name: str) -> bool:
        """Whether a table was written from the same inputs as this pass reads."""
        c = self._latest.get(name)
        return c is not None and c.inputs is not None and c.inputs == self.inputs.get(name)

    def cursor_id(self, name: str, default: int | None = None) -> int | None:
        c = self._latest.get(name)
        return default if c is None or c.last_id is None else c.last_id

    def cursor_ts(self, name: str, default: dt.datetime | None = None) -> dt.datetime | None:
        c = self._latest.get(name)
        return default if c is None or c.last_ts is None else c.last_ts

    def cursors(self) -> DataFrame:
        """One row per load: workflow_key, last_id, last_ts."""
        rows = [(c.table_name, c.last_id, c.last_ts) for c in sorted(self._latest.values(), key=lambda c: c.table_name)]
        schema = StructType(
            [
                StructField("workflow_key", StringType(), False),
                StructField("last_id", LongType(), True),
                StructField("last_ts", TimestampNTZType(), True),
            ]
        )
        return self.spark.createDataFrame(rows, schema)

    # -- writing -------------------------------------------------------
    def write(self, name: str, df: DataFrame, last_id: int | None = None, last_ts: dt.datetime | None = None) -> DataFrame:
        """Replace ``name``, then commit it with its cursor.

        A cursor argument left as None keeps the previous cursor, so a load
        that read nothing leaves its cursor where it was.
        """
        return self._commit_part(name, df, (), (), (), last_id, last_ts)

    def append(self, name: str, df: DataFrame, last_id: int | None = None, last_ts: dt.datetime | None = None) -> DataFrame:
        """Add rows that the table doesn't hold yet; they are written once, as a part of their own."""
        prev = self._latest.get(name)
        return self._commit_part(name, df, prev.parts if prev else (), (), (), last_id, last_ts)

    def upsert(
        self,
        name: str,
        df: DataFrame,
        keys: list[str],
        newer_by: list[str],
        last_id: int | None = None,
        last_ts: dt.datetime | None = None,
    ) -> DataFrame:
        """Add or update the rows of ``df``, which has one row for each key.

        Of the rows with one key that the table has received, the greatest by
        ``newer_by`` counts, in whatever order they came and how often; without
        such columns the last one written counts.  A batch without rows leaves
        the table's version as it is.
        """
        prev = self._latest.get(name)
        parts = prev.parts if prev else ()
        kept = parts_to_keep([rows for _, rows in parts])
        if parts[kept:]:
            df = self._rows(replace(prev, keys=tuple(keys), newer_by=tuple(newer_by)), parts[kept:], df)
        return self._commit_part(name, df, parts[:kept], tuple(keys), tuple(newer_by), last_id, last_ts)

    def _commit_part(self, name, df, parts, keys, newer_by, last_id, last_ts) -> DataFrame:
        prev = self._latest.get(name)
        version = 1 if prev is None else prev.version + 1
        df.write.mode("overwrite").parquet(self._folder(name, version))
        rows = self.spark.read.schema(df.schema).parquet(self._folder(name, version)).count()
        if rows or prev is None or parts != prev.parts:
            parts = (*parts, (version, rows))
        else:
            version = prev.version
        self._append_commit(Commit(name, version, parts, keys, newer_by, last_id, last_ts, self.inputs.get(name)))
        return self.table(name)

    def confirm(self, name: str, last_ts: dt.datetime) -> DataFrame:
        """Save a new cursor for a table that stays as it is."""
        self._append_commit(replace(self._latest[name], last_ts=last_ts))
        return self.table(name)

    def _append_commit(self, c: Commit) -> None:
        prev = self._latest.get(c.table_name)
        if prev is not None:
            c = replace(c, last_id=prev.last_id if c.last_id is None else c.last_id, last_ts=prev.last_ts if c.last_ts is None else c.last_ts)
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        row = self.spark.createDataFrame([(*astuple(c), now)], COMMIT_SCHEMA)
        row.drop("table_name").coalesce(1).write.mode("append").parquet(f"{self._log}/table_name={c.table_name}")
        self._latest[c.table_name] = c

    def row_count(self, name: str) -> int:
        df = self.table(name)
        return 0 if df is None else df.count()
