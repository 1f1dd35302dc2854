"""Small helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


#: Rows that a task turns into Python objects at a time.
ROWS = 1000


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def read_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The ``labels`` table of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")


def fold(key: Column, folds: int) -> Column:
    """The fold of a key: the CRC-32 of its decimal text, modulo ``folds``."""
    return F.crc32(key.cast("string").cast("binary")) % F.lit(folds)


def arrow_schema(ddl: str) -> pa.Schema:
    """The Arrow schema of a DDL string; only the driver can parse one."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def arrow_table(schema: pa.Schema, rows: list[tuple]) -> pa.Table:
    """An Arrow table of some rows, or of none."""
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def map_batches(
    df: DataFrame,
    columns: list[str],
    schema: str,
    start: Callable[[], Callable[[pa.RecordBatch], dict[str, object]]],
) -> DataFrame:
    """Run ``start()`` once in each task and its result on each Arrow batch of ``columns``.

    The function gets at most ``ROWS`` rows at a time and returns the output
    columns by name, so that a task holds few texts as Python objects.
    """
    out = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                made = work(batch.slice(at, ROWS))
                yield pa.RecordBatch.from_arrays([pa.array(made[f.name], type=f.type) for f in out], schema=out)

    return df.select(*columns).mapInArrow(run, schema)
