"""Shared helpers for comparing Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

SOURCE_TABLES = (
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


def norm(value):
    if isinstance(value, Decimal):
        text = format(value.normalize(), "f")
        return "0" if text in ("-0", "0") else text
    if isinstance(value, float):
        return repr(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, bool):
        return value
    return value


def bag(rows) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in rows)


def duck_rows(folder: str, sql: str):
    import duckdb

    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con.execute(sql).fetchall()
