"""Strict casts from JSON fields.

Each cast returns NULL for a missing value and NULL for a value that fails, and
a companion ``*_ok`` test tells the two apart, so callers can either reject
the record, report the field or fail the load.

* integers accept a JSON integer or a quoted integer; ``4.5`` and ``"5.0"`` fail;
* decimals accept a JSON number or a quoted number and round half away from
  zero to the target scale; overflow fails;
* timestamps accept ``yyyy-MM-dd HH:mm:ss`` with an optional fraction of up to
  six digits and no zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions import json as J

INT_TEXT = r"^-?[0-9]+$"
NUMBER_TEXT = r"^-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?$"
NUMBER_TYPES = rf"^(DECIMAL.*|DOUBLE|FLOAT|{'|'.join(J.INTEGRAL_VARIANT_TYPES)})$"
TS_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"
TS_SECONDS_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _is_number(doc: Column, path: str) -> Column:
    """One test of the type, as Spark reads the field again for each mention of it."""
    return J.variant_type(doc, path).rlike(NUMBER_TYPES)


def _accepted(raw: Column, value: Column) -> Column:
    """Whether a present field gave a value; NULL when the field is absent."""
    return F.when(raw.isNotNull(), value.isNotNull())


def int_value(doc: Column, path: str, sql_type: str = "int") -> tuple[Column, Column]:
    """(value, ok) for an integer field; ok is NULL when the field is absent."""
    raw = J.text(doc, path)
    kind = J.variant_type(doc, path)
    shaped = kind.isin(*J.INTEGRAL_VARIANT_TYPES) | ((kind == "STRING") & raw.rlike(INT_TEXT))
    value = F.when(shaped, raw.try_cast(sql_type))
    return value, _accepted(raw, value)


def decimal_value(doc: Column, path: str, precision: int, scale: int) -> tuple[Column, Column]:
    """(value, ok) for a money field; more than ``scale`` places round half away from zero."""
    raw = J.text(doc, path)
    kind = J.variant_type(doc, path)
    shaped = _is_number(doc, path) | ((kind == "STRING") & F.trim(raw).rlike(NUMBER_TEXT) & (F.trim(raw) == raw))
    value = F.when(shaped, raw.try_cast(f"decimal({precision},{scale})"))
    return value, _accepted(raw, value)


def timestamp_value(doc: Column, path: str, pattern: str = TS_TEXT) -> tuple[Column, Column]:
    """(value, ok) for a zone-less timestamp written as text."""
    raw = J.text(doc, path)
    kind = J.variant_type(doc, path)
    shaped = (kind == "STRING") & raw.rlike(pattern)
    value = F.when(shaped, raw.try_cast("timestamp_ntz"))
    return value, _accepted(raw, value)


def text_timestamp(col: Column, pattern: str = TS_TEXT) -> Column:
    """Strict parse of a text column into ``timestamp_ntz``; NULL when it does not fit."""
    return F.when(col.rlike(pattern), col.try_cast("timestamp_ntz"))
