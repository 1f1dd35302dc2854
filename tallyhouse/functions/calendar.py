"""Calendar parts of a zone-less timestamp."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parts(ts: Column) -> dict[str, Column]:
    """year, month, day, time of day as ``HH:mm:ss`` (fraction dropped) and date."""
    return {
        "year": F.year(ts),
        "month": F.month(ts),
        "day": F.dayofmonth(ts),
        "time": F.date_format(ts, "HH:mm:ss"),
        "date": F.to_date(ts),
    }


def ts_lit(value) -> Column:
    """A zone-less timestamp literal.

    Built from text so neither the Python process's zone nor the session zone
    can shift it; microseconds are kept.
    """
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def lit_value(value) -> Column:
    """A literal for a cursor value: zone-less for timestamps, plain otherwise."""
    import datetime as _dt

    if isinstance(value, _dt.datetime):
        return ts_lit(value)
    return F.lit(value)
