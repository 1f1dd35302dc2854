"""What makes a document of the order system unfit for the typed tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import casts as C
from tallyhouse.functions import json as J


def _failed(value_and_ok: tuple[Column, Column]) -> Column:
    """True for a present value that its cast rejects."""
    return F.coalesce(~value_and_ok[1], F.lit(False))


def _bad_numbers(doc: Column, source: str) -> Column:
    empty = F.array().cast("array<variant>")

    def bad_money(value: Column, path: str) -> Column:
        return _failed(C.decimal_value(value, path, 14, 2))

    if source == "restaurant_docs":
        return F.exists(F.coalesce(J.array(doc, "$.menu"), empty), lambda x: bad_money(x, "$.price"))
    if source == "order_docs":
        items = F.coalesce(J.array(doc, "$.order_items"), empty)
        return bad_money(doc, "$.cost") | F.exists(items, lambda x: bad_money(x, "$.price") | _failed(C.int_value(x, "$.quantity")))
    return F.lit(False)


def document_reason(source: str, doc: Column) -> Column:
    """The first rule that a row of ``source`` with the parsed text ``doc`` breaks, or NULL; missing fields break none.

    Numbers are tested with the types that the loads give them.
    """
    doc_id = J.text(doc, "$._id")

    def bad_time(path: str) -> Column:
        raw = J.text(doc, path)
        return raw.isNotNull() & C.text_timestamp(raw, C.TS_SECONDS_TEXT).isNull()

    times = bad_time("$.update_ts")
    if source == "order_docs":
        times = times | bad_time("$.date")
    return (
        F.when(~J.is_object(doc), F.lit("not_json"))
        .when(doc_id.isNotNull() & (doc_id != F.col("object_id")), F.lit("id_mismatch"))
        .when(times, F.lit("bad_time"))
        .when(_bad_numbers(doc, source), F.lit("bad_number"))
    )


def bad_documents(docs: DataFrame, source: str) -> DataFrame:
    """The rows of ``source`` that break a rule, with the reason.

    A filter would parse the text again for every field it tests.  Exploding an
    array that holds the parsed document keeps it to once.
    """
    parsed = docs.select("object_id", "object_value", "update_ts", F.explode(F.array(J.parse("object_value"))).alias("doc"))
    rows = parsed.select("object_id", "object_value", "update_ts", document_reason(source, F.col("doc")).alias("reason"))
    return rows.where(F.col("reason").isNotNull())
