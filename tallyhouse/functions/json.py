"""JSON field access that keeps text exact and numbers strict.

Documents are parsed once into a VARIANT column and fields are read from it as
text, then cast strictly.  Reading a number straight into an integer type would
truncate ``4.5`` to ``4``; reading through ``get_json_object`` goes through a
double and loses cents on large amounts.  Text read from a VARIANT keeps case,
spaces, Unicode and embedded quotes exactly as written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGRAL_VARIANT_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def parse(col: Column | str, strict: bool = False) -> Column:
    """Parse JSON text into a VARIANT.

    With ``strict`` malformed text fails the job; otherwise it gives NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.parse_json(c) if strict else F.try_parse_json(c)


def field(doc: Column, path: str) -> Column:
    """The variant value at a JSON path such as ``$.user.id``; NULL if absent."""
    return F.try_variant_get(doc, path, "variant")


def text(doc: Column, path: str) -> Column:
    """A field as text.  JSON null and a missing key both give NULL."""
    return F.try_variant_get(doc, path, "string")


def variant_type(doc: Column, path: str) -> Column:
    """The JSON type of a field as VARIANT reports it (``BIGINT``, ``STRING`` ...)."""
    return F.schema_of_variant(field(doc, path))


def is_object(doc: Column) -> Column:
    """True when the parsed document is a JSON object, with or without an ``_id``.

    Only objects can be read as a struct.  The type of a whole document would
    take a walk through all its fields.
    """
    return F.try_variant_get(doc, "$", "struct<_id: variant>").isNotNull()


def array(doc: Column, path: str) -> Column:
    """A JSON array as ``array<variant>``; anything else gives NULL."""
    return F.try_variant_get(doc, path, "array<variant>")
