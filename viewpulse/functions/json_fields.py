"""Strictly typed access to the fields of a JSON message.

A message is parsed once into Spark's ``VARIANT`` type, which keeps the JSON
type of every value; each field is then taken out as its own small variant
and converted only when it has the expected JSON type.  ``from_json``
cannot be used for the text fields: it turns a JSON number or array into
its text, while a field that is not a JSON string must read as null.

``json_kind`` classifies a field value as ``absent``, ``null``, ``string``,
``integer`` (a JSON integer in 64-bit range) or ``other``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def framed_json(text: Column) -> Column:
    """The text parsed as the first of two array elements, for ``whole_document``; null when it can't be."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"#end"]')))


def whole_document(framed: Column) -> Column:
    """The JSON document as a variant; null when the text is not JSON.

    The parser stops after the first value, so the text is read as the
    first of two array elements: anything else in it moves or hides the
    second.  An object that repeats a key is not accepted either.
    ``framed`` is read three times: as a column of an earlier projection
    it is parsed only once.

    Field lookups on a document that is not an object (an array, a bare
    string) find nothing, so such a message decodes to all-null fields.
    """
    alone = (F.try_variant_get(framed, "$[1]", "string") == "#end") & F.variant_get(framed, "$[2]", "variant").isNull()
    return F.when(alone, F.variant_get(framed, "$[0]", "variant"))


def parse_message(text: Column) -> Column:
    """``whole_document`` of a text."""
    return whole_document(framed_json(text))


def computed_once(rows: DataFrame, *names: str) -> DataFrame:
    """The same rows; later filters and joins use the columns ``names`` as they are, or all columns.

    Joins add null checks on their keys, which are filters too.  None of
    them is pushed below a generator that makes the columns it reads.
    """
    names = names or tuple(rows.columns)
    return rows.select(*(name for name in rows.columns if name not in names), F.inline(F.array(F.struct(*names))))


def is_json_object(text: Column, parsed: Column) -> Column:
    """True when the text parsed and its first non-blank character is ``{``."""
    return parsed.isNotNull() & text.rlike(r"^\s*\{")


def field_value(obj: Column, name: str) -> Column:
    """The value of top-level field ``name`` as a variant (null if absent)."""
    return F.variant_get(obj, f"$.{name}", "variant")


def json_kind(value: Column) -> Column:
    kind = F.schema_of_variant(value)
    return (F.when(kind.isNull(), F.lit("absent"))
            .when(kind == "VOID", F.lit("null"))
            .when(kind == "STRING", F.lit("string"))
            .when(kind == "BIGINT", F.lit("integer"))
            .otherwise(F.lit("other")))


def json_text(value: Column) -> Column:
    """A field variant holding a JSON string, as text; otherwise null."""
    return F.when(F.schema_of_variant(value) == "STRING",
                  F.variant_get(value, "$", "string"))


def json_long(value: Column) -> Column:
    """A field variant holding a JSON integer in 64-bit range; otherwise null."""
    return F.when(F.schema_of_variant(value) == "BIGINT",
                  F.variant_get(value, "$", "bigint"))
