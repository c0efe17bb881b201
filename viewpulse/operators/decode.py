"""Decoding and scoring topic messages into observations.

A message is UTF-8 JSON.  When the value is null, empty or not a JSON
object, every field is null; otherwise each field is read by exact name and
must carry its JSON type (text fields JSON strings, counters JSON integers)
or it reads as null.  Null counters become 0, the upload date and duration
are typed, ``extraction_date`` becomes ``event_time`` and the score is
added.  Bad messages are kept and score like any other record;
``classify_messages`` says which field of a record fails and how.

The message is parsed once per record, in a projection of its own.
Catalyst pushes filters below the projections, and a pushed filter on a
decoded field parses the message again for each use of it.  Callers filter
decoded rows after an aggregation, or take them through
``json_fields.computed_once`` before they filter or join them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewpulse import schemas
from viewpulse.functions.dates import parse_event_time, parse_upload_date
from viewpulse.functions.durations import duration_seconds
from viewpulse.functions.json_fields import (
    field_value, framed_json, is_json_object, json_kind, json_long, json_text, whole_document,
)
from viewpulse.functions.scoring import engagement_score

_TEXT = "_text"
_FRAMED = "_framed"
_DOC = "_doc"


def _field(name: str) -> str:
    return f"_f_{name}"


def message_fields(df: DataFrame, value_col: str = "value",
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse each message once and split it into one variant per field.

    Output: ``keep``, ``_text`` (the message text), ``_doc`` (the parsed
    document) and ``_f_<field>`` for every message field.
    """
    parsed = df.select(*keep, F.col(value_col).cast("string").alias(_TEXT))
    parsed = parsed.select(*keep, _TEXT, framed_json(F.col(_TEXT)).alias(_FRAMED))
    parsed = parsed.select(*keep, _TEXT, whole_document(F.col(_FRAMED)).alias(_DOC))
    return parsed.select(*keep, _TEXT, _DOC,
                         *[field_value(F.col(_DOC), n).alias(_field(n))
                           for n in schemas.MESSAGE_FIELDS])


def _duration(value: Column) -> Column:
    return F.coalesce(json_long(value), duration_seconds(json_text(value)))


def typed_columns() -> dict[str, Column]:
    """Typed message fields from the ``_f_<field>`` variants (counters unfilled)."""
    cols: dict[str, Column] = {}
    for name in schemas.TEXT_FIELDS:
        cols[name] = json_text(F.col(_field(name)))
    for name in schemas.COUNTER_FIELDS:
        cols[name] = json_long(F.col(_field(name)))
    cols["upload_date_text"] = json_text(F.col(_field("upload_date")))
    cols["duration"] = _duration(F.col(_field("duration")))
    cols["extraction_date"] = json_text(F.col(_field("extraction_date")))
    return cols


def score_observations(df: DataFrame) -> DataFrame:
    """Fill null counters with 0 and add retention and engagement score."""
    filled = df.withColumns({c: F.coalesce(F.col(c), F.lit(0).cast("bigint"))
                             for c in schemas.COUNTER_FIELDS})
    filled = filled.withColumn("retention", F.lit(schemas.RETENTION).cast("int"))
    return filled.withColumn("engagement_score", engagement_score(
        F.col("view_count"), F.col("like_count"), F.col("comment_count"),
        F.col("retention")))


OBSERVATION_COLUMNS = ("id", "title", "platform", *schemas.COUNTER_FIELDS, "country",
                       "locality", "upload_date", "duration", "extraction_date",
                       "event_time")


def decode_messages(topic: DataFrame, keep: tuple[str, ...] = ("partition", "offset"),
                    processing_time: bool = False, value_col: str = "value") -> DataFrame:
    """Topic records -> scored observations, one row per record.

    ``keep`` names input columns carried through.  With ``processing_time``
    the row also gets ``timestamp``, the processing time of its batch.
    """
    fields = message_fields(topic, value_col, keep)
    typed = fields.select(*keep, *[c.alias(n) for n, c in typed_columns().items()])
    typed = typed.withColumns({
        "upload_date": parse_upload_date(F.col("upload_date_text")),
        "event_time": parse_event_time(F.col("extraction_date")),
    })
    ordered = [*keep, *OBSERVATION_COLUMNS]
    if processing_time:
        typed = typed.withColumn("timestamp", F.current_timestamp())
        ordered.append("timestamp")
    return score_observations(typed).select(*ordered, "retention", "engagement_score")


def classify_messages(topic: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Per record and field, the JSON kind and whether the value is usable.

    Output columns: ``keep``; ``decodable`` (the value is a JSON object);
    for each message field ``<field>_kind`` (absent, null, string, integer,
    other) and ``<field>_ok`` (present and usable under the decoding rules);
    and ``score_ok`` (the score stays in 64-bit range).
    """
    fields = message_fields(topic, "value", keep)
    cols: dict[str, Column] = {
        "decodable": is_json_object(F.col(_TEXT), F.col(_DOC)).alias("decodable")}
    for name in schemas.MESSAGE_FIELDS:
        cols[f"{name}_kind"] = json_kind(F.col(_field(name)))
    typed = typed_columns()
    # A string or 64-bit integer variant always converts, so the kind alone
    # decides validity of text fields and counters (no value is extracted).
    for name in schemas.TEXT_FIELDS:
        cols[f"{name}_ok"] = F.schema_of_variant(F.col(_field(name))) == "STRING"
    for name in schemas.COUNTER_FIELDS:
        cols[f"{name}_ok"] = F.schema_of_variant(F.col(_field(name))) == "BIGINT"
    cols["duration_ok"] = typed["duration"].isNotNull()
    cols["upload_date_ok"] = parse_upload_date(typed["upload_date_text"]).isNotNull()
    cols["extraction_date_ok"] = parse_event_time(typed["extraction_date"]).isNotNull()
    counters = {n: F.coalesce(typed[n], F.lit(0).cast("bigint")) for n in schemas.COUNTER_FIELDS}
    cols["score_ok"] = engagement_score(counters["view_count"], counters["like_count"],
                                        counters["comment_count"],
                                        F.lit(schemas.RETENTION)).isNotNull()
    return fields.select(*keep, *[c.alias(n) for n, c in cols.items()])
