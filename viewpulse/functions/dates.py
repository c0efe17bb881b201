"""Upload dates and ISO time stamps.

Upload dates arrive as text in three accepted forms: ``yyyy-MM-dd``, an ISO
time whose part before ``T`` is such a date, and ``MM/dd/yyyy``.  Anything
else, impossible calendar dates (``2026-02-30``) and empty text included,
reads as null, or fails the job in strict mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_YMD = r"^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}.*)?\z"
_MDY = r"^\d{2}/\d{2}/\d{4}\z"


def parse_upload_date(text: Column, strict: bool = False) -> Column:
    """Text -> date under the accepted forms; null (or an error) otherwise."""
    parsed = F.coalesce(
        F.when(text.rlike(_YMD), F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")),
        F.when(text.rlike(_MDY), F.try_to_date(text, "MM/dd/yyyy")),
    )
    if not strict:
        return parsed
    return F.when(text.isNull() | parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit("unparsable upload date: "), text)))


def parse_event_time(text: Column) -> Column:
    """An ISO time as a time stamp; null unless it begins with a full date.

    Without a date, Spark would add that of the day on which the job runs.
    """
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}"), F.try_to_timestamp(text))


def iso_stamp(ts: Column) -> Column:
    """ISO-8601 text of a time stamp in UTC with microseconds and ``Z``."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
