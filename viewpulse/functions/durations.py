"""Video durations in seconds.

Accepted: ISO-8601 durations built from day, hour, minute and second parts
(``P1DT2H``, ``PT4M13S``, ``P0D``) and bare non-negative integers written as
digits.  Everything else, weeks, years, fractions and junk included, is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The whole accepted ISO form; checked once per value.
_ISO = r"^P(?:\d+D)?(?:T(?=\d)(?:\d+H)?(?:\d+M)?(?:\d+S)?)?\z"
_DIGITS = r"^\d+\z"
# Once the form is known, each part is found by its unit letter.
_PARTS = ((r"(\d+)D", 86400), (r"(\d+)H", 3600), (r"(\d+)M", 60), (r"(\d+)S", 1))


def _part(text: Column, pattern: str) -> Column:
    value = F.regexp_extract(text, pattern, 1)
    return F.when(value == "", F.lit(0).cast("bigint")).otherwise(value.try_cast("bigint"))


def _weighted(text: Column) -> Column:
    total = F.lit(0).cast("bigint")
    for pattern, weight in _PARTS:
        total = F.try_add(total, F.try_multiply(_part(text, pattern), F.lit(weight)))
    return total


def duration_seconds(text: Column) -> Column:
    """Seconds of a duration text; null when it is not an accepted form."""
    iso = text.rlike(_ISO) & (text != "P")
    return (F.when(iso, _weighted(text))
            .when(text.rlike(_DIGITS), text.try_cast("bigint")))
