"""The engagement score.

score = views + 2 * retention + 5 * likes + 10 * comments.  Dislikes never
count.  The sum is exact: 64-bit arithmetic serves every ordinary row, and
only when it overflows is the sum taken again as a 38-digit decimal (an
intermediate overflow can still end in range when a counter is negative).
A result outside the 64-bit range is null instead of an error, so one bad
message cannot stop a stream.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weights of the score: views, retention, likes, comments.
VIEW_WEIGHT, RETENTION_WEIGHT, LIKE_WEIGHT, COMMENT_WEIGHT = 1, 2, 5, 10

_EXACT = "decimal(38,0)"


def _weighted_terms(views: Column, likes: Column, comments: Column, retention: Column):
    return ((views, VIEW_WEIGHT), (retention.cast("bigint"), RETENTION_WEIGHT),
            (likes, LIKE_WEIGHT), (comments, COMMENT_WEIGHT))


def engagement_score(views: Column, likes: Column, comments: Column,
                     retention: Column) -> Column:
    terms = _weighted_terms(views, likes, comments, retention)
    fast = None
    for value, weight in terms:
        term = F.try_multiply(value, F.lit(weight).cast("bigint"))
        fast = term if fast is None else F.try_add(fast, term)
    exact = None
    for value, weight in terms:
        term = value.cast(_EXACT) * weight
        exact = term if exact is None else exact + term
    inputs_present = views.isNotNull() & likes.isNotNull() & comments.isNotNull() & retention.isNotNull()
    return F.coalesce(fast, F.when(inputs_present, exact.try_cast("bigint")))
