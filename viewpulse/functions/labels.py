"""Display labels of the dashboard headline."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TITLE_CHARS = 30


def title_label(title: Column) -> Column:
    """First 30 characters and ``...``, always, even for short titles."""
    return F.concat(F.substring(title, 1, TITLE_CHARS), F.lit("..."))


def whole_average(total: Column, count: Column) -> Column:
    """``total / count`` as a whole number, halves to even; null without a total.

    Exact for any total of 64-bit integers, which a floating-point mean is not.
    """
    total, count = total.cast("decimal(38,0)"), count.cast("decimal(20,0)")
    rest = F.pmod(total, count)
    down = ((total - rest) / count).cast("decimal(38,0)")
    up = (2 * rest > count) | ((2 * rest == count) & (F.pmod(down, F.lit(2)) == 1))
    return F.when(count > 0, down + F.when(up, 1).otherwise(0)).cast("bigint")


def views_label(views: Column) -> Column:
    """Whole number with a comma every three digits, such as ``1,234,567``."""
    return F.format_number(views, 0)
