"""Calendar arithmetic on the ``year`` and ``month`` columns.

A *period* is the human-readable YYYYMM integer ``year * 100 + month``. A *month index* is the number
of months since January of year 0, so subtraction works across year boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, floor, pmod


def period() -> Column:
    return col("year") * 100 + col("month")


def month_index() -> Column:
    return col("year") * 12 + col("month") - 1


def year_from_index(index: Column) -> Column:
    return floor(index / 12).cast("int")


def month_from_index(index: Column) -> Column:
    return (pmod(index, 12) + 1).cast("int")


def period_from_index(index: Column) -> Column:
    return year_from_index(index) * 100 + month_from_index(index)


def window_start(end_period: int, n_months: int) -> int:
    """Return the first period of the ``n_months`` window ending at ``end_period``, e.g. (202602, 3) -> 202512."""
    if n_months < 1:
        raise ValueError(f"a window has at least one month, not {n_months}")
    year, month = divmod(end_period, 100)
    year_offset, month_offset = divmod(month - n_months, 12)
    return (year + year_offset) * 100 + month_offset + 1
