"""Money arithmetic in exact decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakecheck.functions.parse import MONEY_TYPE
from lakecheck.functions.text import as_column


def total_amount(col: Column | str) -> Column:
    """Aggregate: sum of a money column as ``decimal(18,2)``; NULL over no values."""
    return F.sum(as_column(col)).cast(MONEY_TYPE)


def average_amount(col: Column | str) -> Column:
    """Aggregate: mean of the non-NULL values, rounded half up to whole cents."""
    c = as_column(col)
    return safe_ratio(F.sum(c), F.count(c))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` rounded half up to cents; NULL when the denominator is 0.

    Decimal division keeps enough scale that rounding to two places is exact.
    """
    return F.round(F.try_divide(numerator.cast("decimal(38,2)"), denominator.cast("decimal(38,0)")), 2).cast(
        MONEY_TYPE
    )
