"""Text helpers shared by every layer."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def trim_spaces(col: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only.

    Tabs and non-breaking spaces stay, an empty value stays empty and NULL
    stays NULL, so ``'North\\u00a0'`` keeps its non-breaking space.
    """
    return F.trim(as_column(col))


def is_blank(col: Column | str) -> Column:
    """True when the value is NULL or empty after removing outer U+0020 spaces."""
    c = as_column(col)
    return c.isNull() | (trim_spaces(c) == F.lit(""))


def trim_strings(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Trim the named text columns in one projection, keeping column order."""
    wanted = set(cols)
    return df.select(*[trim_spaces(c).alias(c) if c in wanted else F.col(c) for c in df.columns])


def normalize_name(name: str) -> str:
    """Match key for column names that ignores case and underscores."""
    return name.replace("_", "").lower()
