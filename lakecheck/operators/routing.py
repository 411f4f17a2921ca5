"""Route rows to accepted or rejected with the first reason that applies.

A rule is a reason text and a boolean column that is true when the row breaks
the rule.  Rules are tested in order and a NULL test counts as not broken, so
the caller decides how NULLs fail (for example a NULL status is written as
``status.isNull() | ~status.isin(...)``).  Every row gets exactly one outcome,
so accepted plus rejected always equals the input.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    reason: str
    broken: Column


def first_reason(rules: Sequence[Rule]) -> Column:
    """The reason of the first broken rule, NULL when the row passes every rule."""
    expr = None
    for rule in rules:
        test = F.coalesce(rule.broken, F.lit(False))
        expr = F.when(test, F.lit(rule.reason)) if expr is None else expr.when(test, F.lit(rule.reason))
    return expr if expr is not None else F.lit(None).cast("string")


def classify(df: DataFrame, rules: Sequence[Rule], reason_col: str = "rejection_reason") -> DataFrame:
    """Add ``reason_col``: the first broken rule's reason, NULL for accepted rows."""
    return df.withColumn(reason_col, first_reason(rules))


def outside_domain(col: Column | str, allowed: Sequence[str]) -> Column:
    """True when the value is NULL or not exactly one of ``allowed``."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | ~c.isin(*allowed)


def lookup(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, carry: Sequence[str], flag: str) -> DataFrame:
    """Left-join a dimension, adding ``flag`` (key found) and the ``carry`` columns.

    Dimension keys must be unique (a documented precondition, see
    ``check_cardinality``); then the join keeps the fact's row count.  A NULL
    fact key never matches.  The planner picks broadcast or a shuffle join from
    the measured dimension size, and adaptive execution splits a hot fact key.
    """
    right = dim.select(
        F.col(dim_key).alias(f"_lk_{flag}"),
        F.lit(True).alias(flag),
        *[F.col(c).alias(c) for c in carry],
    )
    joined = fact.join(right, fact[fact_key] == right[f"_lk_{flag}"], "left").drop(f"_lk_{flag}")
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def flag_keys(df: DataFrame, keys: DataFrame, key: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: the row's non-NULL ``key`` occurs in ``keys`` (for example, already loaded).

    The key set is de-duplicated first, so the join keeps the row count; a
    NULL key never matches.
    """
    distinct = keys.select(key).where(F.col(key).isNotNull()).distinct()
    marked = distinct.select(F.col(key).alias(f"_k_{flag}"), F.lit(True).alias(flag))
    joined = df.join(marked, df[key] == marked[f"_k_{flag}"], "left").drop(f"_k_{flag}")
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
