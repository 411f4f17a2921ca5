"""Comparisons of two tables: as bags of rows, by key, and by group totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecheck.functions import MONEY_TYPE
from lakecheck.operators.keys import join_null_safe, repeat_rows


def bag_difference(left: DataFrame, right: DataFrame, left_label: str, right_label: str, side_col: str = "side") -> DataFrame:
    """Surplus rows of each side, compared as bags (multisets) of rows.

    A row occurring twice on one side and once on the other is output once.
    Both directions come from one aggregation of per-row counts, so no join
    is needed and a frequent row is reduced before the shuffle.
    """
    cols = left.columns
    tagged = left.select(*cols, F.lit(1).alias("_l"), F.lit(0).alias("_r")).unionByName(
        right.select(*cols, F.lit(0).alias("_l"), F.lit(1).alias("_r"))
    )
    counted = tagged.groupBy(*cols).agg(F.sum("_l").alias("_nl"), F.sum("_r").alias("_nr"))
    surplus = counted.where(F.col("_nl") != F.col("_nr")).select(
        F.when(F.col("_nl") > F.col("_nr"), F.lit(left_label)).otherwise(F.lit(right_label)).alias(side_col),
        *cols,
        F.abs(F.col("_nl") - F.col("_nr")).alias("_n"),
    )
    return repeat_rows(surplus, "_n")


def totals(df: DataFrame, amount: str) -> DataFrame:
    """One row: row count and summed amount."""
    return df.agg(F.count(F.lit(1)).alias("rows"), F.sum(amount).cast(MONEY_TYPE).alias("total"))


def reconcile_totals(left: DataFrame, right: DataFrame, amount: str, left_name: str, right_name: str) -> DataFrame:
    """Row counts and grand totals of two tables side by side with their differences.

    Both tables are tagged and aggregated in one pass with conditional sums,
    so nothing of table size is shuffled and no join is needed.
    """
    tagged = left.select(F.lit(True).alias("_left"), F.col(amount).alias("_amount")).unionByName(
        right.select(F.lit(False).alias("_left"), F.col(amount).alias("_amount"))
    )
    lrows, rrows = f"{left_name}_rows", f"{right_name}_rows"
    ltotal, rtotal = f"{left_name}_total", f"{right_name}_total"
    both = tagged.agg(
        F.count(F.when(F.col("_left"), 1)).alias(lrows),
        F.count(F.when(~F.col("_left"), 1)).alias(rrows),
        F.sum(F.when(F.col("_left"), F.col("_amount"))).cast(MONEY_TYPE).alias(ltotal),
        F.sum(F.when(~F.col("_left"), F.col("_amount"))).cast(MONEY_TYPE).alias(rtotal),
    )
    return both.select(
        lrows,
        rrows,
        (F.col(lrows) - F.col(rrows)).alias("row_difference"),
        ltotal,
        rtotal,
        (F.coalesce(F.col(ltotal), F.lit(0)) - F.coalesce(F.col(rtotal), F.lit(0))).cast(MONEY_TYPE).alias("total_difference"),
    )


def group_totals(df: DataFrame, by: str, amount: str, count_name: str, total_name: str) -> DataFrame:
    return df.groupBy(by).agg(
        F.count(F.lit(1)).alias(count_name), F.sum(amount).cast(MONEY_TYPE).alias(total_name)
    )


def reconcile_groups(
    left: DataFrame, right: DataFrame, by: str, amount: str, left_name: str, right_name: str
) -> DataFrame:
    """Count and total per group on both sides, including groups found on one side only.

    Groups are aggregated first on each side and then joined with a null-safe
    full outer join, so a NULL group matches the other side's NULL group.
    """
    lg = group_totals(left, by, amount, f"{left_name}_count", f"{left_name}_total")
    rg = group_totals(right, by, amount, f"{right_name}_count", f"{right_name}_total")
    both = join_null_safe(lg, rg, [by], "full_outer")
    zero = F.lit(0)
    return both.select(
        by,
        f"{left_name}_count",
        f"{right_name}_count",
        f"{left_name}_total",
        f"{right_name}_total",
        (F.coalesce(F.col(f"{left_name}_count"), zero) - F.coalesce(F.col(f"{right_name}_count"), zero))
        .cast("bigint")
        .alias("count_difference"),
        (F.coalesce(F.col(f"{left_name}_total"), zero) - F.coalesce(F.col(f"{right_name}_total"), zero))
        .cast(MONEY_TYPE)
        .alias("total_difference"),
    )


def compare_values(
    observed: DataFrame,
    expected: DataFrame,
    keys: Sequence[str],
    value: str = "value",
) -> DataFrame:
    """Keyed comparison of an observed and an expected value column.

    One row per key found on either side (NULL keys match), with both values
    and a status: 'missing_observed', 'missing_expected', 'match' or 'mismatch'.
    """
    obs = observed.select(*keys, F.col(value).alias("observed"), F.lit(True).alias("_has_obs"))
    exp = expected.select(*keys, F.col(value).alias("expected"), F.lit(True).alias("_has_exp"))
    both = join_null_safe(obs, exp, list(keys), "full_outer")
    status = (
        F.when(F.col("_has_obs").isNull(), F.lit("missing_observed"))
        .when(F.col("_has_exp").isNull(), F.lit("missing_expected"))
        .when(F.col("observed").eqNullSafe(F.col("expected")), F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    return both.select(*keys, "observed", "expected", status.alias("status"))
