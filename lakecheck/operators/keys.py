"""Keyed operators that stay safe when one key holds a large share of the rows.

Picking one row per key is written as an aggregation (the minimum of a struct
whose leading fields are the ordering), not as a window: Spark then reduces
every partition locally before the shuffle, so a hot key arrives at its
reducer as one row per map task instead of all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: Rows with a NULL key are joined in this many parts.
NULL_KEY_PARTS = 1024

#: Copies of a row that one task emits at a time.
COPIES_PER_PART = 100_000

#: Rows that :func:`spread_by_keys` gives to a task, about.
ROWS_PER_TASK = 400_000


def nulls_first(col: Column | str) -> list[Column]:
    """Sort fields that put NULL before every value when compared ascending."""
    c = F.col(col) if isinstance(col, str) else col
    return [c.isNotNull(), c]


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    last: bool = False,
) -> DataFrame:
    """One row per key: the first (or last) row by ``order``; NULL keys form one group.

    ``order`` should make rows of a key unique, except for rows that are
    identical copies, where any copy is the same answer.
    """
    payload = [c for c in df.columns if c not in keys]
    fields = [o.alias(f"_o{i}") for i, o in enumerate(order)] + [F.col(c).alias(c) for c in payload]
    pick = F.max if last else F.min
    picked = df.groupBy(*keys).agg(pick(F.struct(*fields)).alias("_pick"))
    return picked.select(*[F.col(k) for k in keys], *[F.col(f"_pick.{c}").alias(c) for c in payload])


def tasks_for(*tables: DataFrame) -> int:
    """How many tasks share the rows of ``tables`` so that each gets about :data:`ROWS_PER_TASK`.

    The rows are counted, which is quick for stored tables: Parquet files know their number.
    """
    return sum(t.count() for t in tables) // ROWS_PER_TASK + 1


def spread_by_keys(df: DataFrame, keys: Sequence[str], tasks: int) -> DataFrame:
    """``df`` dealt by ``keys`` over ``tasks`` tasks, for joins and aggregations by these keys.

    The session has one number of shuffle partitions for every size of table, so what a task holds would grow with the
    table.  Where that number is enough, ``df`` stays as it is.  No key may hold a large share of the rows.
    """
    return df.repartition(tasks, *keys) if _needs_more_tasks(df, tasks) else df


def _needs_more_tasks(df: DataFrame, tasks: int) -> bool:
    return tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def aggregate_by_key(df: DataFrame, key: str, tasks: int, *aggregates: Column) -> DataFrame:
    """``aggregates`` per value of ``key``, NULL as one group, dealt over ``tasks`` tasks like :func:`spread_by_keys`.

    Rows with a NULL key, which may be very many, are reduced where they lie before they meet in one task.
    """
    if not _needs_more_tasks(df, tasks):
        return df.groupBy(key).agg(*aggregates)
    known = df.where(F.col(key).isNotNull()).repartition(tasks, key).groupBy(key).agg(*aggregates)
    return known.unionByName(df.where(F.col(key).isNull()).groupBy(key).agg(*aggregates))


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on equal keys where NULL equals NULL; the key columns appear once."""
    renamed = right.select(*[F.col(c).alias(f"__r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys]
    joined = left.join(renamed, on=cond, how=how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined
    if how in ("right", "right_outer", "full", "full_outer", "outer"):
        out = [
            F.when(left[k].isNull() & renamed[f"__r_{k}"].isNotNull(), renamed[f"__r_{k}"])
            .otherwise(left[k])
            .alias(k)
            if k in keys
            else left[k]
            for k in left.columns
        ]
        return joined.select(*out, *[renamed[c] for c in renamed.columns if not c.startswith("__r_")])
    return joined.drop(*[f"__r_{k}" for k in keys])


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row frame (an ungrouped aggregate) to every row of ``df``.

    The one-row side is broadcast and joined on a constant key, so each task
    reads it once and no pairs beyond one per row are formed.
    """
    key = "_scalar_key"
    right = F.broadcast(one_row.limit(1).withColumn(key, F.lit(1)))
    return df.withColumn(key, F.lit(1)).join(right, key, "inner").drop(key)


def join_key_aggregate(rows: DataFrame, per_key: DataFrame, key: str) -> DataFrame:
    """Attach a per-key aggregate (one row per key, NULL as one key) to every row of ``rows``.

    One equi-join does it all.  Rows with a NULL key, which may be a very large group, are dealt over
    :data:`NULL_KEY_PARTS` parts by their content, and the aggregate's NULL row is repeated once for each part.
    """
    parts = F.sequence(F.lit(0), F.lit(NULL_KEY_PARTS - 1))
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in rows.columns]), F.lit(NULL_KEY_PARTS)).cast("int")
    left = rows.withColumn("_part", F.when(F.col(key).isNull(), spread).otherwise(0))
    right = per_key.withColumn("_part", F.explode(F.when(F.col(key).isNull(), parts).otherwise(F.array(F.lit(0)))))
    return join_null_safe(left, right, [key, "_part"]).drop("_part")


def repeat_rows(df: DataFrame, count_col: str, index_col: str | None = None) -> DataFrame:
    """Emit each row ``count_col`` times (the column is dropped); a count below 1 emits none.

    ``index_col`` numbers the copies of a row 0, 1, 2, ...  A row is first cut into parts of at most
    :data:`COPIES_PER_PART` copies, which are dealt anew, so neither an array nor a task grows with the copies of one row.
    """
    n, size = F.col(count_col).cast("long"), F.lit(COPIES_PER_PART).cast("long")
    begins = F.sequence(F.lit(0).cast("long"), n - 1, size)
    parts = df.where(n > 0).withColumn("_begin", F.explode(begins)).repartition("_begin", *df.columns)
    ends = F.least(F.col("_begin") + size, n) - 1
    repeated = parts.withColumn("_copy", F.explode(F.sequence(F.col("_begin"), ends))).drop(count_col, "_begin")
    return repeated.withColumnRenamed("_copy", index_col) if index_col else repeated.drop("_copy")
