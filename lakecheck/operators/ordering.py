"""Positions in a total order, computed without sending a group to one task.

``row_number()`` over ``Window.partitionBy(key)`` sorts every row of a key in a
single task, and ``lead()`` over a window partitioned by pipeline does the same
for every run of that pipeline.  When one key holds a third of the data, that
task is the whole job.  The operators here instead:

1. range-partition the rows by the full ordering (Spark samples the ordering
   to pick boundaries, so even one hot key is spread over many partitions),
2. number rows inside each partition with ``monotonically_increasing_id``,
3. store that result as a table in the shared folder (so partition contents are
   fixed even if an executor is lost and work is retried), and
4. add the row counts of all earlier partitions, a table with one row per
   partition that is small by construction and broadcast.

Ranks inside a key then follow from an aggregation (the first position of
each key) and a join; the next row of a group is a join on position + 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakecheck.operators.keys import join_null_safe, repeat_rows, spread_by_keys, tasks_for
from lakecheck.sources.store import TableStore

#: Numbers of the last ordering column that :func:`rank_from_counts` sorts together.
CELL_NUMBERS = 100_000
_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def with_global_index(df: DataFrame, order: Sequence[Column], index_col: str = "_pos") -> DataFrame:
    """Add the 0-based position of each row in the total order ``order``.

    ``order`` must be a total order (ties only between rows whose relative
    position does not matter); positions are consecutive.
    """
    fields = [o.alias(f"_g{i}") for i, o in enumerate(order)]
    keyed = df.select("*", *fields)
    sort_cols = [F.col(f"_g{i}").asc_nulls_first() for i in range(len(fields))]
    tagged = (
        keyed.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select(
            *df.columns,
            F.spark_partition_id().alias("_pid"),
            F.monotonically_increasing_id().alias("_mid"),
        )
    )
    tagged = TableStore.for_job(df.sparkSession, "global_order").write("rows", tagged)
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), _LOCAL_BITS)
    return tagged.join(F.broadcast(offsets), "_pid").select(
        *df.columns, (F.col("_offset") + local).alias(index_col)
    )


def rank_within_groups(df: DataFrame, keys: Sequence[str], order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Number the rows of each key 1, 2, 3, ... by ``order``; NULL keys form one group.

    Equivalent to ``row_number()`` over ``Window.partitionBy(keys).orderBy(order)``, but a key's rows are spread over
    many tasks however many there are: a rank is the distance from the key's first position in the global order of
    :func:`with_global_index`.
    """
    key_order = [c for k in keys for c in (F.col(k).isNotNull(), F.col(k))]
    indexed = with_global_index(df, [*key_order, *order], "_pos")
    firsts = indexed.groupBy(*keys).agg(F.min("_pos").alias("_first"))
    joined = join_null_safe(indexed, firsts, list(keys), "inner")
    return joined.select(
        *df.columns, (F.col("_pos") - F.col("_first") + 1).cast("int").alias(rank_col)
    )


def rank_from_counts(
    df: DataFrame, keys: Sequence[str], coarse: Sequence[str], number: str, rank_col: str = "rank"
) -> DataFrame:
    """Number the rows of each key 1, 2, 3, ... by the ``coarse`` columns, then by the whole number in ``number``.

    NULL keys form one group and NULL comes first in every column; rows equal in these columns may take their ranks in
    any order.  Nothing is sorted as a whole: identical rows become one with a count, a key's rows are dealt into cells
    (one value of each coarse column and a stretch of :data:`CELL_NUMBERS` numbers), and a rank is the running count
    inside a cell plus the counts of the key's earlier cells.  Most keys have one cell, so the counts to add are few.

    A cell is one struct column, in which NULL equals NULL.  A larger table is dealt by cells over more tasks, and all
    steps on cells find their rows there, so a task holds no more of a larger table than of a small one.
    """
    tasks = tasks_for(df)
    place = [*keys, *coarse, "_stretch"]
    others = [c for c in df.columns if c not in (*keys, *coarse, number)]
    in_cells = df.withColumn("_stretch", F.floor(F.col(number) / CELL_NUMBERS)).select(
        F.struct(*place).alias("_cell"), number, *others)
    lines = spread_by_keys(in_cells, ["_cell"], tasks).groupBy("_cell", number, *others).agg(
        F.count(F.lit(1)).alias("_copies"))
    cells = lines.groupBy("_cell").agg(F.sum("_copies").alias("_rows")).select("_cell.*", "_rows")
    by_cell = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_first() for c in [*coarse, "_stretch"]])
    earlier = spread_by_keys(cells, keys, tasks).select(
        F.struct(*place).alias("_cell"),
        F.sum("_rows").over(by_cell.rowsBetween(Window.unboundedPreceding, -1)).alias("_earlier"),
    ).where(F.col("_earlier") > 0)
    by_number = Window.partitionBy("_cell").orderBy(*[F.col(c).asc_nulls_first() for c in [number, *others]])
    inside = F.coalesce(F.sum("_copies").over(by_number.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = lines.withColumn("_inside", inside).join(spread_by_keys(earlier, ["_cell"], tasks), "_cell", "left")
    first = F.col("_inside") + F.coalesce(F.col("_earlier"), F.lit(0))
    columns = placed.select("_cell.*", number, *others, first.alias("_before"), "_copies")
    rows = repeat_rows(columns.select(*df.columns, "_before", "_copies"), "_copies", "_copy")
    return rows.select(*df.columns, (F.col("_before") + F.col("_copy") + 1).cast("int").alias(rank_col))


def next_in_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    id_col: str,
    carry: Sequence[str],
    prefix: str = "next_",
) -> DataFrame:
    """For every row, the ``id_col`` and ``carry`` columns of the next row of its group.

    Equivalent to ``lead()`` over ``Window.partitionBy(group).orderBy(order)``;
    the columns are NULL for the last row of a group.
    """
    group_order = [c for g in group for c in (F.col(g).isNotNull(), F.col(g))]
    indexed = with_global_index(df, [*group_order, *order], "_pos")
    following = indexed.select(
        (F.col("_pos") - 1).alias("_pos"),
        *[F.col(g).alias(f"_next_group_{g}") for g in group],
        F.col(id_col).alias(f"{prefix}{id_col}"),
        *[F.col(c).alias(f"{prefix}{c}") for c in carry],
    )
    joined = indexed.join(following, "_pos", "left")
    same_group = F.lit(True)
    for g in group:
        same_group = same_group & F.col(g).eqNullSafe(F.col(f"_next_group_{g}"))
    nexts = [f"{prefix}{id_col}", *[f"{prefix}{c}" for c in carry]]
    return joined.select(
        *df.columns,
        *[F.when(same_group, F.col(c)).alias(c) for c in nexts],
    )
