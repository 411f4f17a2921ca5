"""Table changes as DataFrame transforms: update, insert, merge, history, diffs.

Each function returns the new contents of a table; the caller stores it as a
new version (see :class:`~lakecheck.sources.store.TableStore`), which keeps the
previous version readable for history and diffs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecheck.operators.keys import first_per_key, spread_by_keys, tasks_for


def update_where(df: DataFrame, predicate: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Set columns on rows where ``predicate`` is true; other rows are unchanged.

    One projection of ``when(predicate, new).otherwise(old)``, so every
    assignment reads the row as it was before the update.
    """
    hit = F.coalesce(predicate, F.lit(False))
    out = []
    for field in df.schema.fields:
        if field.name in assignments:
            out.append(F.when(hit, assignments[field.name].cast(field.dataType)).otherwise(F.col(field.name)).alias(field.name))
        else:
            out.append(F.col(field.name))
    return df.select(*out)


def insert_positional(target: DataFrame, rows: DataFrame) -> DataFrame:
    """Append ``rows`` by position, coercing each value to the target's type; no key check."""
    if len(rows.columns) != len(target.columns):
        raise ValueError(f"insert has {len(rows.columns)} columns, target has {len(target.columns)}")
    coerced = rows.select(
        *[F.col(src).cast(field.dataType).alias(field.name) for src, field in zip(rows.columns, target.schema.fields)]
    )
    return target.union(coerced)


def merge_changes(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update_if: Column,
    insert_if: Column,
    latest_by: Sequence[Column],
) -> DataFrame:
    """Conditional merge of ``source`` into ``target``; returns the whole target after it.

    * matched and ``update_if``: every target row with the key takes the
      source row's non-key columns (NULLs included); of several such source
      rows for one key, the last by ``latest_by`` wins;
    * unmatched and ``insert_if``: each such source row is added, even with a
      repeated or NULL key;
    * anything else does nothing, and nothing is deleted.

    Matching is against the target as it was before the merge; a NULL key
    never matches.  The update is a left join of the target to the latest
    update per key, carrying a match marker so an update can set NULL; the
    inserts are anti-joined to the few target keys they name.  The joins hash the
    change set in parts, one for each task: a copy of it for every task would
    outgrow memory with the number of changes.  Larger tables get more tasks.
    """
    cols = target.columns
    value_cols = [c for c in cols if c not in keys]
    updates = source.where(F.coalesce(update_if, F.lit(False)))
    for k in keys:
        updates = updates.where(F.col(k).isNotNull())
    latest = first_per_key(updates.select(*cols, *[o.alias(f"_l{i}") for i, o in enumerate(latest_by)]), keys,
                           [F.col(f"_l{i}") for i in range(len(latest_by))], last=True)
    marked = latest.select(
        *[F.col(k).alias(f"_u_{k}") for k in keys],
        F.lit(True).alias("_matched"),
        *[F.col(c).alias(f"_u_{c}") for c in value_cols],
    )
    # Each task holds its part of the updates and streams the target, which is never sorted.
    tasks = tasks_for(target, source)
    marked = spread_by_keys(marked, [f"_u_{k}" for k in keys], tasks).hint("shuffle_hash")
    cond = [target[k] == marked[f"_u_{k}"] for k in keys]
    updated = target.join(marked, cond, "left").select(
        *[
            F.col(c) if c in keys else F.when(F.col("_matched"), F.col(f"_u_{c}")).otherwise(F.col(c)).alias(c)
            for c in cols
        ]
    )
    inserts = source.where(F.coalesce(insert_if, F.lit(False))).select(*cols)
    # An insert is blocked only by a target key it names.  Those keys are found with a semi join
    # that holds the keys of the change set and streams those of the target.
    insert_keys = spread_by_keys(inserts.select(*keys).distinct(), keys, tasks).hint("shuffle_hash")
    matched_keys = target.select(*keys).join(insert_keys, list(keys), "left_semi").distinct().hint("shuffle_hash")
    new_rows = inserts.join(matched_keys, list(keys), "left_anti")
    return updated.unionByName(new_rows)


def key_changes(before: DataFrame, after: DataFrame, keys: Sequence[str], values: Sequence[str] = ()) -> DataFrame:
    """Per key (NULL as one key): row counts on both sides and whether its bag of rows changed.

    Two aggregations, no join: rows are first counted per distinct full row
    and side, then per key, by more tasks for larger tables.  For every column in ``values``, ``old_<c>`` and
    ``new_<c>`` hold that side's value when the side has exactly one distinct
    row for the key, else NULL.
    """
    cols = before.columns
    tagged = before.select(*cols, F.lit(1).alias("_b"), F.lit(0).alias("_a")).unionByName(
        after.select(*cols, F.lit(0).alias("_b"), F.lit(1).alias("_a"))
    )
    tagged = spread_by_keys(tagged, keys, tasks_for(before, after))
    per_row = tagged.groupBy(*cols).agg(F.sum("_b").alias("_nb"), F.sum("_a").alias("_na"))
    one_before = F.count(F.when(F.col("_nb") > 0, 1))
    one_after = F.count(F.when(F.col("_na") > 0, 1))
    per_key = per_row.groupBy(*keys).agg(
        F.sum("_nb").alias("old_rows"),
        F.sum("_na").alias("new_rows"),
        F.max(F.col("_nb") != F.col("_na")).alias("changed"),
        one_before.alias("_distinct_before"),
        one_after.alias("_distinct_after"),
        *[F.max(F.when(F.col("_nb") > 0, F.col(c))).alias(f"_ob_{c}") for c in values],
        *[F.max(F.when(F.col("_na") > 0, F.col(c))).alias(f"_oa_{c}") for c in values],
    )
    return per_key.select(
        *keys,
        "old_rows",
        "new_rows",
        "changed",
        *[F.when(F.col("_distinct_before") == 1, F.col(f"_ob_{c}")).alias(f"old_{c}") for c in values],
        *[F.when(F.col("_distinct_after") == 1, F.col(f"_oa_{c}")).alias(f"new_{c}") for c in values],
    )


def change_kind() -> Column:
    """'inserted', 'removed' or 'updated' from the row counts of :func:`key_changes`."""
    return (
        F.when(F.col("old_rows") == 0, F.lit("inserted"))
        .when(F.col("new_rows") == 0, F.lit("removed"))
        .otherwise(F.lit("updated"))
    )


def diff_snapshots(before: DataFrame, after: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Keys whose bag of rows differs between two snapshots, with old and new values."""
    changes = key_changes(before, after, keys, values).where(F.col("changed"))
    return changes.select(*keys, change_kind().alias("change_kind"), *[c for c in changes.columns if c not in keys and c != "changed"])


def change_history(versions: Sequence[tuple[int, str, DataFrame]], keys: Sequence[str]) -> DataFrame:
    """Per version: operation, row count and keys inserted, updated and removed against the previous one.

    Each version is one aggregation over its per-key comparison with the
    previous version (the first over its own keys), so no join is needed.
    """
    rows = []
    previous = None
    for version, operation, df in versions:
        if previous is None:
            stats = spread_by_keys(df.select(*keys), keys, tasks_for(df)).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).agg(
                F.sum("_n").alias("row_count"),
                F.count(F.lit(1)).alias("keys_inserted"),
                F.lit(0).alias("keys_updated"),
                F.lit(0).alias("keys_removed"),
            )
        else:
            changes = key_changes(previous, df, keys)
            stats = changes.agg(
                F.sum("new_rows").alias("row_count"),
                F.count(F.when((F.col("old_rows") == 0) & (F.col("new_rows") > 0), 1)).alias("keys_inserted"),
                F.count(F.when((F.col("old_rows") > 0) & (F.col("new_rows") > 0) & F.col("changed"), 1)).alias(
                    "keys_updated"
                ),
                F.count(F.when((F.col("old_rows") > 0) & (F.col("new_rows") == 0), 1)).alias("keys_removed"),
            )
        rows.append(
            stats.select(
                F.lit(version).cast("int").alias("version"),
                F.lit(operation).alias("operation"),
                F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
                F.col("keys_inserted").cast("bigint"),
                F.col("keys_updated").cast("bigint"),
                F.col("keys_removed").cast("bigint"),
            )
        )
        previous = df
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out
