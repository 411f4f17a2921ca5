"""Data checks that return findings as DataFrames.

Every check is one or two aggregations over the checked table, so it runs as
a distributed job whatever the table size, and an empty result means the
check passed.  Column contracts are configuration rows (a few per table);
they are read to the driver only after their size is checked.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lakecheck.functions import is_blank, normalize_name, parse_as, trim_spaces


@dataclass(frozen=True)
class ColumnContract:
    """Target type, maximum text length and NOT NULL flag of one column."""

    table_name: str
    column_name: str
    ordinal: int
    data_type: str
    max_length: int | None
    required: bool


def read_contracts(contracts: DataFrame) -> list[ColumnContract]:
    """Collect a contract table (configuration) into :class:`ColumnContract` rows."""
    out = []
    for r in contracts.collect():
        out.append(ColumnContract(r["table_name"], r["column_name"], int(r["ordinal"]), r["data_type"],
                                  r["max_length"], bool(r["required"])))
    return sorted(set(out), key=lambda c: (c.table_name, c.ordinal, c.column_name))


def completeness(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: row count, NULL count and blank count (text columns only), in one aggregation."""
    findings = []
    for field in df.schema.fields:
        value = F.col(f"`{field.name}`")
        blank = F.count(F.when(value.isNotNull() & (trim_spaces(value) == ""), 1)) if isinstance(
            field.dataType, StringType) else F.lit(0).cast("bigint")
        findings.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.count(F.lit(1)).alias("row_count"),
                F.count(F.when(value.isNull(), 1)).alias("null_count"),
                blank.alias("blank_count"),
            )
        )
    counted = df.agg(F.array(*findings).alias("_found")).select(F.explode("_found").alias("_f"))
    return counted.select(F.lit(table_name).alias("table_name"), "_f.*")


def duplicate_keys(df: DataFrame, table_name: str, key: Column) -> DataFrame:
    """Key values (NULL as one value) occurring in more than one row, with their counts."""
    counts = df.groupBy(key.alias("key_value")).agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.where(F.col("occurrences") > 1).select(F.lit(table_name).alias("table_name"), "key_value", "occurrences")


def orphan_keys(fact: DataFrame, key: Column, dim_keys: DataFrame, reference: str) -> DataFrame:
    """Non-blank fact key values with no parent key, with the number of fact rows carrying each."""
    values = fact.select(key.alias("key_value")).where(~is_blank("key_value"))
    parents = dim_keys.select(F.col(dim_keys.columns[0]).alias("key_value"))
    orphans = values.join(parents, "key_value", "left_anti")
    return orphans.groupBy("key_value").agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(reference).alias("reference"), "key_value", "row_count"
    )


def domain_violations(df: DataFrame, table_name: str, column: str, allowed: Sequence[str]) -> DataFrame:
    """Trimmed values outside ``allowed`` (NULL included), with row counts."""
    value = trim_spaces(column)
    outside = df.select(value.alias("value")).where(F.col("value").isNull() | ~F.col("value").isin(*allowed))
    return outside.groupBy("value").agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"), "value", "row_count"
    )


def rule_breaks(df: DataFrame, holds: Column) -> DataFrame:
    """Rows for which a business rule does not hold; an unknown (NULL) result breaks it."""
    return df.where(~F.coalesce(holds, F.lit(False)))


def schema_check(feed: DataFrame, table_name: str, contract: Sequence[ColumnContract], ignore: Sequence[str]) -> DataFrame:
    """Compare a landed feed with its contract, matching names without case or underscores.

    One row per contract or feed column: 'ok', 'missing' or 'unexpected'.  For
    'ok' columns, one aggregation counts NULL-or-blank values, values that do
    not parse into the contract type, and values longer than the maximum.
    """
    spark = feed.sparkSession
    feed_cols = {normalize_name(c): c for c in feed.columns if c not in ignore}
    wanted = {normalize_name(c.column_name): c for c in contract}
    aggs = []
    rows = []
    for i, (norm, col) in enumerate(sorted(wanted.items(), key=lambda kv: kv[1].ordinal)):
        if norm not in feed_cols:
            rows.append((col.column_name, "missing", None))
            continue
        name = feed_cols[norm]
        raw = F.col(f"`{name}`").cast("string")
        blank = is_blank(raw)
        parsed = parse_as(raw, col.data_type)
        aggs += [
            F.count(F.when(blank, 1)).alias(f"n{i}"),
            F.count(F.when(~blank & parsed.isNull(), 1)).alias(f"u{i}"),
            (F.count(F.when(F.length(trim_spaces(raw)) > F.lit(col.max_length), 1)) if col.max_length is not None
             else F.lit(0).cast("bigint")).alias(f"o{i}"),
        ]
        rows.append((col.column_name, "ok", i))
    for norm, name in feed_cols.items():
        if norm not in wanted:
            rows.append((name, "unexpected", None))
    counts = feed.agg(*aggs).collect()[0] if aggs else None
    out = []
    for column_name, presence, i in rows:
        if i is None:
            out.append((table_name, column_name, presence, None, None, None))
        else:
            out.append((table_name, column_name, presence, counts[f"n{i}"], counts[f"u{i}"], counts[f"o{i}"]))
    schema = ("table_name string, column_name string, presence string, null_count bigint, "
              "uncastable_count bigint, overlong_count bigint")
    return spark.createDataFrame(out, schema)


def contract_findings(typed: DataFrame, contract: Sequence[ColumnContract], location: Sequence[str]) -> Column:
    """Per row: an array of ``(column_name, violation)`` for values that are NULL or too long against the contract."""
    by_norm = {normalize_name(c): c for c in typed.columns if c not in location}
    findings = [F.lit(None).cast("struct<column_name:string,violation:string>")]

    def finding(column: str, violation: str) -> Column:
        return F.struct(F.lit(column).alias("column_name"), F.lit(violation).alias("violation"))

    for col in contract:
        name = by_norm.get(normalize_name(col.column_name))
        if name is None:
            continue
        if col.required:
            findings.append(F.when(F.col(name).isNull(), finding(col.column_name, "null")))
        if col.max_length is not None and isinstance(typed.schema[name].dataType, StringType):
            findings.append(F.when(F.length(F.col(name)) > F.lit(col.max_length), finding(col.column_name, "too_long")))
    return F.filter(F.array(*findings), lambda x: x.isNotNull())


def contract_violations(
    typed: DataFrame,
    table_name: str,
    contract: Sequence[ColumnContract],
    location: Sequence[str] = ("source_file", "line_number"),
) -> DataFrame:
    """One row per (row, column) that breaks NOT NULL or a maximum text length.

    The checks of all columns are evaluated in one projection into an array of
    findings per row, which is exploded; rows without findings produce nothing.
    """
    exploded = typed.select(*location, F.explode(contract_findings(typed, contract, location)).alias("_v"))
    return exploded.select(F.lit(table_name).alias("table_name"), *location, "_v.column_name", "_v.violation")


def contract_verdict(
    typed: DataFrame,
    table_name: str,
    contract: Sequence[ColumnContract],
    location: Sequence[str] = ("source_file", "line_number"),
) -> DataFrame:
    """One row for the table: rows, rows with a violation, and violations."""
    broken = F.size(contract_findings(typed, contract, location))
    return typed.select(broken.alias("_n")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(F.col("_n") > 0, 1)).alias("violating_rows"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("violation_count"),
    ).select(F.lit(table_name).alias("table_name"), "*")


class GateFailed(RuntimeError):
    """A quality gate found failing rows; the run must stop."""


def enforce(gate_rows: DataFrame, name_col: str, what: str) -> None:
    """Raise :class:`GateFailed` naming every row whose ``passed`` is not true.

    Only the failing rows' names are collected, never the checked data.
    """
    failing = [r[0] for r in gate_rows.where(~F.coalesce(F.col("passed"), F.lit(False))).select(name_col).collect()]
    if failing:
        raise GateFailed(f"{what} failed for: {', '.join(str(f) for f in sorted(map(str, failing)))}")


def attribute_drift(
    df: DataFrame, key: str, attributes: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Keys whose attributes differ between their first and last landed version, with both values and what changed.

    Versions are the distinct rows of a key (identical re-landed rows count
    once); first and last follow ``order``.  Both ends are found by
    aggregation, so a key with many versions is reduced before the shuffle.
    """
    from lakecheck.operators.keys import first_per_key

    distinct = df.select(key, *attributes, *[o.alias(f"_v{i}") for i, o in enumerate(order)]).distinct()
    order_cols = [F.col(f"_v{i}") for i in range(len(order))]
    first = first_per_key(distinct, [key], order_cols).select(key, *[F.col(a).alias(f"first_{a}") for a in attributes])
    last = first_per_key(distinct, [key], order_cols, last=True).select(
        key, *[F.col(a).alias(f"last_{a}") for a in attributes]
    )
    versions = distinct.groupBy(key).agg(F.count(F.lit(1)).alias("versions"))
    changed = F.filter(
        F.array(*[F.when(~F.col(f"first_{a}").eqNullSafe(F.col(f"last_{a}")), F.lit(a)) for a in attributes]),
        lambda x: x.isNotNull(),
    )
    joined = versions.where(F.col("versions") > 1).join(first, key).join(last, key).where(F.size(changed) > 0)
    return joined.select(
        key, "versions", *[c for a in attributes for c in (f"first_{a}", f"last_{a}")],
        changed.alias("changed_attributes"),
    )
