"""Catalog tables: typed definitions from contracts, checked inserts, snapshots, drops.

These wrap Spark's own catalog statements for the cases where a table must be
addressed by name (for example from SQL users).  Parquet tables accept NULL
in a ``NOT NULL`` column, so :func:`insert_checked` checks the contract
before it appends and refuses rows that break it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.operators.checks import ColumnContract, contract_violations


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def column_ddl(contract: Sequence[ColumnContract]) -> str:
    """Column definitions from a contract: ``VARCHAR(n)`` for bounded text, ``NOT NULL`` when required."""
    parts = []
    for col in sorted(contract, key=lambda c: c.ordinal):
        data_type = col.data_type
        if data_type.lower() == "string" and col.max_length is not None:
            data_type = f"VARCHAR({col.max_length})"
        parts.append(f"`{col.column_name}` {data_type}{' NOT NULL' if col.required else ''}")
    return ", ".join(parts)


def create_typed_table(
    spark: SparkSession, name: str, contract: Sequence[ColumnContract], location: str | None = None
) -> None:
    """Create (or replace) an empty Parquet table with the contract's types and constraints."""
    drop_table(spark, name)
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE {_quote(name)} ({column_ddl(contract)}) USING parquet{where}")


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a catalog table if it exists."""
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(name)


def overwrite_table(df: DataFrame, name: str, fmt: str = "parquet", path: str | None = None) -> None:
    """Create or fully replace a catalog table with ``df``; repeating it gives the same table."""
    writer = df.write.mode("overwrite").format(fmt)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)


def insert_rows(spark: SparkSession, name: str, rows: DataFrame) -> None:
    """Append rows by position, cast to the table's column types; no key check."""
    target = spark.table(name).schema
    if len(rows.columns) != len(target.fields):
        raise ValueError(f"{name} has {len(target.fields)} columns, the insert has {len(rows.columns)}")
    typed = rows.select(*[rows[src].cast(f.dataType).alias(f.name) for src, f in zip(rows.columns, target.fields)])
    typed.write.insertInto(name)


class ContractViolation(ValueError):
    """Rows break the NOT NULL or maximum-length rules of the target table."""


def insert_checked(
    spark: SparkSession,
    name: str,
    rows: DataFrame,
    contract: Sequence[ColumnContract],
    location_cols: Sequence[str] = (),
) -> None:
    """Append ``rows`` by position only when no value breaks the contract; otherwise raise.

    Values are first named and typed as the target's columns, so the check
    sees exactly what would be stored.
    """
    target = spark.table(name).schema
    values = [c for c in rows.columns if c not in location_cols]
    if len(values) != len(target.fields):
        raise ValueError(f"{name} has {len(target.fields)} columns, the insert has {len(values)}")
    typed = [rows[src].cast(f.dataType).alias(f.name) for src, f in zip(values, target.fields)]
    if location_cols:
        checked, located_by = rows.select(*typed, *location_cols), tuple(location_cols)
    else:
        checked = rows.select(*typed, F.lit(None).cast("string").alias("_row_file"),
                              F.lit(None).cast("int").alias("_row_line"))
        located_by = ("_row_file", "_row_line")
    if contract_violations(checked, name, contract, located_by).limit(1).count():
        raise ContractViolation(f"refusing to write {name}: rows break its contract")
    insert_rows(spark, name, rows.drop(*location_cols))


def ctas(spark: SparkSession, name: str, query: DataFrame, location: str | None = None) -> None:
    """Drop and recreate a table from a query result: a snapshot that does not follow later changes."""
    drop_table(spark, name)
    writer = query.write.format("parquet")
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(name)
