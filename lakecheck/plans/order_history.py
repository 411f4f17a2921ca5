"""Row history of the warehouse order store under its change set.

Every change is a merge of its own, applied in the order of ``change_id``.  The history holds each version of each store
row with the time it was valid, so the store can be looked up as it was at any moment without keeping copies of it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.operators.keys import repeat_rows
from lakecheck.operators.ordering import with_global_index
from lakecheck.plans import retail
from lakecheck.plans.warehouse import read_changes, read_store
from lakecheck.sources.store import TableStore

ORDER_HISTORY = "order_versions"
VERSION_COLUMNS = [*retail.ORDER_COLUMNS, "version_no", "valid_from", "valid_to"]


def effective_changes(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """The changes that alter a store row with a known id, and ``_held``, the rows that the store first had for it.

    An order in the store takes every update and no insert.  Another order begins with its first insert and takes the
    updates after it.
    """
    insert = F.col("operation_type") == retail.INSERT_TAG
    known = changes.where(F.col("operation_type").isin(retail.UPDATE_TAG, retail.INSERT_TAG) & F.col("order_id").isNotNull())
    begins = known.groupBy("order_id").agg(F.min(F.when(insert, F.col("change_id"))).alias("_begin"))
    held = orders.join(begins.select("order_id"), "order_id", "left_semi").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_held"))
    keyed = known.join(begins.join(held, "order_id", "left").fillna(0, ["_held"]), "order_id")
    begun = (F.col("change_id") == F.col("_begin")) | (~insert & (F.col("change_id") > F.col("_begin")))
    return keyed.where(F.when(F.col("_held") > 0, ~insert).otherwise(begun)).drop("_begin")


def order_versions(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of every store row: its columns, number from 1, and the times it was valid from and to.

    ``valid_from`` is NULL for rows that the store began with, ``valid_to`` for the last version.  An order that the store
    holds several times has as many histories.  An insert without an id always adds a row, which no change can reach.
    Versions are numbered by their place in one global order of the changes, so an order with very many changes is spread
    over many tasks.
    """
    effective = effective_changes(orders, changes).select(*retail.ORDER_COLUMNS, "_held", "change_id", "changed_at")
    placed = with_global_index(effective, [F.col("order_id"), F.col("change_id")], "_place")
    first = placed.groupBy("order_id").agg(
        F.min("_place").alias("_first"), F.min_by("changed_at", "change_id").alias("_first_at"))
    following = placed.select(
        (F.col("_place") - 1).alias("_place"), F.col("order_id").alias("_next_id"), F.col("changed_at").alias("_next_at"))
    number = F.col("_place") - F.col("_first") + F.when(F.col("_held") > 0, 2).otherwise(1)
    later = placed.join(first, "order_id").join(following, "_place", "left").select(
        *retail.ORDER_COLUMNS,
        number.cast("int").alias("version_no"),
        F.col("changed_at").alias("valid_from"),
        F.when(F.col("_next_id") == F.col("order_id"), F.col("_next_at")).alias("valid_to"),
        F.greatest("_held", F.lit(1)).alias("_rows"),
    )
    never = F.lit(None).cast("timestamp_ntz")
    begun = orders.join(first.select("order_id", "_first_at"), "order_id", "left").select(
        *retail.ORDER_COLUMNS, F.lit(1).alias("version_no"), never.alias("valid_from"), F.col("_first_at").alias("valid_to"))
    nameless = changes.where((F.col("operation_type") == retail.INSERT_TAG) & F.col("order_id").isNull()).select(
        *retail.ORDER_COLUMNS, F.lit(1).alias("version_no"), F.col("changed_at").alias("valid_from"), never.alias("valid_to"))
    return begun.unionByName(repeat_rows(later, "_rows")).unionByName(nameless)


def store_at(history: DataFrame, moment: datetime | None = None) -> DataFrame:
    """The whole store as it was at ``moment``, changes of that moment included; without one, as it is after all changes."""
    if moment is None:
        return history.where(F.col("valid_to").isNull()).select(*retail.ORDER_COLUMNS)
    at = F.lit(moment).cast("timestamp_ntz")
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= at)
    return history.where(begun & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(*retail.ORDER_COLUMNS)


def order_versions_job(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Write the row history of the warehouse order store under its change set as a table, and return it."""
    store = store or TableStore.for_job(spark, "order_versions")
    return store.write(ORDER_HISTORY, order_versions(read_store(spark, data_dir), read_changes(spark, data_dir)))


#: The same result stated in SQL (DuckDB dialect), used by the tests.
ORDER_VERSIONS_SQL = """
WITH store_rows AS (SELECT *, row_number() OVER () AS row_no, count(*) OVER (PARTITION BY order_id) AS held FROM warehouse_orders),
tagged AS (
  SELECT c.*, min(change_id) FILTER (WHERE operation_type = 'INSERT') OVER (PARTITION BY order_id) AS begin_id
  FROM order_changes c WHERE operation_type IN ('UPDATE', 'INSERT')
),
versions AS (
  SELECT order_id, order_date, customer_id, product_id, quantity, unit_price, order_amount, order_status,
         row_no, NULL::BIGINT AS change_id, NULL::TIMESTAMP AS valid_from
  FROM store_rows
  UNION ALL
  SELECT t.order_id, t.order_date, t.customer_id, t.product_id, t.quantity, t.unit_price, t.order_amount, t.order_status,
         coalesce(s.row_no, CASE WHEN t.order_id IS NULL THEN -t.change_id ELSE 0 END), t.change_id, t.changed_at
  FROM tagged t LEFT JOIN store_rows s ON s.order_id = t.order_id
  WHERE CASE WHEN t.order_id IS NULL THEN operation_type = 'INSERT'
             WHEN s.order_id IS NOT NULL THEN operation_type = 'UPDATE'
             ELSE t.change_id = begin_id OR (operation_type = 'UPDATE' AND t.change_id > begin_id) END
)
SELECT order_id, order_date, customer_id, product_id, quantity, unit_price, order_amount, order_status,
       row_number() OVER history::INTEGER AS version_no, valid_from, lead(valid_from) OVER history AS valid_to
FROM versions
WINDOW history AS (PARTITION BY order_id, row_no ORDER BY change_id NULLS FIRST)"""
