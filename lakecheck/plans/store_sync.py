"""Bring the warehouse order store in line with the lakehouse's silver orders.

The change set is derived from the two tables themselves: an insert for every silver order that the warehouse lacks
and an update for every one it holds differently.  Merged into the warehouse, it leaves no difference to derive.
Silver orders with a NULL, which the warehouse does not allow, are set aside.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.operators.changes import merge_changes
from lakecheck.plans import retail
from lakecheck.plans.layered import FULL_LOAD_PRELUDE, silver_orders_job
from lakecheck.plans.warehouse import read_store
from lakecheck.sources.store import TableStore

CHANGE_SET = "order_change_set"
QUARANTINE = "quarantined_orders"
WAREHOUSE = "warehouse_orders"


def has_null(columns: list[str]) -> Column:
    return reduce(or_, (F.col(c).isNull() for c in columns))


def derive_changes(source: DataFrame, target: DataFrame, key: str, tags: tuple[str, str]) -> DataFrame:
    """The changes that give ``target`` the rows of ``source``: ``operation_type`` and the columns of ``source``.

    ``source`` has one row per ``key`` and no NULL.  A key that ``target`` lacks is tagged with the second of ``tags``
    (insert), and one of which any ``target`` row differs with the first (update).  Keys that only ``target`` has give no
    row.  The two tables meet in one aggregation: all rows of a key agree when the least and the largest do.
    """
    values = [c for c in source.columns if c != key]
    both = source.select(key, F.struct(*values).alias("_new"), F.lit(None).alias("_old")).unionByName(
        target.select(key, F.lit(None).alias("_new"), F.struct(*values).alias("_old")))
    per_key = both.groupBy(key).agg(
        F.max("_new").alias("_new"), F.min("_old").alias("_least"), F.max("_old").alias("_largest"))
    new = F.col("_new")
    differs = ~(new.eqNullSafe(F.col("_least")) & new.eqNullSafe(F.col("_largest")))
    tag = F.when(F.col("_least").isNull(), tags[1]).when(differs, tags[0])
    return per_key.where(new.isNotNull()).withColumn("operation_type", tag).where("operation_type is not null").select(
        "operation_type", *[F.col(c) if c == key else new[c].alias(c) for c in source.columns])


def apply_changes(target: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """``target`` after the merge of a change set with at most one row per key."""
    tag = F.col("operation_type")
    return merge_changes(
        target, changes, keys=[key], update_if=tag == retail.UPDATE_TAG, insert_if=tag == retail.INSERT_TAG,
        latest_by=[F.lit(0)]).select(*target.columns)


def sync_warehouse(silver: DataFrame, warehouse: DataFrame, store: TableStore) -> DataFrame:
    """Derive, store and merge the changes that the warehouse needs; return the change set.

    ``store`` gets the change set, the orders that the warehouse cannot hold and the merged warehouse, each as a new
    version.
    """
    orders = silver.select(*retail.ORDER_COLUMNS)
    store.write(QUARANTINE, orders.where(has_null(retail.ORDER_COLUMNS)))
    complete = orders.where(~has_null(retail.ORDER_COLUMNS))
    changes = store.write(CHANGE_SET, derive_changes(complete, warehouse, "order_id", (retail.UPDATE_TAG, retail.INSERT_TAG)))
    store.write(WAREHOUSE, apply_changes(warehouse, changes, "order_id"))
    return changes


def warehouse_sync_job(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Bring the warehouse order store in line with the full load's silver orders; return the change set."""
    store = store or TableStore.for_job(spark, "warehouse_sync")
    warehouse = store.read(WAREHOUSE) if store.exists(WAREHOUSE) else read_store(spark, data_dir)
    return sync_warehouse(store.write(retail.SILVER_ORDERS, silver_orders_job(spark, data_dir)), warehouse, store)


#: The same result stated in SQL (DuckDB dialect), used by the tests.
CHANGE_SET_SQL = FULL_LOAD_PRELUDE.rstrip() + """,
complete AS (
  SELECT order_id, order_date, customer_id, product_id, quantity, unit_price, order_amount, order_status
  FROM routed_orders
  WHERE rejection_reason IS NULL AND order_id IS NOT NULL AND order_date IS NOT NULL AND quantity IS NOT NULL
    AND unit_price IS NOT NULL AND order_amount IS NOT NULL
)
SELECT 'INSERT' AS operation_type, * FROM complete WHERE order_id NOT IN (SELECT order_id FROM warehouse_orders)
UNION ALL
SELECT 'UPDATE', * FROM complete c
WHERE EXISTS (
  SELECT 1 FROM warehouse_orders w
  WHERE w.order_id = c.order_id
    AND (w.order_date, w.customer_id, w.product_id, w.quantity, w.unit_price, w.order_amount, w.order_status)
     <> (c.order_date, c.customer_id, c.product_id, c.quantity, c.unit_price, c.order_amount, c.order_status))"""
