"""Apply one change set to both order stores and compare them order by order.

The lakehouse's silver orders take the changes by a plain update and insert, the warehouse by a merge.  The two ways
treat repeated ids differently, so the stores can drift apart although both took the same changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.functions import total_amount
from lakecheck.operators.keys import join_null_safe
from lakecheck.plans import retail
from lakecheck.plans.incremental import full_load_state
from lakecheck.plans.layered import FULL_LOAD_PRELUDE
from lakecheck.plans.reconciliation import store_group_reconciliation, store_totals_reconciliation, warehouse_with_region
from lakecheck.plans.warehouse import MERGED_STORE_CTE, apply_merge, apply_update_then_insert, read_changes, read_store
from lakecheck.sources.store import TableStore

WAREHOUSE = "warehouse_orders"
CHANGED_TOTALS = "changed_store_totals"
CHANGED_REGIONS = "changed_store_regions"


def compare_changed_orders(lake: DataFrame, warehouse: DataFrame, changes: DataFrame) -> DataFrame:
    """Rows and total of every changed order in both stores, and whether both hold the same rows for it.

    One row per ``order_id`` of the effective changes, NULL as one key.  Only rows of these orders are shuffled.  Equal
    rows of both stores are counted together first, so an order is aligned when no row has different counts.
    """
    named = changes.where(F.col("operation_type").isin(retail.UPDATE_TAG, retail.INSERT_TAG)).select("order_id").distinct()
    sides = lake.select(*retail.ORDER_COLUMNS, F.lit(1).alias("_lake"), F.lit(0).alias("_warehouse")).unionByName(
        warehouse.select(*retail.ORDER_COLUMNS, F.lit(0).alias("_lake"), F.lit(1).alias("_warehouse")))
    rows = join_null_safe(sides, named, ["order_id"], "left_semi").groupBy(*retail.ORDER_COLUMNS).agg(
        F.sum("_lake").alias("_lake"), F.sum("_warehouse").alias("_warehouse"))

    def total(copies: str) -> Column:
        return total_amount(F.when(F.col(copies) > 0, F.col("order_amount") * F.col(copies)))

    per_order = rows.groupBy("order_id").agg(
        F.sum("_lake").alias("lake_rows"), F.sum("_warehouse").alias("warehouse_rows"),
        total("_lake").alias("lake_total"), total("_warehouse").alias("warehouse_total"),
        F.bool_and(F.col("_lake") == F.col("_warehouse")).alias("aligned"))
    found = join_null_safe(named, per_order, ["order_id"], "left")
    return found.fillna(0, ["lake_rows", "warehouse_rows"]).fillna(True, ["aligned"])


def change_both_stores(
    silver: DataFrame, warehouse: DataFrame, changes: DataFrame, customers: DataFrame, store: TableStore
) -> DataFrame:
    """Write both stores before and after the changes, and reports on them; return the comparison by changed order.

    The reports hold the row count and grand total of both changed stores, and order count and total by region.
    """
    lake = store.write(retail.SILVER_ORDERS, silver.select(*retail.ORDER_COLUMNS))
    lake = store.write(retail.SILVER_ORDERS, apply_update_then_insert(lake, changes)[1])
    held = store.write(WAREHOUSE, warehouse)
    held = store.write(WAREHOUSE, apply_merge(held, changes))
    store.write(CHANGED_TOTALS, store_totals_reconciliation(lake, held))
    store.write(CHANGED_REGIONS, store_group_reconciliation(warehouse_with_region(lake, customers), held, customers))
    return compare_changed_orders(lake, held, changes)


def change_both_stores_job(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Apply the change set to the full load's silver orders and to the warehouse; compare the stores by changed order."""
    store = store or TableStore.for_job(spark, "change_both_stores")
    state = full_load_state(spark, data_dir)
    customers = store.write(retail.SILVER_CUSTOMERS, state.customers)
    return change_both_stores(state.silver, read_store(spark, data_dir), read_changes(spark, data_dir), customers, store)


_COLUMNS = "order_id, order_date, customer_id, product_id, quantity, unit_price, order_amount, order_status"

#: The same result stated in SQL (DuckDB dialect), used by the tests.
CHANGED_ORDERS_SQL = FULL_LOAD_PRELUDE.rstrip() + "," + MERGED_STORE_CTE + f""",
lake AS (
  SELECT s.order_id, CASE WHEN u.rn = 1 THEN u.order_date ELSE s.order_date END AS order_date,
         CASE WHEN u.rn = 1 THEN u.customer_id ELSE s.customer_id END AS customer_id,
         CASE WHEN u.rn = 1 THEN u.product_id ELSE s.product_id END AS product_id,
         CASE WHEN u.rn = 1 THEN u.quantity ELSE s.quantity END AS quantity,
         CASE WHEN u.rn = 1 THEN u.unit_price ELSE s.unit_price END AS unit_price,
         CASE WHEN u.rn = 1 THEN u.order_amount ELSE s.order_amount END AS order_amount,
         CASE WHEN u.rn = 1 THEN u.order_status ELSE s.order_status END AS order_status
  FROM routed_orders s LEFT JOIN latest_updates u ON s.order_id = u.order_id WHERE s.rejection_reason IS NULL
  UNION ALL SELECT {_COLUMNS} FROM order_changes WHERE operation_type = 'INSERT'
),
copies AS (
  SELECT {_COLUMNS}, sum(l) AS l, sum(w) AS w
  FROM (SELECT *, 1 AS l, 0 AS w FROM lake UNION ALL SELECT *, 0, 1 FROM merged_store) GROUP BY ALL
)
SELECT k.order_id, coalesce(sum(l), 0)::BIGINT AS lake_rows, coalesce(sum(w), 0)::BIGINT AS warehouse_rows,
       sum(order_amount * l) FILTER (WHERE l > 0)::DECIMAL(18,2) AS lake_total,
       sum(order_amount * w) FILTER (WHERE w > 0)::DECIMAL(18,2) AS warehouse_total,
       coalesce(bool_and(l = w), true) AS aligned
FROM (SELECT DISTINCT order_id FROM order_changes WHERE operation_type IN ('UPDATE', 'INSERT')) k
LEFT JOIN copies c ON c.order_id IS NOT DISTINCT FROM k.order_id
GROUP BY k.order_id"""
