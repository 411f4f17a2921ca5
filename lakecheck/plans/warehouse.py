"""The typed warehouse order store: summaries, merge, update, repair, history.

The store is a second, typed copy of the orders.  Summaries join it to the
cleansed customer dimension; the change jobs apply the tagged change set as a
conditional merge or as a plain update followed by a positional insert, and
each write becomes a new table version so that history and diffs can be
computed from the versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.functions import MONEY_TYPE, safe_ratio
from lakecheck.operators.changes import change_history, diff_snapshots, insert_positional, merge_changes, update_where
from lakecheck.operators.reconcile import bag_difference
from lakecheck.plans import retail
from lakecheck.plans.layered import SILVER_CUSTOMERS_CTE, silver_customers
from lakecheck.sources.feeds import read_customer_feed, read_table
from lakecheck.sources.store import TableStore

ORDER_COLUMNS = retail.ORDER_COLUMNS


def read_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "warehouse_orders").select(*ORDER_COLUMNS)


def read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_changes")


# ---------------------------------------------------------------------------
# Summaries
# ---------------------------------------------------------------------------


def region_summary(orders: DataFrame, customers: DataFrame, region: str | None = None) -> DataFrame:
    """Order count and total by customer region; orders of unknown customers are left out.

    With ``region`` given, the dimension is filtered before the join, so only
    that region's customers are joined.
    """
    dim = customers.select("customer_id", "region")
    if region is not None:
        dim = dim.where(F.col("region") == F.lit(region))
    joined = orders.select("customer_id", "order_amount").join(dim, "customer_id", "inner")
    return joined.groupBy("region").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("order_amount").cast(MONEY_TYPE).alias("total_order_amount"),
    )


def status_summary(orders: DataFrame) -> DataFrame:
    return orders.groupBy("order_status").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("order_amount").cast(MONEY_TYPE).alias("total_order_amount"),
    )


def order_kpis(orders: DataFrame) -> DataFrame:
    """Order count, total sales and the mean of non-NULL amounts rounded half up to cents."""
    return orders.agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("order_amount").cast(MONEY_TYPE).alias("total_sales"),
        safe_ratio(F.sum("order_amount"), F.count("order_amount")).alias("average_order_value"),
    )


# ---------------------------------------------------------------------------
# Changes
# ---------------------------------------------------------------------------


def apply_merge(store_orders: DataFrame, changes: DataFrame) -> DataFrame:
    """The conditional merge of the tagged change set into the order store."""
    tag = F.col("operation_type")
    return merge_changes(
        store_orders,
        changes.select(*ORDER_COLUMNS, "operation_type", "change_id"),
        keys=["order_id"],
        update_if=tag == F.lit(retail.UPDATE_TAG),
        insert_if=tag == F.lit(retail.INSERT_TAG),
        latest_by=[F.col("change_id")],
    ).select(*ORDER_COLUMNS)


def apply_update_then_insert(store_orders: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Plain update from the latest UPDATE row per key, then a positional insert of every INSERT row.

    Returns the table after the update and after the insert.
    """
    tag = F.col("operation_type")
    value_cols = [c for c in ORDER_COLUMNS if c != "order_id"]
    # the update is a merge with an insert condition that is never true
    updated = merge_changes(
        store_orders,
        changes.select(*ORDER_COLUMNS, "operation_type", "change_id"),
        keys=["order_id"],
        update_if=tag == F.lit(retail.UPDATE_TAG),
        insert_if=F.lit(False),
        latest_by=[F.col("change_id")],
    ).select("order_id", *value_cols)
    inserted = insert_positional(updated, changes.where(tag == F.lit(retail.INSERT_TAG)).select(*ORDER_COLUMNS))
    return updated, inserted


def repair_amounts(store_orders: DataFrame) -> DataFrame:
    """Set the amount to quantity × unit price where it differs; flag repaired rows.

    A row without a quantity or unit price keeps its amount.
    """
    expected = (F.col("quantity") * F.col("unit_price")).try_cast(MONEY_TYPE)
    broken = expected.isNotNull() & ~F.col("order_amount").eqNullSafe(expected)
    flagged = store_orders.withColumn("repaired", broken)
    return update_where(flagged, F.col("repaired"), {"order_amount": expected})


def merge_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Order keys whose rows changed between two versions, with old and new values."""
    return diff_snapshots(before, after, ["order_id"], ["quantity", "order_amount", "order_status"]).select(
        "order_id",
        "change_kind",
        "old_rows",
        "new_rows",
        "old_quantity",
        "new_quantity",
        "old_order_amount",
        "new_order_amount",
        "old_order_status",
        "new_order_status",
    )


# ---------------------------------------------------------------------------
# Jobs over a folder of landed tables
# ---------------------------------------------------------------------------


def _customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver_customers(read_customer_feed(spark, data_dir))


def region_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count and total sales by customer region over the warehouse store."""
    return region_summary(read_store(spark, data_dir), _customers(spark, data_dir))


def region_summary_filtered_job(spark: SparkSession, data_dir: str, region: str = "North") -> DataFrame:
    """The region summary for one region."""
    return region_summary(read_store(spark, data_dir), _customers(spark, data_dir), region=region)


def status_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count and total amount per order status of the warehouse store."""
    return status_summary(read_store(spark, data_dir))


def order_kpis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count, total sales and average order value of the warehouse store."""
    return order_kpis(read_store(spark, data_dir))


def merge_order_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change set into the store; the pre-merge version stays as version 0."""
    store = TableStore.for_job(spark, "merge_order_changes")
    before = store.write("warehouse_orders", read_store(spark, data_dir))
    return store.write("warehouse_orders", apply_merge(before, read_changes(spark, data_dir)))


def update_then_insert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain update, then positional insert, written as two versions."""
    store = TableStore.for_job(spark, "update_then_insert")
    before = store.write("warehouse_orders", read_store(spark, data_dir))
    changes = read_changes(spark, data_dir)
    updated, _ = apply_update_then_insert(before, changes)
    updated = store.write("warehouse_orders", updated)
    tag = F.col("operation_type")
    inserted = insert_positional(updated, changes.where(tag == F.lit(retail.INSERT_TAG)).select(*ORDER_COLUMNS))
    return store.write("warehouse_orders", inserted)


def repair_order_amounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set amounts that break quantity times unit price, flagging repaired rows."""
    store = TableStore.for_job(spark, "repair_order_amounts")
    return store.write("warehouse_orders_repaired", repair_amounts(read_store(spark, data_dir)))


def change_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """History of the store over its versions: written, repaired, merged.

    Each version is stored first, so the history compares stored versions.
    """
    store = TableStore.for_job(spark, "change_history")
    v0 = store.write("warehouse_orders", read_store(spark, data_dir))
    v1 = store.write("warehouse_orders", repair_amounts(v0).select(*ORDER_COLUMNS))
    v2 = store.write("warehouse_orders", apply_merge(v1, read_changes(spark, data_dir)))
    return change_history([(0, "WRITE", v0), (1, "UPDATE", v1), (2, "MERGE", v2)], ["order_id"])


def merge_diff_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order keys whose rows the merge changed, with old and new values."""
    store = TableStore.for_job(spark, "merge_diff")
    before = store.write("warehouse_orders", read_store(spark, data_dir))
    after = store.write("warehouse_orders", apply_merge(before, read_changes(spark, data_dir)))
    return merge_diff(before, after)


def region_snapshot_ctas_job(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store the region summary as a snapshot table, replacing the one that ``store`` holds."""
    store = store or TableStore.for_job(spark, "region_snapshot")
    return store.write("region_sales_snapshot", region_summary_job(spark, data_dir))


def stale_snapshot_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored pre-merge snapshot with the region summary recomputed after the merge."""
    store = TableStore.for_job(spark, "stale_snapshot_check")
    customers = _customers(spark, data_dir)
    before = store.write("warehouse_orders", read_store(spark, data_dir))
    snapshot = store.write("region_sales_snapshot", region_summary(before, customers))
    after = store.write("warehouse_orders", apply_merge(before, read_changes(spark, data_dir)))
    recomputed = region_summary(after, customers)
    return bag_difference(snapshot, recomputed, "stored_only", "recomputed_only")


# ---------------------------------------------------------------------------
# The same results stated in SQL (DuckDB dialect), used by the tests
# ---------------------------------------------------------------------------

REGION_SUMMARY_SQL = (
    "WITH "
    + SILVER_CUSTOMERS_CTE
    + """
SELECT c.region, count(*)::BIGINT AS order_count, sum(w.order_amount)::DECIMAL(18,2) AS total_order_amount
FROM warehouse_orders w JOIN silver_customers c ON w.customer_id = c.customer_id
GROUP BY c.region"""
)

REGION_SUMMARY_NORTH_SQL = (
    "WITH "
    + SILVER_CUSTOMERS_CTE
    + """
SELECT c.region, count(*)::BIGINT AS order_count, sum(w.order_amount)::DECIMAL(18,2) AS total_order_amount
FROM warehouse_orders w JOIN silver_customers c ON w.customer_id = c.customer_id
WHERE c.region = 'North'
GROUP BY c.region"""
)

STATUS_SUMMARY_SQL = """
SELECT order_status, count(*)::BIGINT AS order_count, sum(order_amount)::DECIMAL(18,2) AS total_order_amount
FROM warehouse_orders GROUP BY order_status"""

ORDER_KPIS_SQL = """
SELECT count(*)::BIGINT AS order_count,
       sum(order_amount)::DECIMAL(18,2) AS total_sales,
       round(sum(order_amount) / nullif(count(order_amount), 0), 2)::DECIMAL(18,2) AS average_order_value
FROM warehouse_orders"""

UPDATED_STORE_CTE = """
latest_updates AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY change_id DESC) AS rn
    FROM order_changes WHERE operation_type = 'UPDATE' AND order_id IS NOT NULL)
  WHERE rn = 1
),
updated_store AS (
  SELECT w.order_id,
         CASE WHEN u.order_id IS NOT NULL THEN u.order_date ELSE w.order_date END AS order_date,
         CASE WHEN u.order_id IS NOT NULL THEN u.customer_id ELSE w.customer_id END AS customer_id,
         CASE WHEN u.order_id IS NOT NULL THEN u.product_id ELSE w.product_id END AS product_id,
         CASE WHEN u.order_id IS NOT NULL THEN u.quantity ELSE w.quantity END AS quantity,
         CASE WHEN u.order_id IS NOT NULL THEN u.unit_price ELSE w.unit_price END AS unit_price,
         CASE WHEN u.order_id IS NOT NULL THEN u.order_amount ELSE w.order_amount END AS order_amount,
         CASE WHEN u.order_id IS NOT NULL THEN u.order_status ELSE w.order_status END AS order_status
  FROM warehouse_orders w LEFT JOIN latest_updates u ON w.order_id = u.order_id
)"""

MERGED_STORE_CTE = (
    UPDATED_STORE_CTE
    + """,
merged_store AS (
  SELECT * FROM updated_store
  UNION ALL
  SELECT order_id, order_date, customer_id, product_id, quantity, unit_price, order_amount, order_status
  FROM order_changes c
  WHERE operation_type = 'INSERT'
    AND NOT EXISTS (SELECT 1 FROM warehouse_orders w WHERE w.order_id = c.order_id)
)"""
)

MERGED_STORE_SQL = "WITH " + MERGED_STORE_CTE + "\nSELECT * FROM merged_store"

UPDATE_THEN_INSERT_SQL = (
    "WITH "
    + UPDATED_STORE_CTE
    + """
SELECT * FROM updated_store
UNION ALL
SELECT order_id, order_date, customer_id, product_id, quantity, unit_price, order_amount, order_status
FROM order_changes WHERE operation_type = 'INSERT'"""
)

REPAIRED_AMOUNTS_SQL = """
SELECT order_id, order_date, customer_id, product_id, quantity, unit_price,
       CASE WHEN order_amount IS DISTINCT FROM (quantity * unit_price)::DECIMAL(18,2)
            THEN (quantity * unit_price)::DECIMAL(18,2) ELSE order_amount END AS order_amount,
       order_status,
       coalesce(order_amount IS DISTINCT FROM (quantity * unit_price)::DECIMAL(18,2), false) AS repaired
FROM warehouse_orders"""

REGION_SNAPSHOT_SQL = REGION_SUMMARY_SQL

_ORDER_COLS = "order_id, order_date, customer_id, product_id, quantity, unit_price, order_amount, order_status"

REPAIRED_STORE_CTE = """
repaired_store AS (
  SELECT order_id, order_date, customer_id, product_id, quantity, unit_price,
         CASE WHEN order_amount IS DISTINCT FROM (quantity * unit_price)::DECIMAL(18,2)
              THEN (quantity * unit_price)::DECIMAL(18,2) ELSE order_amount END AS order_amount,
         order_status
  FROM warehouse_orders
)"""

# The merge applied to a named store relation, matching keys as they were before the merge.
MERGE_OVER_CTE = """
latest_changes AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY change_id DESC) AS rn
    FROM order_changes WHERE operation_type = 'UPDATE' AND order_id IS NOT NULL)
  WHERE rn = 1
),
merged_over AS (
  SELECT s.order_id,
         CASE WHEN u.order_id IS NOT NULL THEN u.order_date ELSE s.order_date END AS order_date,
         CASE WHEN u.order_id IS NOT NULL THEN u.customer_id ELSE s.customer_id END AS customer_id,
         CASE WHEN u.order_id IS NOT NULL THEN u.product_id ELSE s.product_id END AS product_id,
         CASE WHEN u.order_id IS NOT NULL THEN u.quantity ELSE s.quantity END AS quantity,
         CASE WHEN u.order_id IS NOT NULL THEN u.unit_price ELSE s.unit_price END AS unit_price,
         CASE WHEN u.order_id IS NOT NULL THEN u.order_amount ELSE s.order_amount END AS order_amount,
         CASE WHEN u.order_id IS NOT NULL THEN u.order_status ELSE s.order_status END AS order_status
  FROM {store} s LEFT JOIN latest_changes u ON s.order_id = u.order_id
  UNION ALL
  SELECT order_id, order_date, customer_id, product_id, quantity, unit_price, order_amount, order_status
  FROM order_changes c
  WHERE operation_type = 'INSERT' AND NOT EXISTS (SELECT 1 FROM {store} s WHERE s.order_id = c.order_id)
)"""

_KEY_CHANGES = f"""
SELECT order_id, sum(nb) AS old_rows, sum(na) AS new_rows, bool_or(nb <> na) AS changed,
       count(*) FILTER (WHERE nb > 0) AS d_before, count(*) FILTER (WHERE na > 0) AS d_after,
       max(quantity) FILTER (WHERE nb > 0) AS ob_quantity, max(quantity) FILTER (WHERE na > 0) AS oa_quantity,
       max(order_amount) FILTER (WHERE nb > 0) AS ob_amount, max(order_amount) FILTER (WHERE na > 0) AS oa_amount,
       max(order_status) FILTER (WHERE nb > 0) AS ob_status, max(order_status) FILTER (WHERE na > 0) AS oa_status
FROM (
  SELECT {_ORDER_COLS}, sum(b) AS nb, sum(a) AS na
  FROM (SELECT *, 1 AS b, 0 AS a FROM {{before}} UNION ALL SELECT *, 0, 1 FROM {{after}})
  GROUP BY ALL
)
GROUP BY order_id"""

MERGE_DIFF_SQL = (
    "WITH "
    + MERGE_OVER_CTE.format(store="warehouse_orders")
    + ",\nkey_changes AS ("
    + _KEY_CHANGES.format(before="warehouse_orders", after="merged_over")
    + """)
SELECT order_id,
       CASE WHEN old_rows = 0 THEN 'inserted' WHEN new_rows = 0 THEN 'removed' ELSE 'updated' END AS change_kind,
       old_rows::BIGINT, new_rows::BIGINT,
       CASE WHEN d_before = 1 THEN ob_quantity END AS old_quantity,
       CASE WHEN d_after = 1 THEN oa_quantity END AS new_quantity,
       CASE WHEN d_before = 1 THEN ob_amount END AS old_order_amount,
       CASE WHEN d_after = 1 THEN oa_amount END AS new_order_amount,
       CASE WHEN d_before = 1 THEN ob_status END AS old_order_status,
       CASE WHEN d_after = 1 THEN oa_status END AS new_order_status
FROM key_changes WHERE changed"""
)

CHANGE_HISTORY_SQL = (
    "WITH "
    + REPAIRED_STORE_CTE
    + ","
    + MERGE_OVER_CTE.format(store="repaired_store")
    + ",\nrepair_changes AS ("
    + _KEY_CHANGES.format(before="warehouse_orders", after="repaired_store")
    + "),\nmerge_changes AS ("
    + _KEY_CHANGES.format(before="repaired_store", after="merged_over")
    + """)
SELECT 0 AS version, 'WRITE' AS operation, (SELECT count(*) FROM warehouse_orders)::BIGINT AS row_count,
       (SELECT count(DISTINCT order_id) + max(CASE WHEN order_id IS NULL THEN 1 ELSE 0 END)
        FROM warehouse_orders)::BIGINT AS keys_inserted,
       0::BIGINT AS keys_updated, 0::BIGINT AS keys_removed
UNION ALL
SELECT 1, 'UPDATE', (SELECT count(*) FROM repaired_store)::BIGINT,
       count(*) FILTER (WHERE old_rows = 0 AND new_rows > 0)::BIGINT,
       count(*) FILTER (WHERE old_rows > 0 AND new_rows > 0 AND changed)::BIGINT,
       count(*) FILTER (WHERE old_rows > 0 AND new_rows = 0)::BIGINT
FROM repair_changes
UNION ALL
SELECT 2, 'MERGE', (SELECT count(*) FROM merged_over)::BIGINT,
       count(*) FILTER (WHERE old_rows = 0 AND new_rows > 0)::BIGINT,
       count(*) FILTER (WHERE old_rows > 0 AND new_rows > 0 AND changed)::BIGINT,
       count(*) FILTER (WHERE old_rows > 0 AND new_rows = 0)::BIGINT
FROM merge_changes"""
)

STALE_SNAPSHOT_SQL = (
    "WITH "
    + SILVER_CUSTOMERS_CTE
    + ","
    + MERGE_OVER_CTE.format(store="warehouse_orders")
    + """,
stored AS (
  SELECT c.region, count(*)::BIGINT AS order_count, sum(w.order_amount)::DECIMAL(18,2) AS total_order_amount
  FROM warehouse_orders w JOIN silver_customers c ON w.customer_id = c.customer_id GROUP BY c.region
),
recomputed AS (
  SELECT c.region, count(*)::BIGINT AS order_count, sum(w.order_amount)::DECIMAL(18,2) AS total_order_amount
  FROM merged_over w JOIN silver_customers c ON w.customer_id = c.customer_id GROUP BY c.region
)
SELECT 'stored_only' AS side, * FROM (SELECT * FROM stored EXCEPT ALL SELECT * FROM recomputed)
UNION ALL
SELECT 'recomputed_only', * FROM (SELECT * FROM recomputed EXCEPT ALL SELECT * FROM stored)"""
)
