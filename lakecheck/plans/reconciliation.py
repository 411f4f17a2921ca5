"""Reconciliation of the lakehouse silver orders with the warehouse order store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.functions import MONEY_TYPE, safe_ratio
from lakecheck.operators.keys import join_null_safe
from lakecheck.operators.reconcile import compare_values, reconcile_groups, reconcile_totals
from lakecheck.plans import retail
from lakecheck.plans.incremental import full_load_state
from lakecheck.plans.layered import FULL_LOAD_PRELUDE, gold_summary
from lakecheck.plans.warehouse import order_kpis, read_store, region_summary
from lakecheck.sources.store import TableStore

COMPARED = ["order_date", "customer_id", "product_id", "quantity", "unit_price", "order_amount", "order_status"]


def _per_key(df: DataFrame, prefix: str) -> DataFrame:
    """Per order key: row count and, when the key has exactly one row, its values."""
    agg = df.groupBy("order_id").agg(
        F.count(F.lit(1)).alias(f"{prefix}_rows"),
        *[F.max(c).alias(f"_{prefix}_{c}") for c in COMPARED],
    )
    one = F.col(f"{prefix}_rows") == 1
    return agg.select(
        "order_id",
        f"{prefix}_rows",
        *[F.when(one, F.col(f"_{prefix}_{c}")).alias(f"{prefix}_{c}") for c in COMPARED],
    )


def reconcile_stores(lake: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Every order key whose rows are missing, repeated or different between the two stores.

    Each side is reduced to one row per key first, so the full outer join
    matches at most one row on each side per key.
    """
    both = join_null_safe(_per_key(lake, "lake"), _per_key(warehouse, "wh"), ["order_id"], "full_outer")

    def differs(c: str):
        return ~F.col(f"lake_{c}").eqNullSafe(F.col(f"wh_{c}"))

    other = differs("order_date") | differs("customer_id") | differs("product_id") | differs("quantity") | differs(
        "unit_price"
    )
    issue = (
        F.when(F.col("wh_rows").isNull(), F.lit("missing_in_warehouse"))
        .when(F.col("lake_rows").isNull(), F.lit("missing_in_lakehouse"))
        .when(F.col("wh_rows") > 1, F.lit("duplicate_in_warehouse"))
        .when(differs("order_amount"), F.lit("amount_differs"))
        .when(differs("order_status"), F.lit("status_differs"))
        .when(other, F.lit("other_differs"))
    )
    return both.select(
        "order_id",
        issue.alias("issue"),
        F.col("lake_order_amount").alias("lake_amount"),
        F.col("wh_order_amount").alias("warehouse_amount"),
        F.col("lake_order_status").alias("lake_status"),
        F.col("wh_order_status").alias("warehouse_status"),
    ).where(F.col("issue").isNotNull())


def warehouse_with_region(warehouse: DataFrame, customers: DataFrame) -> DataFrame:
    """Warehouse rows with their customer's region, NULL for unknown customers."""
    return warehouse.join(customers.select("customer_id", "region"), "customer_id", "left")


def store_group_reconciliation(lake: DataFrame, warehouse: DataFrame, customers: DataFrame) -> DataFrame:
    return reconcile_groups(lake, warehouse_with_region(warehouse, customers), "region", "order_amount", "lake", "warehouse")


def store_totals_reconciliation(lake: DataFrame, warehouse: DataFrame) -> DataFrame:
    return reconcile_totals(lake, warehouse, "order_amount", "lake", "warehouse")


def observed_vs_expected(silver: DataFrame, gold: DataFrame, warehouse: DataFrame, customers: DataFrame) -> DataFrame:
    """Per-region and overall figures of the layered load against the warehouse figures."""
    overall_obs = silver.agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("order_amount").cast(MONEY_TYPE).alias("total_sales"),
        safe_ratio(F.sum("order_amount"), F.count("order_amount")).alias("average_order_value"),
    )
    metric_rows = "stack(3, 'order_count', order_count, 'total_sales', total_sales, " \
                  "'average_order_value', average_order_value) as (metric_name, value)"

    def regional(df: DataFrame, count_col: str, total_col: str) -> DataFrame:
        return df.select(
            "region",
            F.expr(f"stack(2, 'order_count', CAST({count_col} AS DECIMAL(18,2)), "
                   f"'total_sales', CAST({total_col} AS DECIMAL(18,2))) as (metric_name, value)"),
        )

    def overall(df: DataFrame) -> DataFrame:
        typed = df.select(*[F.col(c).cast(MONEY_TYPE).alias(c)
                            for c in ("order_count", "total_sales", "average_order_value")])
        return typed.select(F.lit(None).cast("string").alias("region"), F.expr(metric_rows))

    observed = regional(gold, "order_count", "total_order_amount").unionByName(overall(overall_obs))
    expected = regional(region_summary(warehouse, customers), "order_count", "total_order_amount").unionByName(
        overall(order_kpis(warehouse))
    )
    return compare_values(observed, expected, ["metric_name", "region"]).select(
        "metric_name", "region", "observed", "expected", "status"
    )


# ---------------------------------------------------------------------------
# Jobs over a folder of landed tables
# ---------------------------------------------------------------------------


def reconcile_stores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key differences between the stores, written beside the totals and group reconciliations."""
    store = TableStore.for_job(spark, "reconcile_stores")
    state = full_load_state(spark, data_dir).stored(store)
    lake = store.write(retail.SILVER_ORDERS, state.silver)
    warehouse = read_store(spark, data_dir)
    store.write("store_totals", store_totals_reconciliation(lake, warehouse))
    store.write("store_groups", store_group_reconciliation(lake, warehouse, state.customers))
    return store.write("store_key_differences", reconcile_stores(lake, warehouse))


def reconcile_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts and grand totals of both stores side by side."""
    state = full_load_state(spark, data_dir)
    return store_totals_reconciliation(state.silver, read_store(spark, data_dir))


def reconcile_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count and total per region in both stores, including one-sided regions."""
    state = full_load_state(spark, data_dir)
    return store_group_reconciliation(state.silver, read_store(spark, data_dir), state.customers)


def compare_expected_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed figures of the layered load against the warehouse figures, metric by metric."""
    state = full_load_state(spark, data_dir)
    silver = state.silver
    return observed_vs_expected(silver, gold_summary(silver), read_store(spark, data_dir), state.customers)


# ---------------------------------------------------------------------------
# The same results stated in SQL (DuckDB dialect), used by the tests
# ---------------------------------------------------------------------------

_SILVER = "(SELECT * FROM routed_orders WHERE rejection_reason IS NULL)"

RECONCILE_TOTALS_SQL = (
    FULL_LOAD_PRELUDE
    + f"""SELECT l.lake_rows, w.warehouse_rows, l.lake_rows - w.warehouse_rows AS row_difference,
       l.lake_total, w.warehouse_total,
       (coalesce(l.lake_total, 0) - coalesce(w.warehouse_total, 0))::DECIMAL(18,2) AS total_difference
FROM (SELECT count(*)::BIGINT AS lake_rows, sum(order_amount)::DECIMAL(18,2) AS lake_total FROM {_SILVER}) l,
     (SELECT count(*)::BIGINT AS warehouse_rows, sum(order_amount)::DECIMAL(18,2) AS warehouse_total
      FROM warehouse_orders) w"""
)

RECONCILE_GROUPS_SQL = (
    FULL_LOAD_PRELUDE
    + f""", lake AS (
  SELECT region, count(*)::BIGINT AS n, sum(order_amount)::DECIMAL(18,2) AS t FROM {_SILVER} GROUP BY region
), wh AS (
  SELECT c.region, count(*)::BIGINT AS n, sum(w.order_amount)::DECIMAL(18,2) AS t
  FROM warehouse_orders w LEFT JOIN silver_customers c ON w.customer_id = c.customer_id GROUP BY c.region
)
SELECT coalesce(lake.region, wh.region) AS region, lake.n AS lake_count, wh.n AS warehouse_count,
       lake.t AS lake_total, wh.t AS warehouse_total,
       (coalesce(lake.n, 0) - coalesce(wh.n, 0))::BIGINT AS count_difference,
       (coalesce(lake.t, 0) - coalesce(wh.t, 0))::DECIMAL(18,2) AS total_difference
FROM lake FULL OUTER JOIN wh ON lake.region IS NOT DISTINCT FROM wh.region"""
)

RECONCILE_STORES_SQL = (
    FULL_LOAD_PRELUDE
    + f""", lake AS (
  SELECT order_id, count(*) AS n, max(order_date) AS order_date, max(customer_id) AS customer_id,
         max(product_id) AS product_id, max(quantity) AS quantity, max(unit_price) AS unit_price,
         max(order_amount) AS order_amount, max(order_status) AS order_status
  FROM {_SILVER} GROUP BY order_id
), wh AS (
  SELECT order_id, count(*) AS n, max(order_date) AS order_date, max(customer_id) AS customer_id,
         max(product_id) AS product_id, max(quantity) AS quantity, max(unit_price) AS unit_price,
         max(order_amount) AS order_amount, max(order_status) AS order_status
  FROM warehouse_orders GROUP BY order_id
), joined AS (
  SELECT coalesce(l.order_id, w.order_id) AS order_id, l.n AS ln, w.n AS wn,
         CASE WHEN l.n = 1 THEN l.order_amount END AS lake_amount,
         CASE WHEN w.n = 1 THEN w.order_amount END AS warehouse_amount,
         CASE WHEN l.n = 1 THEN l.order_status END AS lake_status,
         CASE WHEN w.n = 1 THEN w.order_status END AS warehouse_status,
         (l.order_date IS DISTINCT FROM w.order_date OR l.customer_id IS DISTINCT FROM w.customer_id
          OR l.product_id IS DISTINCT FROM w.product_id OR l.quantity IS DISTINCT FROM w.quantity
          OR l.unit_price IS DISTINCT FROM w.unit_price) AS other
  FROM lake l FULL OUTER JOIN wh w ON l.order_id IS NOT DISTINCT FROM w.order_id
)
SELECT order_id, issue, lake_amount, warehouse_amount, lake_status, warehouse_status FROM (
  SELECT *, CASE WHEN wn IS NULL THEN 'missing_in_warehouse'
                 WHEN ln IS NULL THEN 'missing_in_lakehouse'
                 WHEN wn > 1 THEN 'duplicate_in_warehouse'
                 WHEN lake_amount IS DISTINCT FROM warehouse_amount THEN 'amount_differs'
                 WHEN lake_status IS DISTINCT FROM warehouse_status THEN 'status_differs'
                 WHEN other THEN 'other_differs' END AS issue
  FROM joined)
WHERE issue IS NOT NULL"""
)

COMPARE_EXPECTED_SQL = (
    FULL_LOAD_PRELUDE
    + f""", silver AS {_SILVER},
observed AS (
  SELECT 'order_count' AS metric_name, region, count(*)::DECIMAL(18,2) AS value FROM silver GROUP BY region
  UNION ALL SELECT 'total_sales', region, sum(order_amount)::DECIMAL(18,2) FROM silver GROUP BY region
  UNION ALL SELECT 'order_count', NULL, count(*)::DECIMAL(18,2) FROM silver
  UNION ALL SELECT 'total_sales', NULL, sum(order_amount)::DECIMAL(18,2) FROM silver
  UNION ALL SELECT 'average_order_value', NULL,
                   round(sum(order_amount) / nullif(count(order_amount), 0), 2)::DECIMAL(18,2) FROM silver
),
wh AS (
  SELECT c.region, w.order_amount FROM warehouse_orders w JOIN silver_customers c ON w.customer_id = c.customer_id
),
expected AS (
  SELECT 'order_count' AS metric_name, region, count(*)::DECIMAL(18,2) AS value FROM wh GROUP BY region
  UNION ALL SELECT 'total_sales', region, sum(order_amount)::DECIMAL(18,2) FROM wh GROUP BY region
  UNION ALL SELECT 'order_count', NULL, count(*)::DECIMAL(18,2) FROM warehouse_orders
  UNION ALL SELECT 'total_sales', NULL, sum(order_amount)::DECIMAL(18,2) FROM warehouse_orders
  UNION ALL SELECT 'average_order_value', NULL,
                   round(sum(order_amount) / nullif(count(order_amount), 0), 2)::DECIMAL(18,2) FROM warehouse_orders
)
SELECT coalesce(o.metric_name, e.metric_name) AS metric_name, coalesce(o.region, e.region) AS region,
       o.value AS observed, e.value AS expected,
       CASE WHEN o.metric_name IS NULL THEN 'missing_observed'
            WHEN e.metric_name IS NULL THEN 'missing_expected'
            WHEN o.value IS NOT DISTINCT FROM e.value THEN 'match' ELSE 'mismatch' END AS status
FROM observed o FULL OUTER JOIN expected e
  ON o.metric_name = e.metric_name AND o.region IS NOT DISTINCT FROM e.region"""
)
