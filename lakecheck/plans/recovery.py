"""Find orders that were lost although a valid copy of them arrived.

The full load judges an order by its original row only.  When that row is invalid, later valid copies are rejected as
duplicates, and copies in later batches as replays, so the order never reaches silver.  :func:`lost_orders` returns
the first valid copy of every such order and the fault of its original row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.operators.keys import aggregate_by_key, tasks_for
from lakecheck.operators.routing import Rule, first_reason, lookup, outside_domain
from lakecheck.plans import retail
from lakecheck.plans.incremental import BATCH_KEYS, read_std_batches
from lakecheck.plans.layered import FULL_LOAD_PRELUDE, silver_customers, silver_products, standardize_orders
from lakecheck.sources.feeds import LOCATION_COLUMNS, read_customer_feed, read_order_feed, read_product_feed

RECOVERED_COLUMNS = [*retail.ORDER_COLUMNS, "region", "found_in", "original_reason"]


def lost_orders(std_orders: DataFrame, std_batches: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """The first valid row of every order that has one but is in no silver table.

    Rows of the feed come before those of the batches, in the order that ranks copies, and batch rows in the order of
    arrival.  An order is in silver when its original feed row is valid or when it has no feed row and a batch brought
    a valid one; NULL ids form one order, which batches do not replay.  Everything about an order comes from one
    aggregation over all its rows; larger tables are dealt by order over more tasks.
    """
    feed = std_orders.select(
        *retail.ORDER_COLUMNS, *LOCATION_COLUMNS, F.lit(0).alias("_part"),
        F.lit(None).cast("timestamp_ntz").alias("arrived_at"), F.lit(None).cast("long").alias("batch_id"),
        F.coalesce("order_date", F.lit("0001-01-01").cast("date")).alias("_date"),
        F.col("order_date").isNotNull().alias("_dated"))
    batches = std_batches.select(
        *retail.ORDER_COLUMNS, *LOCATION_COLUMNS, F.lit(1).alias("_part"), *BATCH_KEYS,
        F.lit(None).cast("date").alias("_date"), F.lit(None).cast("boolean").alias("_dated"))
    rows = lookup(feed.unionByName(batches), customers, "customer_id", "customer_id", ["region"], "_known_customer")
    rows = lookup(rows, products, "product_id", "product_id", [], "_known_product")
    missing = F.col("customer_id").isNull() | (F.col("customer_id") == "")
    reason = first_reason([
        Rule(retail.MISSING_CUSTOMER, missing),
        Rule(retail.UNKNOWN_CUSTOMER, ~F.col("_known_customer")),
        Rule(retail.UNKNOWN_PRODUCT, ~F.col("_known_product")),
        Rule(retail.INVALID_STATUS, outside_domain("order_status", retail.VALID_ORDER_STATUSES)),
    ])
    place = ["_part", "_dated", "_date", "arrived_at", "batch_id", *LOCATION_COLUMNS]
    values = [c for c in retail.ORDER_COLUMNS if c != "order_id"]
    rows = rows.withColumn("_reason", reason)
    valid = F.col("_reason").isNull()
    from_batch = F.col("_part") == 1
    per_order = aggregate_by_key(
        rows, "order_id", tasks_for(std_orders, std_batches),
        F.min(F.when(~from_batch, F.struct(*place, "_reason"))).alias("_original"),
        F.min(F.when(valid, F.struct(*place, *values, "region"))).alias("_first"),
        F.coalesce(F.bool_or(valid & from_batch), F.lit(False)).alias("_batch_valid"),
    )
    original = F.col("_original")
    in_silver = (original.isNotNull() & original["_reason"].isNull()) | (
        F.col("_batch_valid") & (original.isNull() | F.col("order_id").isNull()))
    return per_order.where(F.col("_first").isNotNull() & ~in_silver).select(
        "order_id", *[F.col(f"_first.{c}").alias(c) for c in values], F.col("_first.region").alias("region"),
        F.when(F.col("_first._part") == 0, "order_feed").otherwise("order_batches").alias("found_in"),
        original["_reason"].alias("original_reason"))


def lost_order_recovery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that never reached silver although a valid copy arrived, with that copy and the original's fault."""
    return lost_orders(
        standardize_orders(read_order_feed(spark, data_dir)),
        read_std_batches(spark, data_dir),
        silver_customers(read_customer_feed(spark, data_dir)),
        silver_products(read_product_feed(spark, data_dir)),
    )


#: The same result stated in SQL (DuckDB dialect), used by the tests.
LOST_ORDERS_SQL = FULL_LOAD_PRELUDE.rstrip() + r""",
std_batches AS (
  SELECT trim(order_id, ' ') AS order_id,
         CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(order_date, '%Y-%m-%d')::DATE END AS order_date,
         trim(customer_id, ' ') AS customer_id, trim(product_id, ' ') AS product_id,
         CASE WHEN regexp_full_match(quantity, '\s*[+-]?[0-9]+\s*')
              THEN TRY_CAST(regexp_replace(quantity, '^\s+|\s+$', '', 'g') AS INTEGER) END AS quantity,
         CASE WHEN regexp_full_match(unit_price, '\s*[+-]?[0-9]+(\.[0-9]{0,2})?\s*')
              THEN TRY_CAST(regexp_replace(unit_price, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)) END AS unit_price,
         CASE WHEN regexp_full_match(order_amount, '\s*[+-]?[0-9]+(\.[0-9]{0,2})?\s*')
              THEN TRY_CAST(regexp_replace(order_amount, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)) END AS order_amount,
         trim(order_status, ' ') AS order_status, arrived_at, batch_id, source_file, line_number
  FROM order_batches
),
valid_rows AS (
  SELECT r.* EXCLUDE (rejection_reason, dup_rank), 'order_feed' AS found_in, dup_rank AS place,
         NULL::TIMESTAMP AS arrived_at, NULL::BIGINT AS batch_id
  FROM routed_orders r WHERE rejection_reason IS NULL OR rejection_reason = 'Duplicate OrderID'
  UNION ALL BY NAME
  SELECT b.*, c.region, 'order_batches' AS found_in, NULL AS place
  FROM std_batches b JOIN silver_customers c USING (customer_id) JOIN silver_products p USING (product_id)
  WHERE b.order_status IN ('Shipped', 'Processing', 'Cancelled')
),
in_silver AS (
  SELECT order_id FROM routed_orders WHERE rejection_reason IS NULL
  UNION
  SELECT order_id FROM valid_rows v
  WHERE found_in = 'order_batches' AND customer_id <> ''
    AND (order_id IS NULL OR order_id NOT IN (SELECT order_id FROM std_orders WHERE order_id IS NOT NULL))
),
first_valid AS (
  SELECT *, row_number() OVER (PARTITION BY order_id
                               ORDER BY found_in = 'order_batches', place, arrived_at, batch_id, source_file, line_number) AS rn
  FROM valid_rows
)
SELECT f.order_id, f.order_date, f.customer_id, f.product_id, f.quantity, f.unit_price, f.order_amount, f.order_status,
       f.region, f.found_in, o.rejection_reason AS original_reason
FROM first_valid f JOIN routed_orders o ON o.order_id IS NOT DISTINCT FROM f.order_id AND o.dup_rank = 1
WHERE f.rn = 1 AND NOT EXISTS (SELECT 1 FROM in_silver s WHERE s.order_id IS NOT DISTINCT FROM f.order_id)"""
