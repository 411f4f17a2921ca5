"""Reviews of the raw feeds for the people who correct them: causes of rejections, and the shapes of landed values."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.functions import total_amount, trim_spaces
from lakecheck.operators.keys import spread_by_keys, tasks_for
from lakecheck.operators.routing import Rule, first_reason, outside_domain
from lakecheck.plans import retail
from lakecheck.plans.layered import FULL_LOAD_PRELUDE, judged_lines, silver_customers, silver_products, standardize_orders
from lakecheck.sources.feeds import read_customer_feed, read_order_batches, read_order_feed, read_product_feed

# ---------------------------------------------------------------------------
# Causes of rejections
# ---------------------------------------------------------------------------


def rejection_causes(lines: DataFrame, customer_feed: DataFrame, product_feed: DataFrame) -> DataFrame:
    """One row per reason and faulty value of the rejected lines: how many rows it costs and what a correction returns.

    ``lines`` come from :func:`~lakecheck.plans.layered.judged_lines`; duplicates are no fault of a value.  An order is
    recoverable when its original line has no other fault.  ``source_file`` and ``line_number`` locate the last landed row
    of a customer or product that exists but was left out of its dimension.
    """
    missing = F.col("customer_id").isNull() | (F.col("customer_id") == "")
    bad_status = outside_domain("order_status", retail.VALID_ORDER_STATUSES)
    reason = first_reason([
        Rule(retail.MISSING_CUSTOMER, missing),
        Rule(retail.UNKNOWN_CUSTOMER, ~F.col("_known_customer")),
        Rule(retail.UNKNOWN_PRODUCT, ~F.col("_known_product")),
        Rule(retail.INVALID_STATUS, bad_status),
    ])
    faults = sum((f.cast("int") for f in (~F.col("_known_product"), bad_status)), (missing | ~F.col("_known_customer")).cast("int"))
    value = (F.when(F.col("rejection_reason") == retail.UNKNOWN_CUSTOMER, F.col("customer_id"))
             .when(F.col("rejection_reason") == retail.UNKNOWN_PRODUCT, F.col("product_id"))
             .when(F.col("rejection_reason") == retail.INVALID_STATUS, F.col("order_status")))
    recoverable = F.col("_original") & (faults == 1)
    causes = lines.withColumn("rejection_reason", reason).where("rejection_reason is not null").groupBy(
        "rejection_reason", value.alias("faulty_value")).agg(
        F.sum("_copies").alias("rejected_rows"),
        F.count(F.when(recoverable, 1)).alias("recoverable_orders"),
        total_amount(F.when(recoverable, F.col("order_amount"))).alias("recoverable_amount"))

    def last_rows(feed: DataFrame, key: str, unknown: str) -> DataFrame:
        return feed.groupBy(trim_spaces(key).alias("faulty_value")).agg(
            F.max(F.struct("source_file", "line_number")).alias("_last")).withColumn("rejection_reason", F.lit(unknown))

    landed = last_rows(customer_feed, "customer_id", retail.UNKNOWN_CUSTOMER).unionByName(
        last_rows(product_feed, "product_id", retail.UNKNOWN_PRODUCT))
    return causes.join(landed, ["rejection_reason", "faulty_value"], "left").select(*causes.columns, "_last.*")


def rejection_root_causes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Faulty values behind the full load's rejections, where to correct them, and the orders that would return."""
    customers, products = read_customer_feed(spark, data_dir), read_product_feed(spark, data_dir)
    orders = standardize_orders(read_order_feed(spark, data_dir))
    return rejection_causes(judged_lines(orders, silver_customers(customers), silver_products(products)), customers, products)


# ---------------------------------------------------------------------------
# Shapes of values
# ---------------------------------------------------------------------------


def value_pattern(text: Column) -> Column:
    """The shape of a text: each digit as 9, runs of A-Z, a-z and non-ASCII characters as A, a and U, the rest unchanged."""
    for found, shown in (("[0-9]", "9"), ("[A-Z]+", "A"), ("[a-z]+", "a"), (r"[^\x00-\x7F]+", "U")):
        text = F.regexp_replace(text, found, shown)
    return text


def profile_texts(tables: Mapping[str, DataFrame], leave_out: tuple[str, ...] = ("source_file",)) -> DataFrame:
    """How often each shape of value occurs in every text column, with the number of different values and one of them.

    Equal values are counted first, so shapes are worked out once per different value and no task holds a column's values.
    The different values of larger tables are then dealt over more tasks, because grouping them by shape sorts them.
    """
    def values(name: str, table: DataFrame) -> DataFrame:
        texts = [c for c, kind in table.dtypes if kind == "string" and c not in leave_out]
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in texts])
        return table.select(F.lit(name).alias("table_name"), F.inline(pairs))

    counted = reduce(DataFrame.unionByName, [values(n, t) for n, t in tables.items()]).groupBy(
        "table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("_rows"))
    dealt = spread_by_keys(counted, ["table_name", "column_name", "value"], tasks_for(*tables.values()))
    return dealt.groupBy("table_name", "column_name", value_pattern(F.col("value")).alias("pattern")).agg(
        F.sum("_rows").alias("row_count"), F.count("value").alias("distinct_values"), F.min("value").alias("example"))


def profile_feeds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shapes of the values in every text column of the raw feeds and order batches."""
    return profile_texts({
        "customer_feed": read_customer_feed(spark, data_dir), "product_feed": read_product_feed(spark, data_dir),
        "order_feed": read_order_feed(spark, data_dir), "order_batches": read_order_batches(spark, data_dir)})


# ---------------------------------------------------------------------------
# The same results stated in SQL (DuckDB dialect), used by the tests
# ---------------------------------------------------------------------------

REJECTION_CAUSES_SQL = FULL_LOAD_PRELUDE.rstrip() + """,
faults AS (
  SELECT rejection_reason, order_amount,
         CASE rejection_reason WHEN 'Unknown CustomerID' THEN customer_id WHEN 'Unknown ProductID' THEN product_id
                               WHEN 'Invalid OrderStatus' THEN order_status END AS faulty_value,
         dup_rank = 1
           AND (rejection_reason = 'Unknown ProductID' OR EXISTS (SELECT 1 FROM silver_products p WHERE p.product_id = r.product_id))
           AND (rejection_reason = 'Invalid OrderStatus'
                OR coalesce(order_status IN ('Shipped', 'Processing', 'Cancelled'), false)) AS recoverable
  FROM routed_orders r WHERE rejection_reason <> 'Duplicate OrderID'
),
landed AS (
  SELECT 'Unknown CustomerID' AS reason, trim(customer_id, ' ') AS id, max((source_file, line_number)) AS last
  FROM customer_feed GROUP BY ALL
  UNION ALL SELECT 'Unknown ProductID', trim(product_id, ' '), max((source_file, line_number)) FROM product_feed GROUP BY ALL
)
SELECT rejection_reason, faulty_value, count(*)::BIGINT AS rejected_rows,
       count(*) FILTER (WHERE recoverable)::BIGINT AS recoverable_orders,
       sum(order_amount) FILTER (WHERE recoverable)::DECIMAL(18,2) AS recoverable_amount,
       any_value(last[1]) AS source_file, any_value(last[2]) AS line_number
FROM faults LEFT JOIN landed ON reason = rejection_reason AND id = faulty_value
GROUP BY rejection_reason, faulty_value"""

PROFILE_SQL = r"""
WITH texts AS (
  SELECT 'customer_feed' AS table_name, column_name, value
  FROM (SELECT * EXCLUDE (source_file, line_number) FROM customer_feed) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
  UNION ALL SELECT 'product_feed', column_name, value
  FROM (SELECT * EXCLUDE (source_file, line_number) FROM product_feed) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
  UNION ALL SELECT 'order_feed', column_name, value
  FROM (SELECT * EXCLUDE (source_file, line_number) FROM order_feed) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
  UNION ALL SELECT 'order_batches', column_name, value
  FROM (SELECT * EXCLUDE (source_file, line_number, batch_id, arrived_at) FROM order_batches)
       UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name,
       regexp_replace(regexp_replace(regexp_replace(regexp_replace(
         value, '[0-9]', '9', 'g'), '[A-Z]+', 'A', 'g'), '[a-z]+', 'a', 'g'), '[^\x00-\x7F]+', 'U', 'g') AS pattern,
       count(*)::BIGINT AS row_count, count(DISTINCT value)::BIGINT AS distinct_values, min(value) AS example
FROM texts GROUP BY ALL"""
