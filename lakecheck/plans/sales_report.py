"""Reports over all accepted orders: monthly sales with subtotals, and a numbered listing as CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecheck.functions import MONEY_TYPE, safe_ratio, total_amount
from lakecheck.operators.ordering import with_global_index
from lakecheck.operators.routing import lookup
from lakecheck.plans import retail
from lakecheck.plans.incremental import RERUN_SAFE_SILVER_SQL, incremental_rerun_safe_job
from lakecheck.plans.layered import SILVER_PRODUCTS_CTE, silver_products
from lakecheck.session import job_folder
from lakecheck.sources.feeds import read_product_feed

#: Lines of a listing whose running total one task adds up.
LINES_PER_BLOCK = 100_000

# Texts keep their spaces, quotes and line breaks; NULL is an empty field and empty text a pair of quotes.
CSV_OPTIONS = {
    "header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

#: What the reader puts in place of an empty field, so that it can tell NULL from a pair of quotes; it is in no file.
EMPTY_FIELD = "\0empty field\0"


# ---------------------------------------------------------------------------
# Monthly sales
# ---------------------------------------------------------------------------


def monthly_sales(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, distinct customers, sales and average order value: in total, by month, by region and by product category.

    ``level`` tells which of these a row belongs to; columns below its level are NULL.  Orders without a date form a month
    of their own.  Orders are first added up per customer and group.  Every customer then counts, on each level, in the
    first of their groups only, so all four levels are sums over one short table of groups.
    Without orders only the total row remains.
    """
    groups = ["month", "region", "category"]
    known = lookup(orders, products, "product_id", "product_id", ["category"], "_known")
    per_customer = known.groupBy(F.trunc("order_date", "month").alias("month"), "region", "category", "customer_id").agg(
        F.count(F.lit(1)).alias("_orders"), F.sum("order_amount").alias("_sales"))
    by_group = Window.partitionBy("customer_id").orderBy(*groups)
    first = F.row_number().over(by_group) == 1
    new_month = first | ~F.lag("month").over(by_group).eqNullSafe(F.col("month"))
    new_region = new_month | ~F.lag("region").over(by_group).eqNullSafe(F.col("region"))
    counts_in = {"total": first, "month": new_month, "region": new_region, "category": F.lit(True)}
    customers = {f"_{level}": F.when(F.col("customer_id").isNotNull() & new, 1).otherwise(0) for level, new in counts_in.items()}
    sums = ["_orders", "_sales", *customers]
    per_group = per_customer.withColumns(customers).groupBy(*groups).agg(*[F.sum(c).alias(c) for c in sums])
    # A row without orders keeps the total row alive; the groups that it makes on other levels are left out.
    nothing = orders.sparkSession.range(1).select(*[F.lit(0).cast("long").alias(c) for c in sums if c != "_sales"])
    hidden = F.grouping_id()
    summed = per_group.unionByName(nothing, allowMissingColumns=True).rollup(*groups).agg(
        F.when(hidden == 7, "total").when(hidden == 3, "month").when(hidden == 1, "region").otherwise("category").alias("level"),
        F.sum("_orders").alias("order_count"),
        F.when(hidden == 7, F.sum("_total")).when(hidden == 3, F.sum("_month")).when(hidden == 1, F.sum("_region"))
        .otherwise(F.sum("_category")).alias("customer_count"),
        total_amount("_sales").alias("total_sales"))
    return summed.where((F.col("level") == "total") | (F.col("order_count") > 0)).select(
        "level", *groups, "order_count", "customer_count", "total_sales",
        safe_ratio(F.col("total_sales"), F.col("order_count")).alias("average_order_value"))


def monthly_sales_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales by region and product category with subtotals, over the orders of the full load and all batches."""
    return monthly_sales(incremental_rerun_safe_job(spark, data_dir), silver_products(read_product_feed(spark, data_dir)))


# ---------------------------------------------------------------------------
# Listing
# ---------------------------------------------------------------------------


def numbered_listing(orders: DataFrame) -> DataFrame:
    """All orders by ``order_id`` (NULL first, then by code point), with their position from 1 and a running total.

    A NULL amount adds nothing.  The running total is a sum inside a block of lines plus the sums of all earlier blocks,
    so no task reads more than one block and the short table of blocks.
    """
    others = [c for c in retail.ORDER_COLUMNS if c != "order_id"]
    placed = with_global_index(orders.select(*retail.ORDER_COLUMNS), [F.col(c) for c in ["order_id", *others]], "_place")
    lines = placed.withColumn("_block", F.floor(F.col("_place") / LINES_PER_BLOCK))
    amount = F.coalesce("order_amount", F.lit(0).cast(MONEY_TYPE))
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("_block").agg(F.sum(amount).alias("_sum")).select(
        "_block", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_earlier"))
    inside = F.sum(amount).over(Window.partitionBy("_block").orderBy("_place").rowsBetween(Window.unboundedPreceding, 0))
    return lines.withColumn("_inside", inside).join(blocks, "_block").select(
        (F.col("_place") + 1).alias("position"), *retail.ORDER_COLUMNS,
        (F.col("_earlier") + F.col("_inside")).cast(MONEY_TYPE).alias("running_total"))


def write_listing(listing: DataFrame, path: str) -> DataFrame:
    """Write a listing as CSV files with a header into the new folder ``path``; return it read back.

    The files, read in the order of their names, give the lines in the order of ``position``.
    """
    ordered = listing.repartitionByRange("position").sortWithinPartitions("position")
    ordered.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
    reader = listing.sparkSession.read.schema(listing.schema).options(**CSV_OPTIONS, multiLine=True, nullValue=EMPTY_FIELD)
    return reader.csv(path)


def order_listing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all accepted orders by id, numbered and with a running total, as CSV files; return the listing."""
    orders = incremental_rerun_safe_job(spark, data_dir)
    return write_listing(numbered_listing(orders), job_folder(spark, "order_listing") + "/csv")


# ---------------------------------------------------------------------------
# The same results stated in SQL (DuckDB dialect), used by the tests
# ---------------------------------------------------------------------------

MONTHLY_SALES_SQL = "WITH " + SILVER_PRODUCTS_CTE + f""",
orders AS ({RERUN_SAFE_SILVER_SQL}),
sold AS (
  SELECT date_trunc('month', order_date)::DATE AS month, region, category, customer_id, order_amount
  FROM orders LEFT JOIN silver_products USING (product_id)
)
SELECT CASE grouping(month, region, category) WHEN 7 THEN 'total' WHEN 3 THEN 'month' WHEN 1 THEN 'region' ELSE 'category' END
         AS level,
       month, region, category, count(*)::BIGINT AS order_count, count(DISTINCT customer_id)::BIGINT AS customer_count,
       sum(order_amount)::DECIMAL(18,2) AS total_sales,
       -- half up in whole cents, as integers
       (sign(sum(order_amount)) * ((200 * abs(sum(order_amount)) + count(*))::HUGEINT // (2 * count(*))) / 100)::DECIMAL(18,2)
         AS average_order_value
FROM sold GROUP BY ROLLUP (month, region, category)"""

ORDER_LISTING_SQL = f"""
SELECT row_number() OVER listing::BIGINT AS position, order_id, order_date, customer_id, product_id, quantity, unit_price,
       order_amount, order_status, coalesce(sum(order_amount) OVER listing, 0)::DECIMAL(18,2) AS running_total
FROM ({RERUN_SAFE_SILVER_SQL})
WINDOW listing AS (ORDER BY order_id NULLS FIRST ROWS UNBOUNDED PRECEDING)"""
