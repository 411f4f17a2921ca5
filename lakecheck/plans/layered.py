"""The layered full load: raw feeds to bronze, silver and gold tables.

Bronze keeps the feeds exactly as landed (all text).  Silver trims and types
them: customers and products become one row per key, orders are ranked by
key, looked up against the dimensions and routed to accepted orders or to the
rejection table with the first reason that applies.  Gold summarises accepted
orders by region.  :func:`run_layered_load` runs the whole chain and writes
every table as a new version in a :class:`~lakecheck.sources.store.TableStore`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecheck.functions import MONEY_TYPE, flag_to_boolean, parse_int, parse_money, strict_date, trim_spaces
from lakecheck.operators.keys import (
    NULL_KEY_PARTS,
    attach_scalars,
    first_per_key,
    nulls_first,
    repeat_rows,
    spread_by_keys,
    tasks_for,
)
from lakecheck.operators.ordering import rank_from_counts
from lakecheck.operators.routing import Rule, classify, lookup, outside_domain
from lakecheck.plans import retail
from lakecheck.sources.feeds import (
    CUSTOMER_FEED_COLUMNS,
    LOCATION_COLUMNS,
    ORDER_FEED_COLUMNS,
    PRODUCT_FEED_COLUMNS,
    as_text_feed,
    csv_lines,
    read_customer_feed,
    read_order_feed,
    read_product_feed,
)
from lakecheck.sources.store import TableStore

# ---------------------------------------------------------------------------
# Standardization and dimensions
# ---------------------------------------------------------------------------


def standardize_orders(feed: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Typed order columns from raw text, one row per input row.

    Keys and status lose outer U+0020 spaces; the date must be strict
    ``yyyy-MM-dd`` text; quantity is an int and money ``decimal(18,2)``, NULL
    when the text does not follow the rule.  Location columns are kept, and
    the ``carry`` columns (such as a batch id) lead the output unchanged.
    """
    return feed.select(
        *[F.col(c) for c in carry],
        trim_spaces("order_id").alias("order_id"),
        strict_date("order_date").alias("order_date"),
        trim_spaces("customer_id").alias("customer_id"),
        trim_spaces("product_id").alias("product_id"),
        parse_int("quantity").alias("quantity"),
        parse_money("unit_price").alias("unit_price"),
        parse_money("order_amount").alias("order_amount"),
        trim_spaces("order_status").alias("order_status"),
        *[F.col(c) for c in LOCATION_COLUMNS],
    )


def _landing_order() -> list:
    return [F.col("source_file"), F.col("line_number")]


def silver_customers(feed: DataFrame) -> DataFrame:
    """Cleansed customers: trimmed text, the last landed row per key, region required.

    Inactive customers and odd spellings stay; only the region is required.
    """
    trimmed = feed.select(*[trim_spaces(c).alias(c) for c in CUSTOMER_FEED_COLUMNS], *LOCATION_COLUMNS)
    latest = first_per_key(trimmed, ["customer_id"], _landing_order(), last=True)
    return latest.where(F.col("region").isNotNull() & (F.col("region") != "")).select(*CUSTOMER_FEED_COLUMNS)


def silver_products(feed: DataFrame) -> DataFrame:
    """Cleansed products: trimmed text, typed price, the last landed row per key, category required."""
    typed = feed.select(
        trim_spaces("product_id").alias("product_id"),
        trim_spaces("product_name").alias("product_name"),
        trim_spaces("category").alias("category"),
        parse_money("standard_price").alias("standard_price"),
        trim_spaces("is_active").alias("is_active"),
        *LOCATION_COLUMNS,
    )
    latest = first_per_key(typed, ["product_id"], _landing_order(), last=True)
    return latest.where(F.col("category").isNotNull() & (F.col("category") != "")).select(*PRODUCT_FEED_COLUMNS)


# ---------------------------------------------------------------------------
# Ranking copies of an order key
# ---------------------------------------------------------------------------


def copy_order(date_col: str = "order_date") -> list:
    """Order of the copies of one key: date ascending with NULL first, then landing position."""
    return [*nulls_first(date_col), F.col("source_file"), F.col("line_number")]


def duplicate_rank(std_orders: DataFrame, rank_col: str = "dup_rank") -> DataFrame:
    """Number the rows of each order key 1, 2, 3 ... by :func:`copy_order`; rank 1 is the original.

    NULL keys form one key.  Identical re-landed lines take consecutive ranks.  Columns that are not needed should be
    left out before, because identical rows are counted first.
    """
    return rank_from_counts(std_orders, ["order_id"], ["order_date", "source_file"], "line_number", rank_col)


def originals(std_orders: DataFrame) -> DataFrame:
    """The rank-1 row of every order key (NULL keys as one key), found by aggregation."""
    return first_per_key(std_orders, ["order_id"], copy_order())


def distinct_order_keys(feed: DataFrame) -> DataFrame:
    """Distinct trimmed order keys of a feed (NULL included once)."""
    return feed.select(trim_spaces("order_id").alias("order_id")).distinct()


# ---------------------------------------------------------------------------
# Routing of the full load
# ---------------------------------------------------------------------------

ROUTED_COLUMNS = [*retail.ORDER_COLUMNS, *LOCATION_COLUMNS, "region", "rejection_reason"]


def judged_lines(std_orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Every distinct landed line with what its routing depends on.

    Identical re-landed lines are collapsed first (``_copies``).  ``_original`` marks the least (date, file, line) of each
    key; ``_known_customer`` and ``_known_product`` tell whether the dimensions hold its keys.  The rows are dealt by key
    once, for both.  Those without a key, which may be very many, are dealt by their content, and their least line is
    found by an aggregation of its own.
    """
    cols = [*retail.ORDER_COLUMNS, *LOCATION_COLUMNS]
    place = F.struct(*nulls_first("order_date"), *LOCATION_COLUMNS)
    by_content = F.pmod(F.xxhash64(*cols), F.lit(NULL_KEY_PARTS))
    rows = std_orders.select(*cols, F.when(F.col("order_id").isNull(), by_content).otherwise(0).alias("_part"))
    key = ["order_id", "_part"]
    dealt = spread_by_keys(rows.repartition(*key), key, tasks_for(std_orders))
    lines = dealt.groupBy(*cols, "_part").agg(F.count(F.lit(1)).alias("_copies"))
    without_key = std_orders.where(F.col("order_id").isNull()).agg(F.min(place).alias("_first_without_key"))
    firsts = attach_scalars(lines.withColumn("_first", F.min(place).over(Window.partitionBy(*key))), without_key)
    first = F.when(F.col("order_id").isNull(), F.col("_first_without_key")).otherwise(F.col("_first"))
    keyed = firsts.withColumn("_original", place == first).drop("_part", "_first", "_first_without_key")
    looked = lookup(keyed, customers, "customer_id", "customer_id", ["region"], "_known_customer")
    return lookup(looked, products, "product_id", "product_id", [], "_known_product")


def route_full_load(std_orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Route the full load; one row per distinct landed line with its outcome.

    Lookups and rules run on the distinct lines of :func:`judged_lines`.  Each output
    line carries ``_accepted`` (1 when one copy is accepted), ``_rejected``
    (how many copies are rejected) and ``rejection_reason`` (the reason of
    the rejected copies: the first broken rule, or 'Duplicate OrderID' for
    the extra copies of an accepted original).  Use :func:`accepted_orders`,
    :func:`rejected_orders` and :func:`routed_rows` to read it.
    """
    cols = [*retail.ORDER_COLUMNS, *LOCATION_COLUMNS]
    looked = judged_lines(std_orders, customers, products)
    rules = [
        Rule(retail.MISSING_CUSTOMER, F.col("customer_id").isNull() | (F.col("customer_id") == "")),
        Rule(retail.UNKNOWN_CUSTOMER, ~F.col("_known_customer")),
        Rule(retail.UNKNOWN_PRODUCT, ~F.col("_known_product")),
        Rule(retail.INVALID_STATUS, outside_domain("order_status", retail.VALID_ORDER_STATUSES)),
        Rule(retail.DUPLICATE_ORDER, ~F.col("_original")),
    ]
    reason = classify(looked, rules).select(*cols, "region", "rejection_reason", "_copies")
    accepted = F.col("rejection_reason").isNull()
    return reason.select(
        *cols,
        "region",
        F.when(accepted & (F.col("_copies") > 1), F.lit(retail.DUPLICATE_ORDER))
        .otherwise(F.col("rejection_reason"))
        .alias("rejection_reason"),
        F.when(accepted, 1).otherwise(0).alias("_accepted"),
        F.when(accepted, F.col("_copies") - 1).otherwise(F.col("_copies")).alias("_rejected"),
    )


def accepted_orders(lines: DataFrame) -> DataFrame:
    """Accepted full-load orders (one per accepted line) from :func:`route_full_load`."""
    return lines.where(F.col("_accepted") == 1).select(*retail.ORDER_COLUMNS, "region")


def rejected_orders(lines: DataFrame) -> DataFrame:
    """Rejected full-load rows (every rejected copy) from :func:`route_full_load`."""
    rejected = lines.where(F.col("_rejected") > 0).select(*retail.ORDER_COLUMNS, "rejection_reason", "_rejected")
    return repeat_rows(rejected, "_rejected")


def routed_rows(lines: DataFrame) -> DataFrame:
    """One row per input row with its region and reason (NULL when accepted)."""
    accepted = lines.where(F.col("_accepted") == 1).select(
        *retail.ORDER_COLUMNS, *LOCATION_COLUMNS, "region", F.lit(None).cast("string").alias("rejection_reason")
    )
    rejected = lines.where(F.col("_rejected") > 0).select(*ROUTED_COLUMNS, "_rejected")
    return accepted.unionByName(repeat_rows(rejected, "_rejected"))


def routed_counts(lines: DataFrame) -> DataFrame:
    """Input, accepted and rejected row counts of a routed full load, in one aggregation."""
    return lines.agg(
        (F.sum("_accepted") + F.sum("_rejected")).cast("bigint").alias("input_rows"),
        F.sum("_accepted").cast("bigint").alias("accepted_rows"),
        F.sum("_rejected").cast("bigint").alias("rejected_rows"),
    )


def gold_summary(silver_orders: DataFrame, by: str = "region", amount: str = "order_amount") -> DataFrame:
    """Order count and total amount per group of accepted orders."""
    return silver_orders.groupBy(by).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum(amount).cast(MONEY_TYPE).alias("total_order_amount"),
    )


def rejection_counts(lines: DataFrame) -> DataFrame:
    """Rejected rows per reason of a routed full load, from the copy counts of its lines."""
    return lines.where(F.col("_rejected") > 0).groupBy("rejection_reason").agg(
        F.sum("_rejected").cast("bigint").alias("row_count")
    )


# ---------------------------------------------------------------------------
# Typed (unvalidated) loads
# ---------------------------------------------------------------------------


def typed_orders(feed: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Orders typed by the strict rules, with key and status text exactly as landed.

    The ``carry`` columns (such as the landing location) follow unchanged.
    """
    return feed.select(
        F.col("order_id"),
        strict_date("order_date").alias("order_date"),
        F.col("customer_id"),
        F.col("product_id"),
        parse_int("quantity").alias("quantity"),
        parse_money("unit_price").alias("unit_price"),
        parse_money("order_amount").alias("order_amount"),
        F.col("order_status"),
        *[F.col(c) for c in carry],
    )


def typed_customers(feed: DataFrame) -> DataFrame:
    """Customers as landed, with ``is_active`` as a boolean (exactly 'Y' is true)."""
    return feed.select(*[flag_to_boolean(c).alias(c) if c == "is_active" else F.col(c) for c in feed.columns])


def typed_products(feed: DataFrame) -> DataFrame:
    """Products as landed, with ``standard_price`` as ``decimal(18,2)``."""
    return feed.select(*[parse_money(c).alias(c) if c == "standard_price" else F.col(c) for c in feed.columns])


def staged_orders(feed: DataFrame) -> DataFrame:
    """Orders as landed, with the two money columns as ``decimal(18,2)``."""
    money = {"unit_price", "order_amount"}
    return feed.select(*[parse_money(c).alias(c) if c in money else F.col(c) for c in feed.columns])


def curated_region_summary(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Region summary by a plain inner join on exactly equal customer text (no cleansing)."""
    joined = orders.select("customer_id", "order_amount").join(
        customers.select("customer_id", "region"), "customer_id", "inner"
    )
    return joined.groupBy("region").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("order_amount").cast(MONEY_TYPE).alias("total_sales"),
    )


def status_series(orders: DataFrame, axis: str = "order_status", value: str = "order_amount") -> DataFrame:
    """The data behind a column chart: the sum of ``value`` per ``axis`` label."""
    return orders.groupBy(axis).agg(F.sum(value).cast(MONEY_TYPE).alias("total_amount"))


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One ``(table_name, row_count)`` row per table, computed in a single job."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def report_row_counts(store: TableStore, tables: dict[str, DataFrame]) -> DataFrame:
    """Store the row count of every table that a load has written, as its closing report."""
    return store.write(retail.ROW_COUNTS, table_row_counts(tables))


# ---------------------------------------------------------------------------
# The whole load
# ---------------------------------------------------------------------------


@dataclass
class LayeredLoad:
    """Tables written by :func:`run_layered_load`, read back from the store."""

    store: TableStore
    tables: dict[str, DataFrame]
    row_counts: DataFrame

    @property
    def gold(self) -> DataFrame:
        return self.tables[retail.GOLD_REGION_SUMMARY]


class RoutingImbalance(RuntimeError):
    """Accepted plus rejected rows do not equal the input rows."""


def run_layered_load(
    customer_feed: DataFrame,
    product_feed: DataFrame,
    order_feed: DataFrame,
    store: TableStore,
) -> LayeredLoad:
    """Run bronze → silver → gold and write every table as a new version.

    The routed orders are computed once and kept (memory, then disk) for the
    two silver writes.  Before returning, the load checks that accepted plus
    rejected rows equal the order feed rows and raises otherwise.  A rerun
    writes the same rows as newer versions.
    """
    bronze_c = store.write(retail.BRONZE_CUSTOMERS, customer_feed)
    bronze_p = store.write(retail.BRONZE_PRODUCTS, product_feed)
    bronze_o = store.write(retail.BRONZE_ORDERS, order_feed)
    customers = store.write(retail.SILVER_CUSTOMERS, silver_customers(bronze_c))
    products = store.write(retail.SILVER_PRODUCTS, silver_products(bronze_p))
    lines = route_full_load(standardize_orders(bronze_o), customers, products)
    routed = lines.drop(*LOCATION_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        orders = store.write(retail.SILVER_ORDERS, accepted_orders(routed))
        rejections = store.write(retail.SILVER_REJECTIONS, rejected_orders(routed))
    finally:
        routed.unpersist()
    gold = store.write(retail.GOLD_REGION_SUMMARY, gold_summary(orders).orderBy("region"))
    tables = {
        retail.BRONZE_CUSTOMERS: bronze_c,
        retail.BRONZE_PRODUCTS: bronze_p,
        retail.BRONZE_ORDERS: bronze_o,
        retail.SILVER_CUSTOMERS: customers,
        retail.SILVER_PRODUCTS: products,
        retail.SILVER_ORDERS: orders,
        retail.SILVER_REJECTIONS: rejections,
        retail.GOLD_REGION_SUMMARY: gold,
    }
    counts = report_row_counts(store, tables)
    by_name = {r["table_name"]: r["row_count"] for r in counts.collect()}
    if by_name[retail.SILVER_ORDERS] + by_name[retail.SILVER_REJECTIONS] != by_name[retail.BRONZE_ORDERS]:
        raise RoutingImbalance(f"accepted + rejected != input rows: {by_name}")
    return LayeredLoad(store, tables, counts)


def land_csv_feeds(
    spark: SparkSession, files: dict[str, str], columns: dict[str, list[str]], store: TableStore
) -> dict[str, DataFrame]:
    """Land CSV files unchanged as all-text bronze tables, one per name in ``files``.

    Each file (or folder or glob) is read with its header, every business
    column as text bound by name, plus ``source_file`` and ``line_number``; the
    table is replaced, so reloading the same files gives the same bronze.
    """
    return {name: store.write(name, as_text_feed(csv_lines(spark, path), columns[name])) for name, path in files.items()}


def load_csv_files(
    spark: SparkSession, customer_files: str, product_files: str, order_files: str, store: TableStore
) -> LayeredLoad:
    """Run the whole load, from CSV files (or folders or globs) with headers to the gold table."""
    return run_layered_load(
        as_text_feed(csv_lines(spark, customer_files), CUSTOMER_FEED_COLUMNS),
        as_text_feed(csv_lines(spark, product_files), PRODUCT_FEED_COLUMNS),
        as_text_feed(csv_lines(spark, order_files), ORDER_FEED_COLUMNS),
        store,
    )


# ---------------------------------------------------------------------------
# Jobs over a folder of landed tables
# ---------------------------------------------------------------------------


def _dims(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return silver_customers(read_customer_feed(spark, data_dir)), silver_products(read_product_feed(spark, data_dir))


def routed_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    customers, products = _dims(spark, data_dir)
    return route_full_load(standardize_orders(read_order_feed(spark, data_dir)), customers, products)


def silver_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted full-load orders with the customer's region."""
    return accepted_orders(routed_full_load(spark, data_dir))


def silver_rejections_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected full-load orders with the first reason that applies."""
    return rejected_orders(routed_full_load(spark, data_dir))


def rejection_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected full-load rows per reason."""
    return rejection_counts(routed_full_load(spark, data_dir))


def standardize_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order feed with typed columns."""
    return standardize_orders(read_order_feed(spark, data_dir))


def silver_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the cleansed customer dimension."""
    store = TableStore.for_job(spark, "silver_customers")
    return store.write(retail.SILVER_CUSTOMERS, silver_customers(read_customer_feed(spark, data_dir)))


def silver_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the cleansed product dimension."""
    store = TableStore.for_job(spark, "silver_products")
    return store.write(retail.SILVER_PRODUCTS, silver_products(read_product_feed(spark, data_dir)))


def duplicate_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order row with the rank of its copy within its key."""
    orders = standardize_orders(read_order_feed(spark, data_dir))
    return duplicate_rank(orders.select("order_id", "order_date", "source_file", "line_number"))


def dedupe_orders_by_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The original standardized row of every order key."""
    cols = [*retail.ORDER_COLUMNS, *LOCATION_COLUMNS]
    return originals(standardize_orders(read_order_feed(spark, data_dir))).select(*cols)


def distinct_order_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trimmed order keys of the full-load feed."""
    return distinct_order_keys(read_order_feed(spark, data_dir))


def approx_distinct_customers(silver_orders: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per region: exact order count and an estimate of distinct ordering customers.

    ``approx_count_distinct`` keeps one fixed-size HyperLogLog++ sketch per
    region, so a region holding most orders costs no more memory than a
    small one; the estimate is capped at the order count it cannot exceed.
    """
    agg = silver_orders.groupBy("region").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.approx_count_distinct("customer_id", rsd=relative_error).alias("_approx"),
    )
    return agg.select("region", "order_count", F.least(F.col("_approx"), F.col("order_count")).alias("approx_customers"))


def approx_distinct_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct customers per region of the accepted full-load orders."""
    return approx_distinct_customers(accepted_orders(routed_full_load(spark, data_dir)))


def bronze_landing_job(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Land the three feeds unchanged as bronze tables and report their row counts; return bronze orders."""
    store = store or TableStore.for_job(spark, "bronze_landing")
    tables = {
        retail.BRONZE_CUSTOMERS: store.write(retail.BRONZE_CUSTOMERS, read_customer_feed(spark, data_dir)),
        retail.BRONZE_PRODUCTS: store.write(retail.BRONZE_PRODUCTS, read_product_feed(spark, data_dir)),
        retail.BRONZE_ORDERS: store.write(retail.BRONZE_ORDERS, read_order_feed(spark, data_dir)),
    }
    report_row_counts(store, tables)
    return tables[retail.BRONZE_ORDERS]


def silver_gold_build_job(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Run the whole layered load from the landed feeds into ``store``; return the gold table."""
    load = run_layered_load(
        read_customer_feed(spark, data_dir),
        read_product_feed(spark, data_dir),
        read_order_feed(spark, data_dir),
        store or TableStore.for_job(spark, "silver_gold_build"),
    )
    return load.gold


def table_row_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of every table of the layered load, read from what it wrote."""
    load = run_layered_load(
        read_customer_feed(spark, data_dir),
        read_product_feed(spark, data_dir),
        read_order_feed(spark, data_dir),
        TableStore.for_job(spark, "table_row_counts"),
    )
    return load.row_counts


def typed_store_load_job(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Typed load without validation into stored tables, with their row counts; return the sales orders."""
    store = store or TableStore.for_job(spark, "typed_store_load")
    tables = {
        "customers": store.write("customers", typed_customers(read_customer_feed(spark, data_dir))),
        "products": store.write("products", typed_products(read_product_feed(spark, data_dir))),
        "sales_orders": store.write("sales_orders", typed_orders(read_order_feed(spark, data_dir))),
    }
    report_row_counts(store, tables)
    return tables["sales_orders"]


def curated_build_job(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Decimal-typed staging tables and the stored region summary by inner join, with their row counts."""
    store = store or TableStore.for_job(spark, "curated_build")
    customers = store.write("stg_customers", read_customer_feed(spark, data_dir))
    products = store.write("stg_products", typed_products(read_product_feed(spark, data_dir)))
    orders = store.write("stg_orders", staged_orders(read_order_feed(spark, data_dir)))
    summary = store.write("qa_region_sales_summary", curated_region_summary(orders, customers))
    report_row_counts(store, {"stg_customers": customers, "stg_products": products, "stg_orders": orders,
                              "qa_region_sales_summary": summary})
    return summary


def status_chart_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total amount per raw status label of the typed order load."""
    return status_series(typed_orders(read_order_feed(spark, data_dir)))


# ---------------------------------------------------------------------------
# The same results stated in SQL (DuckDB dialect), used by the tests
# ---------------------------------------------------------------------------

STANDARDIZED_ORDERS_CTE = r"""
std_orders AS (
  SELECT trim(order_id, ' ') AS order_id,
         CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(order_date, '%Y-%m-%d')::DATE END AS order_date,
         trim(customer_id, ' ') AS customer_id,
         trim(product_id, ' ') AS product_id,
         CASE WHEN regexp_full_match(quantity, '\s*[+-]?[0-9]+\s*')
              THEN TRY_CAST(regexp_replace(quantity, '^\s+|\s+$', '', 'g') AS INTEGER) END AS quantity,
         CASE WHEN regexp_full_match(unit_price, '\s*[+-]?[0-9]+(\.[0-9]{0,2})?\s*')
              THEN TRY_CAST(regexp_replace(unit_price, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)) END AS unit_price,
         CASE WHEN regexp_full_match(order_amount, '\s*[+-]?[0-9]+(\.[0-9]{0,2})?\s*')
              THEN TRY_CAST(regexp_replace(order_amount, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)) END AS order_amount,
         trim(order_status, ' ') AS order_status,
         source_file, line_number
  FROM order_feed
)"""

SILVER_CUSTOMERS_CTE = r"""
silver_customers AS (
  SELECT customer_id, customer_name, region, customer_type, is_active FROM (
    SELECT trim(customer_id, ' ') AS customer_id, trim(customer_name, ' ') AS customer_name,
           trim(region, ' ') AS region, trim(customer_type, ' ') AS customer_type,
           trim(is_active, ' ') AS is_active,
           row_number() OVER (PARTITION BY trim(customer_id, ' ')
                              ORDER BY source_file DESC, line_number DESC) AS rn
    FROM customer_feed)
  WHERE rn = 1 AND region IS NOT NULL AND region <> ''
)"""

SILVER_PRODUCTS_CTE = r"""
silver_products AS (
  SELECT product_id, product_name, category, standard_price, is_active FROM (
    SELECT trim(product_id, ' ') AS product_id, trim(product_name, ' ') AS product_name,
           trim(category, ' ') AS category,
           CASE WHEN regexp_full_match(standard_price, '\s*[+-]?[0-9]+(\.[0-9]{0,2})?\s*')
                THEN TRY_CAST(regexp_replace(standard_price, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2))
           END AS standard_price,
           trim(is_active, ' ') AS is_active,
           row_number() OVER (PARTITION BY trim(product_id, ' ')
                              ORDER BY source_file DESC, line_number DESC) AS rn
    FROM product_feed)
  WHERE rn = 1 AND category IS NOT NULL AND category <> ''
)"""

ROUTED_ORDERS_CTE = r"""
ranked_orders AS (
  SELECT *, row_number() OVER (PARTITION BY order_id
                               ORDER BY order_date ASC NULLS FIRST, source_file, line_number) AS dup_rank
  FROM std_orders
),
routed_orders AS (
  SELECT r.*, c.region,
         CASE WHEN r.customer_id IS NULL OR r.customer_id = '' THEN 'Missing CustomerID'
              WHEN c.customer_id IS NULL THEN 'Unknown CustomerID'
              WHEN p.product_id IS NULL THEN 'Unknown ProductID'
              WHEN r.order_status IS NULL
                   OR r.order_status NOT IN ('Shipped', 'Processing', 'Cancelled') THEN 'Invalid OrderStatus'
              WHEN r.dup_rank > 1 THEN 'Duplicate OrderID'
         END AS rejection_reason
  FROM ranked_orders r
  LEFT JOIN silver_customers c ON r.customer_id = c.customer_id
  LEFT JOIN silver_products p ON r.product_id = p.product_id
)"""

FULL_LOAD_PRELUDE = (
    "WITH "
    + ",".join([STANDARDIZED_ORDERS_CTE, SILVER_CUSTOMERS_CTE, SILVER_PRODUCTS_CTE, ROUTED_ORDERS_CTE])
    + "\n"
)

STANDARDIZED_ORDERS_SQL = "WITH " + STANDARDIZED_ORDERS_CTE + "\nSELECT * FROM std_orders"

SILVER_CUSTOMERS_SQL = "WITH " + SILVER_CUSTOMERS_CTE + "\nSELECT * FROM silver_customers"

SILVER_PRODUCTS_SQL = "WITH " + SILVER_PRODUCTS_CTE + "\nSELECT * FROM silver_products"

SILVER_ORDERS_SQL = (
    FULL_LOAD_PRELUDE
    + """SELECT order_id, order_date, customer_id, product_id, quantity, unit_price, order_amount,
       order_status, region
FROM routed_orders WHERE rejection_reason IS NULL"""
)

SILVER_REJECTIONS_SQL = (
    FULL_LOAD_PRELUDE
    + """SELECT order_id, order_date, customer_id, product_id, quantity, unit_price, order_amount,
       order_status, rejection_reason
FROM routed_orders WHERE rejection_reason IS NOT NULL"""
)

REJECTION_COUNTS_SQL = (
    FULL_LOAD_PRELUDE
    + """SELECT rejection_reason, count(*)::BIGINT AS row_count
FROM routed_orders WHERE rejection_reason IS NOT NULL GROUP BY rejection_reason"""
)

GOLD_REGION_SUMMARY_SQL = (
    FULL_LOAD_PRELUDE
    + """SELECT region, count(*)::BIGINT AS order_count, sum(order_amount)::DECIMAL(18,2) AS total_order_amount
FROM routed_orders WHERE rejection_reason IS NULL GROUP BY region"""
)

LAYERED_TABLE_COUNTS_SQL = (
    FULL_LOAD_PRELUDE
    + """SELECT 'bronze_customers' AS table_name, (SELECT count(*) FROM customer_feed)::BIGINT AS row_count
UNION ALL SELECT 'bronze_products', (SELECT count(*) FROM product_feed)::BIGINT
UNION ALL SELECT 'bronze_orders', (SELECT count(*) FROM order_feed)::BIGINT
UNION ALL SELECT 'silver_customers', (SELECT count(*) FROM silver_customers)::BIGINT
UNION ALL SELECT 'silver_products', (SELECT count(*) FROM silver_products)::BIGINT
UNION ALL SELECT 'silver_orders', (SELECT count(*) FROM routed_orders WHERE rejection_reason IS NULL)::BIGINT
UNION ALL SELECT 'silver_order_rejections',
                 (SELECT count(*) FROM routed_orders WHERE rejection_reason IS NOT NULL)::BIGINT
UNION ALL SELECT 'gold_region_sales_summary',
                 (SELECT count(DISTINCT region) FROM routed_orders WHERE rejection_reason IS NULL)::BIGINT"""
)

DUPLICATE_RANK_SQL = (
    "WITH "
    + STANDARDIZED_ORDERS_CTE
    + """
SELECT order_id, order_date, source_file, line_number,
       row_number() OVER (PARTITION BY order_id
                          ORDER BY order_date ASC NULLS FIRST, source_file, line_number)::INTEGER AS dup_rank
FROM std_orders"""
)

DEDUPED_ORDERS_SQL = (
    "WITH "
    + STANDARDIZED_ORDERS_CTE
    + """
SELECT order_id, order_date, customer_id, product_id, quantity, unit_price, order_amount, order_status,
       source_file, line_number
FROM (SELECT *, row_number() OVER (PARTITION BY order_id
                                   ORDER BY order_date ASC NULLS FIRST, source_file, line_number) AS rn
      FROM std_orders)
WHERE rn = 1"""
)

DISTINCT_ORDER_KEYS_SQL = "SELECT DISTINCT trim(order_id, ' ') AS order_id FROM order_feed"

BRONZE_ORDERS_SQL = """SELECT order_id, order_date, customer_id, product_id, quantity, unit_price, order_amount,
       order_status, source_file, line_number
FROM order_feed"""

TYPED_SALES_ORDERS_CTE = r"""
typed_orders AS (
  SELECT order_id,
         CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(order_date, '%Y-%m-%d')::DATE END AS order_date,
         customer_id, product_id,
         CASE WHEN regexp_full_match(quantity, '\s*[+-]?[0-9]+\s*')
              THEN TRY_CAST(regexp_replace(quantity, '^\s+|\s+$', '', 'g') AS INTEGER) END AS quantity,
         CASE WHEN regexp_full_match(unit_price, '\s*[+-]?[0-9]+(\.[0-9]{0,2})?\s*')
              THEN TRY_CAST(regexp_replace(unit_price, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)) END AS unit_price,
         CASE WHEN regexp_full_match(order_amount, '\s*[+-]?[0-9]+(\.[0-9]{0,2})?\s*')
              THEN TRY_CAST(regexp_replace(order_amount, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)) END AS order_amount,
         order_status
  FROM order_feed
)"""

TYPED_SALES_ORDERS_SQL = "WITH " + TYPED_SALES_ORDERS_CTE + "\nSELECT * FROM typed_orders"

STATUS_CHART_SERIES_SQL = (
    "WITH "
    + TYPED_SALES_ORDERS_CTE
    + """
SELECT order_status, sum(order_amount)::DECIMAL(18,2) AS total_amount FROM typed_orders GROUP BY order_status"""
)

CURATED_REGION_SUMMARY_SQL = r"""
SELECT c.region, count(*)::BIGINT AS order_count,
       sum(CASE WHEN regexp_full_match(o.order_amount, '\s*[+-]?[0-9]+(\.[0-9]{0,2})?\s*')
                THEN TRY_CAST(regexp_replace(o.order_amount, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2))
           END)::DECIMAL(18,2) AS total_sales
FROM order_feed o JOIN customer_feed c ON o.customer_id = c.customer_id
GROUP BY c.region"""
