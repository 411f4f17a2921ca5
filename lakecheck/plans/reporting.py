"""Star-model report measures and row-level security by region role.

The fact table is the warehouse order store; the customer dimension is the
cleansed customer table, related many-to-one by ``customer_id``.  A role is a
set of regions: it filters the customer dimension, and the fact follows
through a join on the customer key.  Filters on one dimension never travel to
another dimension.  Measures are aggregates computed after the filter:

* total sales  = sum of the amount over visible fact rows,
* order count  = number of visible fact rows (not distinct keys),
* average order value = total sales / order count, rounded half up to cents,
  NULL when no row is visible.

Role filters here narrow what a query returns; they are not access control
over the stored files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.functions import MONEY_TYPE, safe_ratio
from lakecheck.operators.keys import join_null_safe
from lakecheck.operators.reconcile import bag_difference
from lakecheck.plans.layered import SILVER_CUSTOMERS_CTE, SILVER_PRODUCTS_CTE, silver_customers, silver_products
from lakecheck.plans.warehouse import read_store, region_summary
from lakecheck.sources.feeds import read_customer_feed, read_product_feed, read_table
from lakecheck.sources.store import TableStore


def measures(amount: str = "order_amount") -> list:
    """The three report measures as aggregate columns."""
    return [
        F.count(F.lit(1)).alias("order_count"),
        F.sum(amount).cast(MONEY_TYPE).alias("total_sales"),
        safe_ratio(F.sum(amount), F.count(F.lit(1))).alias("average_order_value"),
    ]


def role_set(roles: DataFrame) -> DataFrame:
    """The (role, region) pairs as a set: a repeated role row grants nothing more."""
    return roles.select("role_name", "region").distinct()


def role_customers(customers: DataFrame, roles: DataFrame) -> DataFrame:
    """(role_name, customer_id, region) for every customer a role may see.

    The role table is configuration; it is broadcast after its size is checked.
    """
    return customers.select("customer_id", "region").join(
        (role_set(roles)), "region", "inner"
    )


def role_visible_orders(fact: DataFrame, customers: DataFrame, roles: DataFrame) -> DataFrame:
    """Every fact row each role may see, with the customer's region."""
    visible = fact.select("order_id", "customer_id", "order_amount").join(
        role_customers(customers, roles), "customer_id", "inner"
    )
    return visible.select("role_name", "order_id", "customer_id", "region", "order_amount")


def unrestricted_view(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Every fact row with its customer's region, NULL for unknown customers."""
    return fact.select("order_id", "customer_id", "order_amount").join(
        customers.select("customer_id", "region"), "customer_id", "left"
    )


def measure_matrix(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Measures by customer region, unknown customers forming the NULL region."""
    return unrestricted_view(fact, customers).groupBy("region").agg(*measures())


def kpi_cards(fact: DataFrame) -> DataFrame:
    """The three measures over every fact row, in one row."""
    return fact.agg(*measures()).select("total_sales", "order_count", "average_order_value")


def role_report(fact: DataFrame, customers: DataFrame, roles: DataFrame) -> DataFrame:
    """Per role and unrestricted: a total row and one row per visible region.

    The fact rows are aggregated once per region, and the few region rows are
    joined to the roles that may see them.  Totals are added up from the region
    rows, and every role gets a total row even when it sees nothing (count 0,
    other measures NULL).
    """
    by_region = unrestricted_view(fact, customers).groupBy("region").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("order_amount").alias("_sum")
    )
    by_role = by_region.join(role_set(roles), "region").select("role_name", "region", "order_count", "_sum")
    regions = by_role.unionByName(by_region.withColumn("role_name", F.lit(None).cast("string")))
    views = roles.select("role_name").distinct().unionByName(
        fact.sparkSession.range(1).select(F.lit(None).cast("string").alias("role_name"))
    )
    role_totals = regions.groupBy("role_name").agg(
        F.sum("order_count").alias("order_count"), F.sum("_sum").alias("_sum")
    )
    totals = join_null_safe(views, role_totals, ["role_name"], "left").select(
        "role_name",
        F.lit("total").alias("row_kind"),
        F.lit(None).cast("string").alias("region"),
        F.coalesce(F.col("order_count"), F.lit(0)).cast("bigint").alias("order_count"),
        "_sum",
    )
    region_rows = regions.select(
        "role_name", F.lit("region").alias("row_kind"), "region", F.col("order_count").cast("bigint"), "_sum"
    )
    return totals.unionByName(region_rows).select(
        "role_name",
        "row_kind",
        "region",
        "order_count",
        F.col("_sum").cast(MONEY_TYPE).alias("total_sales"),
        safe_ratio(F.col("_sum"), F.col("order_count")).alias("average_order_value"),
    )


def star_filtered_sales(fact: DataFrame, customers: DataFrame, products: DataFrame, category: str) -> DataFrame:
    """Sales by customer region of fact rows whose product is in ``category``.

    The product filter narrows the fact by a semi join; it does not filter
    the customer dimension, which is joined with a left join.
    """
    chosen = products.where(F.col("category") == F.lit(category)).select("product_id")
    narrowed = fact.join(chosen, "product_id", "left_semi")
    with_region = narrowed.select("customer_id", "order_amount").join(
        customers.select("customer_id", "region"), "customer_id", "left"
    )
    return with_region.groupBy("region").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("order_amount").cast(MONEY_TYPE).alias("total_sales")
    )


def role_isolation(
    fact: DataFrame, customers: DataFrame, roles: DataFrame, visible: DataFrame | None = None
) -> DataFrame:
    """Per role: visible rows and total, and visible rows from a region the role may not see.

    Checks the filtered rows (by default those of :func:`role_visible_orders`, or any ``visible`` frame with
    role_name, customer_id and order_amount).  Their region is looked up again by customer, not taken from the filter, so
    a filter that leaks rows is caught even if it labels them with an allowed region; rows of customers without a
    region are forbidden too.  The unrestricted row sees all.
    """
    visible = role_visible_orders(fact, customers, roles) if visible is None else visible
    per_customer = visible.groupBy("role_name", "customer_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("order_amount").alias("_sum"))
    allowed = role_set(roles).withColumn("_allowed", F.lit(True))
    checked = per_customer.join(customers.select("customer_id", "region"), "customer_id", "left").join(
        allowed, ["role_name", "region"], "left")
    per_role = checked.groupBy("role_name").agg(
        F.sum("_rows").alias("visible_rows"),
        F.sum("_sum").cast(MONEY_TYPE).alias("visible_total_sales"),
        F.sum(F.when(F.col("_allowed").isNull(), F.col("_rows"))).alias("forbidden_rows"),
    )
    all_roles = roles.select("role_name").distinct()
    role_rows = all_roles.join(per_role, "role_name", "left").select(
        "role_name",
        F.coalesce(F.col("visible_rows"), F.lit(0)).cast("bigint").alias("visible_rows"),
        "visible_total_sales",
        F.coalesce(F.col("forbidden_rows"), F.lit(0)).cast("bigint").alias("forbidden_rows"),
    )
    everyone = fact.agg(
        F.count(F.lit(1)).cast("bigint").alias("visible_rows"),
        F.sum("order_amount").cast(MONEY_TYPE).alias("visible_total_sales"),
    ).select(F.lit(None).cast("string").alias("role_name"), "visible_rows", "visible_total_sales",
             F.lit(0).cast("bigint").alias("forbidden_rows"))
    return role_rows.unionByName(everyone)


def measure_parity(matrix: DataFrame, summary: DataFrame) -> DataFrame:
    """Report measures by region against the direct SQL region summary, group by group."""
    left = matrix.select("region", F.col("order_count").alias("matrix_count"), F.col("total_sales").alias("matrix_total"))
    right = summary.select(
        "region", F.col("order_count").alias("sql_count"), F.col("total_order_amount").alias("sql_total")
    )
    both = join_null_safe(left, right, ["region"], "full_outer")
    matches = (
        F.col("matrix_count").eqNullSafe(F.col("sql_count")) & F.col("matrix_total").eqNullSafe(F.col("sql_total"))
    )
    return both.select("region", "matrix_count", "sql_count", "matrix_total", "sql_total", matches.alias("matches"))


def relationship_cardinality(name: str, fact: DataFrame, fact_key: str, dim: DataFrame, dim_key: str) -> DataFrame:
    """Whether fact → dimension is many-to-one, and how many rows the inner join would give.

    Both sides are first counted per key, so the join runs on key counts and
    the joined row count is the sum of products, never materialized.
    """
    fact_counts = fact.groupBy(F.col(fact_key).alias("_k")).agg(F.count(F.lit(1)).alias("_fc"))
    dim_counts = dim.groupBy(F.btrim(F.col(dim_key), F.lit(" ")).alias("_k")).agg(F.count(F.lit(1)).alias("_dc"))
    joined = fact_counts.join(dim_counts, "_k", "full_outer")
    return joined.agg(
        F.sum(F.coalesce(F.col("_fc"), F.lit(0))).cast("bigint").alias("fact_rows"),
        F.sum(F.when(F.col("_dc").isNull(), F.col("_fc")).otherwise(0)).cast("bigint").alias("orphan_fact_rows"),
        F.sum(F.coalesce(F.col("_dc"), F.lit(0))).cast("bigint").alias("dim_rows"),
        F.count(F.col("_dc")).cast("bigint").alias("dim_keys"),
        F.count(F.when(F.col("_dc") > 1, 1)).cast("bigint").alias("repeated_dim_keys"),
        F.sum(F.coalesce(F.col("_fc") * F.col("_dc"), F.lit(0))).cast("bigint").alias("joined_rows"),
    ).select(F.lit(name).alias("relationship"), "*").withColumn("many_to_one", F.col("repeated_dim_keys") == 0)


# ---------------------------------------------------------------------------
# Jobs over a folder of landed tables
# ---------------------------------------------------------------------------


def _model(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_store(spark, data_dir), silver_customers(read_customer_feed(spark, data_dir))


def _roles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "role_regions")


def role_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report measures per region role and unrestricted: total rows and per-region rows."""
    fact, customers = _model(spark, data_dir)
    return role_report(fact, customers, _roles(spark, data_dir))


def role_visible_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every role, the warehouse rows it may see through the customer dimension."""
    fact, customers = _model(spark, data_dir)
    return role_visible_orders(fact, customers, _roles(spark, data_dir))


def kpi_cards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales, order count and average order value over all fact rows."""
    return kpi_cards(read_store(spark, data_dir))


def measure_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report measures by customer region, unknown customers as the NULL region."""
    fact, customers = _model(spark, data_dir)
    return measure_matrix(fact, customers)


def star_filtered_sales_job(spark: SparkSession, data_dir: str, category: str = "Bikes") -> DataFrame:
    """Sales by customer region of the fact rows of one product category."""
    fact, customers = _model(spark, data_dir)
    products = silver_products(read_product_feed(spark, data_dir))
    return star_filtered_sales(fact, customers, products, category)


def check_role_isolation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per role: visible rows and total, and visible rows from regions the role may not see."""
    fact, customers = _model(spark, data_dir)
    return role_isolation(fact, customers, _roles(spark, data_dir))


def check_measure_parity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report measures by region against the direct region summary, group by group."""
    fact, customers = _model(spark, data_dir)
    return measure_parity(measure_matrix(fact, customers), region_summary(fact, customers))


def check_cardinality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the fact-to-dimension relationships are many-to-one, and what a join would add or lose."""
    fact = read_store(spark, data_dir)
    return relationship_cardinality(
        "customer", fact, "customer_id", read_table(spark, data_dir, "customer_feed"), "customer_id"
    ).unionByName(
        relationship_cardinality("product", fact, "product_id", read_table(spark, data_dir, "product_feed"), "product_id")
    )


def check_refresh_stable_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the region report, rebuild it from the same input and compare as bags of rows."""
    store = TableStore.for_job(spark, "check_refresh_stable")
    fact, customers = _model(spark, data_dir)
    before = store.write("region_report", region_summary(fact, customers))
    after = region_summary(*_model(spark, data_dir))
    return bag_difference(before, after, "before_only", "after_only")


# ---------------------------------------------------------------------------
# The same results stated in SQL (DuckDB dialect), used by the tests
# ---------------------------------------------------------------------------

_AVG = "round(sum(order_amount) / nullif(count(*), 0), 2)::DECIMAL(18,2)"

KPI_CARDS_SQL = f"""
SELECT sum(order_amount)::DECIMAL(18,2) AS total_sales, count(*)::BIGINT AS order_count, {_AVG} AS average_order_value
FROM warehouse_orders"""

MEASURE_MATRIX_SQL = (
    "WITH "
    + SILVER_CUSTOMERS_CTE
    + f"""
SELECT c.region, count(*)::BIGINT AS order_count, sum(w.order_amount)::DECIMAL(18,2) AS total_sales,
       round(sum(w.order_amount) / count(*), 2)::DECIMAL(18,2) AS average_order_value
FROM warehouse_orders w LEFT JOIN silver_customers c ON w.customer_id = c.customer_id
GROUP BY c.region"""
)

ROLE_VISIBLE_ORDERS_SQL = (
    "WITH "
    + SILVER_CUSTOMERS_CTE
    + """
SELECT r.role_name, w.order_id, w.customer_id, c.region, w.order_amount
FROM warehouse_orders w
JOIN silver_customers c ON w.customer_id = c.customer_id
JOIN (SELECT DISTINCT role_name, region FROM role_regions) r ON r.region = c.region"""
)

ROLE_REPORT_SQL = (
    "WITH "
    + SILVER_CUSTOMERS_CTE
    + """,
views AS (
  SELECT r.role_name, c.region, w.order_amount
  FROM warehouse_orders w JOIN silver_customers c ON w.customer_id = c.customer_id
  JOIN (SELECT DISTINCT role_name, region FROM role_regions) r ON r.region = c.region
  UNION ALL
  SELECT NULL, c.region, w.order_amount
  FROM warehouse_orders w LEFT JOIN silver_customers c ON w.customer_id = c.customer_id
),
names AS (SELECT DISTINCT role_name FROM role_regions UNION ALL SELECT NULL)
SELECT n.role_name, 'total' AS row_kind, NULL::VARCHAR AS region, count(v.order_amount)::BIGINT AS order_count,
       sum(v.order_amount)::DECIMAL(18,2) AS total_sales,
       round(sum(v.order_amount) / nullif(count(v.order_amount), 0), 2)::DECIMAL(18,2) AS average_order_value
FROM names n LEFT JOIN views v ON n.role_name IS NOT DISTINCT FROM v.role_name
GROUP BY n.role_name
UNION ALL
SELECT role_name, 'region', region, count(*)::BIGINT, sum(order_amount)::DECIMAL(18,2),
       round(sum(order_amount) / count(*), 2)::DECIMAL(18,2)
FROM views GROUP BY role_name, region"""
)

STAR_FILTERED_SALES_SQL = (
    "WITH "
    + SILVER_CUSTOMERS_CTE
    + ","
    + SILVER_PRODUCTS_CTE
    + """
SELECT c.region, count(*)::BIGINT AS order_count, sum(w.order_amount)::DECIMAL(18,2) AS total_sales
FROM warehouse_orders w LEFT JOIN silver_customers c ON w.customer_id = c.customer_id
WHERE w.product_id IN (SELECT product_id FROM silver_products WHERE category = 'Bikes')
GROUP BY c.region"""
)

ROLE_ISOLATION_SQL = (
    "WITH "
    + SILVER_CUSTOMERS_CTE
    + """,
visible AS (
  SELECT r.role_name, c.region, w.order_amount
  FROM warehouse_orders w JOIN silver_customers c ON w.customer_id = c.customer_id
  JOIN (SELECT DISTINCT role_name, region FROM role_regions) r ON r.region = c.region
)
SELECT n.role_name, count(v.order_amount)::BIGINT AS visible_rows,
       sum(v.order_amount)::DECIMAL(18,2) AS visible_total_sales,
       count(v.order_amount) FILTER (WHERE NOT EXISTS (
         SELECT 1 FROM role_regions a WHERE a.role_name = v.role_name AND a.region = v.region))::BIGINT
         AS forbidden_rows
FROM (SELECT DISTINCT role_name FROM role_regions) n LEFT JOIN visible v ON n.role_name = v.role_name
GROUP BY n.role_name
UNION ALL
SELECT NULL, count(*)::BIGINT, sum(order_amount)::DECIMAL(18,2), 0::BIGINT FROM warehouse_orders"""
)

MEASURE_PARITY_SQL = (
    "WITH "
    + SILVER_CUSTOMERS_CTE
    + """,
m AS (
  SELECT c.region, count(*)::BIGINT AS n, sum(w.order_amount)::DECIMAL(18,2) AS t
  FROM warehouse_orders w LEFT JOIN silver_customers c ON w.customer_id = c.customer_id GROUP BY c.region
),
s AS (
  SELECT c.region, count(*)::BIGINT AS n, sum(w.order_amount)::DECIMAL(18,2) AS t
  FROM warehouse_orders w JOIN silver_customers c ON w.customer_id = c.customer_id GROUP BY c.region
)
SELECT coalesce(m.region, s.region) AS region, m.n AS matrix_count, s.n AS sql_count,
       m.t AS matrix_total, s.t AS sql_total,
       (m.n IS NOT DISTINCT FROM s.n AND m.t IS NOT DISTINCT FROM s.t) AS matches
FROM m FULL OUTER JOIN s ON m.region IS NOT DISTINCT FROM s.region"""
)

CARDINALITY_SQL = """
WITH rels AS (
  SELECT 'customer' AS relationship, f.k, f.fc, d.dc FROM
    (SELECT customer_id AS k, count(*) AS fc FROM warehouse_orders GROUP BY 1) f
    FULL OUTER JOIN (SELECT trim(customer_id, ' ') AS k, count(*) AS dc FROM customer_feed GROUP BY 1) d
    ON f.k = d.k
  UNION ALL
  SELECT 'product', f.k, f.fc, d.dc FROM
    (SELECT product_id AS k, count(*) AS fc FROM warehouse_orders GROUP BY 1) f
    FULL OUTER JOIN (SELECT trim(product_id, ' ') AS k, count(*) AS dc FROM product_feed GROUP BY 1) d
    ON f.k = d.k
)
SELECT relationship, sum(coalesce(fc, 0))::BIGINT AS fact_rows,
       sum(CASE WHEN dc IS NULL THEN fc ELSE 0 END)::BIGINT AS orphan_fact_rows,
       sum(coalesce(dc, 0))::BIGINT AS dim_rows, count(dc)::BIGINT AS dim_keys,
       count(*) FILTER (WHERE dc > 1)::BIGINT AS repeated_dim_keys,
       sum(coalesce(fc * dc, 0))::BIGINT AS joined_rows,
       count(*) FILTER (WHERE dc > 1) = 0 AS many_to_one
FROM rels GROUP BY relationship"""

REFRESH_STABLE_SQL = """
SELECT NULL::VARCHAR AS side, NULL::VARCHAR AS region, NULL::BIGINT AS order_count,
       NULL::DECIMAL(18,2) AS total_order_amount
WHERE false"""
