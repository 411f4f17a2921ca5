"""Data-quality checks, contract checks, gates and the evidence log of the retail flow."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.functions import MONEY_TYPE, is_blank, parse_money, safe_ratio, trim_spaces
from lakecheck.operators.checks import (
    attribute_drift,
    GateFailed,
    completeness,
    contract_verdict,
    contract_violations,
    domain_violations,
    duplicate_keys,
    enforce,
    orphan_keys,
    read_contracts,
    rule_breaks,
    schema_check,
)
from lakecheck.operators.routing import lookup, outside_domain
from lakecheck.plans import retail
from lakecheck.plans.incremental import BATCH_PRELUDE, arrival_labels, full_load_state, read_std_batches
from lakecheck.plans.layered import (
    FULL_LOAD_PRELUDE,
    accepted_orders,
    rejected_orders,
    STANDARDIZED_ORDERS_CTE,
    run_layered_load,
    standardize_orders,
    typed_customers,
    typed_orders,
    typed_products,
)
from lakecheck.plans.reconciliation import store_group_reconciliation
from lakecheck.plans.warehouse import read_store
from lakecheck.sources.feeds import (
    LOCATION_COLUMNS,
    read_customer_feed,
    read_order_batches,
    read_order_feed,
    read_product_feed,
    read_table,
)
from lakecheck.sources.store import TableStore

# Which raw feed lands each contracted target table.
CONTRACT_FEEDS = {"customers": "customer_feed", "products": "product_feed", "sales_orders": "order_feed"}


def _feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        "customer_feed": read_customer_feed(spark, data_dir),
        "product_feed": read_product_feed(spark, data_dir),
        "order_feed": read_order_feed(spark, data_dir),
    }


# ---------------------------------------------------------------------------
# Row-level rules
# ---------------------------------------------------------------------------


def expected_amount() -> Column:
    return (F.col("quantity") * F.col("unit_price")).try_cast(MONEY_TYPE)


def amount_rule_holds() -> Column:
    """quantity, unit price and amount are all present and amount = quantity × unit price exactly."""
    return (
        F.col("quantity").isNotNull()
        & F.col("unit_price").isNotNull()
        & F.col("order_amount").isNotNull()
        & (F.col("order_amount") == F.col("quantity") * F.col("unit_price"))
    )


def amount_rule_breaks(std_orders: DataFrame) -> DataFrame:
    return rule_breaks(std_orders, amount_rule_holds()).select(
        "order_id", "source_file", "line_number", "quantity", "unit_price", "order_amount",
        expected_amount().alias("expected_amount"),
    )


# ---------------------------------------------------------------------------
# Scorecard
# ---------------------------------------------------------------------------


def _score_rows(table: str, agg_row: DataFrame, checks: list[str]) -> DataFrame:
    rows = F.array(
        *[
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(name).alias("check_name"),
                F.col("_rows").cast("bigint").alias("rows_checked"),
                F.col(f"_f_{name}").cast("bigint").alias("failing_rows"),
            )
            for name in checks
        ]
    )
    return agg_row.select(F.explode(rows).alias("_r")).select("_r.*").withColumns(
        {
            "failing_rate": F.try_divide(F.col("failing_rows").cast("double"), F.col("rows_checked").cast("double")),
            "passed": F.col("failing_rows") == 0,
        }
    )


def _distinct_keys(key: Column) -> Column:
    """Aggregate: number of distinct values of ``key``, NULL counted as one value."""
    return F.count_distinct(key) + F.max(F.when(key.isNull(), 1).otherwise(0))


def quality_scorecard(
    order_feed: DataFrame, customer_feed: DataFrame, product_feed: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Failing-row counts per feed and check, each feed checked in one aggregation."""
    std = standardize_orders(order_feed)
    looked = lookup(std, customers, "customer_id", "customer_id", [], "_known_customer")
    looked = lookup(looked, products, "product_id", "product_id", [], "_known_product")
    missing = is_blank("customer_id")
    orders = looked.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count(F.when(missing, 1)).alias("_f_missing_customer"),
        F.count(F.when(~missing & ~F.col("_known_customer"), 1)).alias("_f_unknown_customer"),
        F.count(F.when(~F.col("_known_product"), 1)).alias("_f_unknown_product"),
        F.count(F.when(outside_domain("order_status", retail.VALID_ORDER_STATUSES), 1)).alias("_f_invalid_status"),
        (F.count(F.lit(1)) - _distinct_keys(F.col("order_id"))).alias("_f_duplicate_key"),
        F.count(F.when(F.col("order_date").isNull(), 1)).alias("_f_bad_date"),
        F.count(F.when(~F.coalesce(amount_rule_holds(), F.lit(False)), 1)).alias("_f_amount_rule"),
    )
    cust = customer_feed.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count(F.when(is_blank("region"), 1)).alias("_f_missing_region"),
        (F.count(F.lit(1)) - _distinct_keys(trim_spaces("customer_id"))).alias("_f_duplicate_key"),
    )
    prod = product_feed.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count(F.when(is_blank("category"), 1)).alias("_f_missing_category"),
        F.count(F.when(parse_money("standard_price").isNull(), 1)).alias("_f_bad_price"),
        (F.count(F.lit(1)) - _distinct_keys(trim_spaces("product_id"))).alias("_f_duplicate_key"),
    )
    return (
        _score_rows("order_feed", orders, ["missing_customer", "unknown_customer", "unknown_product",
                                           "invalid_status", "duplicate_key", "bad_date", "amount_rule"])
        .unionByName(_score_rows("customer_feed", cust, ["missing_region", "duplicate_key"]))
        .unionByName(_score_rows("product_feed", prod, ["missing_category", "bad_price", "duplicate_key"]))
    )


# ---------------------------------------------------------------------------
# Gates
# ---------------------------------------------------------------------------


def checkpoint_gate(row_counts: DataFrame, min_rows: int = 1) -> DataFrame:
    """Pass when every built table has at least ``min_rows`` rows."""
    return row_counts.select(
        "table_name",
        "row_count",
        F.lit(min_rows).cast("bigint").alias("min_rows"),
        (F.col("row_count") >= F.lit(min_rows)).alias("passed"),
    )


def _ratio(numerator: DataFrame, denominator: DataFrame, name: str) -> DataFrame:
    """One (metric_name, value) row: numerator rows / denominator rows, from one pass over both."""
    tagged = numerator.select(F.lit(1).alias("_num"), F.lit(0).alias("_den")).unionByName(
        denominator.select(F.lit(0).alias("_num"), F.lit(1).alias("_den"))
    )
    return tagged.agg(
        F.try_divide(F.sum("_num").cast("double"), F.sum("_den").cast("double")).alias("value")
    ).select(F.lit(name).alias("metric_name"), "value")


def run_metrics(
    silver: DataFrame,
    rejections: DataFrame,
    order_feed: DataFrame,
    arrivals: DataFrame,
    batch_rows: DataFrame,
    group_reconciliation: DataFrame,
) -> DataFrame:
    """The run's aggregate metrics as (metric_name, value) rows; each input is aggregated once."""
    sales = silver.agg(F.count(F.lit(1)).alias("n"), F.sum("order_amount").alias("t")).select(
        F.explode(
            F.array(
                F.struct(F.lit("order_count").alias("metric_name"), F.col("n").cast("double").alias("value")),
                F.struct(F.lit("total_sales").alias("metric_name"),
                         F.col("t").cast(MONEY_TYPE).cast("double").alias("value")),
                F.struct(F.lit("average_order_value").alias("metric_name"),
                         safe_ratio(F.col("t"), F.col("n")).cast("double").alias("value")),
            )
        ).alias("m")
    ).select("m.metric_name", "m.value")
    late = arrivals.where(F.col("arrival_label") == "late")
    unmatched = group_reconciliation.agg(
        F.count(F.when(F.col("lake_count").isNull() | F.col("warehouse_count").isNull(), 1)).cast("double").alias("value")
    ).select(F.lit("unmatched_group_count").alias("metric_name"), "value")
    return reduce(
        DataFrame.unionByName,
        [
            sales,
            _ratio(rejections, order_feed, "rejection_rate"),
            _ratio(late, batch_rows, "late_row_rate"),
            unmatched,
        ],
    )


def threshold_gate(metrics: DataFrame, bounds: DataFrame) -> DataFrame:
    """One row per bound: the metric's value and whether it lies within the inclusive bounds.

    A NULL bound is open; a NULL value, or a metric with no value, fails.
    """
    joined = bounds.join(metrics, "metric_name", "left")
    value = F.col("value")
    passed = (
        value.isNotNull()
        & (F.col("lower_bound").isNull() | (value >= F.col("lower_bound").cast("double")))
        & (F.col("upper_bound").isNull() | (value <= F.col("upper_bound").cast("double")))
    )
    return joined.select("metric_name", "value", "lower_bound", "upper_bound", F.coalesce(passed, F.lit(False)).alias("passed"))


def evidence_rows(checkpoint_rows: DataFrame, threshold_rows: DataFrame) -> DataFrame:
    """Gate results as evidence records: id, area, step, observed, expected, status, notes."""
    status = F.when(F.col("passed"), F.lit("Pass")).otherwise(F.lit("Fail"))
    cp = checkpoint_rows.select(
        F.concat(F.lit("CP-"), F.col("table_name")).alias("evidence_id"),
        F.lit("checkpoint").alias("test_area"),
        F.col("table_name").alias("step_name"),
        F.concat(F.col("row_count").cast("string"), F.lit(" rows")).alias("observed_result"),
        F.concat(F.lit("at least "), F.col("min_rows").cast("string"), F.lit(" rows")).alias("expected_result"),
        status.alias("status"),
        F.lit(None).cast("string").alias("notes"),
    )

    def bound(c: str) -> Column:
        return F.coalesce(F.col(c).cast("string"), F.lit("open"))

    tg = threshold_rows.select(
        F.concat(F.lit("TG-"), F.col("metric_name")).alias("evidence_id"),
        F.lit("threshold").alias("test_area"),
        F.col("metric_name").alias("step_name"),
        F.coalesce(F.col("value").cast("string"), F.lit("undefined")).alias("observed_result"),
        F.concat(F.lit("between "), bound("lower_bound"), F.lit(" and "), bound("upper_bound")).alias(
            "expected_result"
        ),
        status.alias("status"),
        F.when(F.col("value").isNull(), F.lit("metric has no value")).alias("notes"),
    )
    return cp.unionByName(tg)


# ---------------------------------------------------------------------------
# Jobs over a folder of landed tables
# ---------------------------------------------------------------------------


def check_completeness_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and blank counts for every column of the raw feeds, as stored."""
    return reduce(
        DataFrame.unionByName,
        [completeness(read_table(spark, data_dir, name), name) for name in CONTRACT_FEEDS.values()],
    )


def check_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business keys that occur more than once in the feeds and the warehouse store."""
    feeds = _feeds(spark, data_dir)
    return reduce(
        DataFrame.unionByName,
        [
            duplicate_keys(feeds["customer_feed"], "customer_feed", trim_spaces("customer_id")),
            duplicate_keys(feeds["product_feed"], "product_feed", trim_spaces("product_id")),
            duplicate_keys(feeds["order_feed"], "order_feed", trim_spaces("order_id")),
            duplicate_keys(read_store(spark, data_dir), "warehouse_orders", trim_spaces("order_id")),
        ],
    )


def check_references_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-feed customer and product keys with no parent in the cleansed dimensions."""
    state = full_load_state(spark, data_dir)
    feed = read_order_feed(spark, data_dir)
    return orphan_keys(feed, trim_spaces("customer_id"), state.customers.select("customer_id"), "customer_id").unionByName(
        orphan_keys(feed, trim_spaces("product_id"), state.products.select("product_id"), "product_id")
    )


def check_domain_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values outside the allowed lists of status, region, type, category and active flags."""
    feeds = _feeds(spark, data_dir)
    checks = [
        ("order_feed", "order_status", retail.VALID_ORDER_STATUSES),
        ("customer_feed", "region", retail.VALID_REGIONS),
        ("customer_feed", "customer_type", retail.VALID_CUSTOMER_TYPES),
        ("customer_feed", "is_active", retail.VALID_ACTIVE_FLAGS),
        ("product_feed", "category", retail.VALID_CATEGORIES),
        ("product_feed", "is_active", retail.VALID_ACTIVE_FLAGS),
    ]
    return reduce(DataFrame.unionByName, [domain_violations(feeds[t], t, c, allowed) for t, c, allowed in checks])


def amount_rule_breaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines whose amount is not quantity times unit price, or cannot be checked."""
    return amount_rule_breaks(standardize_orders(read_order_feed(spark, data_dir)))


def data_quality_scorecard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing-row counts and rates per feed and check."""
    state = full_load_state(spark, data_dir)
    feeds = _feeds(spark, data_dir)
    return quality_scorecard(feeds["order_feed"], feeds["customer_feed"], feeds["product_feed"],
                             state.customers, state.products)


def check_schema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw feed against its column contract: presence, empty, uncastable and over-long values."""
    contracts = read_contracts(read_table(spark, data_dir, "column_contracts"))
    parts = []
    for table, feed_name in CONTRACT_FEEDS.items():
        contract = [c for c in contracts if c.table_name == table]
        parts.append(schema_check(read_table(spark, data_dir, feed_name), table, contract, LOCATION_COLUMNS))
    return reduce(DataFrame.unionByName, parts)


def _typed_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    feeds = _feeds(spark, data_dir)
    orders = feeds["order_feed"]
    return {
        "customers": typed_customers(feeds["customer_feed"]),
        "products": typed_products(feeds["product_feed"]),
        "sales_orders": typed_orders(orders, carry=LOCATION_COLUMNS),
    }


def customer_attribute_drift(customer_feed: DataFrame) -> DataFrame:
    """Customers whose landed rows disagree: versions, first and last region / type / active flag."""
    trimmed = customer_feed.select(
        *[trim_spaces(c).alias(c) for c in ("customer_id", "customer_name", "region", "customer_type", "is_active")],
        "source_file",
        "line_number",
    )
    return attribute_drift(
        trimmed,
        "customer_id",
        ["region", "customer_type", "is_active"],
        [F.col("source_file"), F.col("line_number")],
    )


def customer_attribute_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which re-landed customers changed region, type or active flag between their first and last landing."""
    return customer_attribute_drift(read_customer_feed(spark, data_dir))


def product_attribute_drift(product_feed: DataFrame) -> DataFrame:
    """Products whose landed rows disagree: versions, first and last price, category and active flag."""
    typed = product_feed.select(
        trim_spaces("product_id").alias("product_id"),
        parse_money("standard_price").alias("standard_price"),
        trim_spaces("category").alias("category"),
        trim_spaces("is_active").alias("is_active"),
        "source_file",
        "line_number",
    )
    return attribute_drift(
        typed,
        "product_id",
        ["standard_price", "category", "is_active"],
        [F.col("source_file"), F.col("line_number")],
    )


def product_attribute_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which resent products changed price, category or active flag between their first and last landing."""
    return product_attribute_drift(read_product_feed(spark, data_dir))


def contract_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contract violations, quarantine them, and write only the typed tables without any."""
    store = TableStore.for_job(spark, "contract_violations")
    contracts = read_contracts(read_table(spark, data_dir, "column_contracts"))
    tables = _typed_tables(spark, data_dir)
    found = {
        name: contract_violations(df, name, [c for c in contracts if c.table_name == name])
        for name, df in tables.items()
    }
    quarantine = store.write("quarantine", reduce(DataFrame.unionByName, found.values()))
    refused = {r["table_name"] for r in quarantine.select("table_name").distinct().collect()}
    for name, df in tables.items():
        if name not in refused:
            store.write(name, df.drop(*LOCATION_COLUMNS))
    return quarantine


def quarantine_write_job(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Write each typed table that keeps its column contract, and all violations to a quarantine table.

    A table with any violation is not written, and what ``store`` held of it stays.
    """
    store = store or TableStore.for_job(spark, "quarantine_write")
    contracts = read_contracts(read_table(spark, data_dir, "column_contracts"))
    by_table = {name: [c for c in contracts if c.table_name == name] for name in CONTRACT_FEEDS}
    tables = _typed_tables(spark, data_dir)
    store.write("quarantine", reduce(
        DataFrame.unionByName, [contract_violations(df, name, by_table[name]) for name, df in tables.items()]))
    verdicts = store.write("quarantine_verdicts", reduce(
        DataFrame.unionByName, [contract_verdict(df, name, by_table[name]) for name, df in tables.items()],
    ).withColumn("written", F.col("violation_count") == 0))
    for row in verdicts.where("written").collect():
        store.write(row["table_name"], tables[row["table_name"]].drop(*LOCATION_COLUMNS))
    return verdicts


def _layered(spark: SparkSession, data_dir: str, job: str, store: TableStore | None = None):
    return run_layered_load(
        read_customer_feed(spark, data_dir),
        read_product_feed(spark, data_dir),
        read_order_feed(spark, data_dir),
        store or TableStore.for_job(spark, job),
    )


def checkpoint_gate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the layered load and write the gate rows on the row counts of its tables; a failing table stops the run."""
    load = _layered(spark, data_dir, "checkpoint_gate")
    rows = load.store.write("checkpoint_gate", checkpoint_gate(load.row_counts))
    enforce(rows, "table_name", "checkpoint gate")
    return rows


def threshold_gate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the run metrics and write the threshold gate rows; the routed full load is stored once and read by every metric."""
    store = TableStore.for_job(spark, "threshold_gate")
    state = full_load_state(spark, data_dir)
    lines = store.write("routed_full_load", state.lines)
    customers = store.write(retail.SILVER_CUSTOMERS, state.customers)
    return store.write(
        "threshold_gate", _threshold_rows(spark, data_dir, accepted_orders(lines), rejected_orders(lines), customers))


def _threshold_rows(
    spark: SparkSession, data_dir: str, silver: DataFrame, rejections: DataFrame, customers: DataFrame
) -> DataFrame:
    """Gate rows of the run metrics, from the tables that a full load has stored."""
    metrics = run_metrics(
        silver,
        rejections,
        read_order_feed(spark, data_dir),
        arrival_labels(read_std_batches(spark, data_dir), silver),
        read_order_batches(spark, data_dir),
        store_group_reconciliation(silver, read_store(spark, data_dir), customers),
    )
    return threshold_gate(metrics, read_table(spark, data_dir, "metric_bounds"))


def _gates(spark: SparkSession, data_dir: str, job: str, store: TableStore | None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Run the layered load, judge and store both gates, and append the evidence: (checkpoint, threshold, new evidence)."""
    load = _layered(spark, data_dir, job, store)
    loaded = [load.tables[name] for name in (retail.SILVER_ORDERS, retail.SILVER_REJECTIONS, retail.SILVER_CUSTOMERS)]
    cp = load.store.write("checkpoint_gate", checkpoint_gate(load.row_counts))
    tg = load.store.write("threshold_gate", _threshold_rows(spark, data_dir, *loaded))
    evidence = evidence_rows(cp, tg)
    load.store.append("evidence_log", evidence)
    return cp, tg, evidence


def gated_run(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """The full gated run: layered load, checkpoint gate, threshold gate, evidence.

    Writes both gates' rows and the evidence, then stops with
    :class:`~lakecheck.operators.checks.GateFailed` naming every failing table
    and metric.  Returns the evidence rows when every gate passed.
    """
    cp, tg, evidence = _gates(spark, data_dir, "gated_run", store)
    both = cp.select(F.col("table_name").alias("gate_row"), "passed").unionByName(
        tg.select(F.col("metric_name").alias("gate_row"), "passed")
    )
    enforce(both, "gate_row", "gates")
    return evidence


def gated_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start one gated run and return how each of its steps went, also when a gate stopped it."""
    store = TableStore.for_job(spark, "gated_run")
    try:
        gated_run(spark, data_dir, store)
    except GateFailed:
        pass  # the stored gate rows tell which rows failed

    def step(order: int, name: str, failing: DataFrame) -> DataFrame:
        return failing.select(
            F.lit(order).alias("step_order"),
            F.lit(name).alias("step_name"),
            F.when(F.size("failing_rows") > 0, F.lit("Failed")).otherwise(F.lit("Succeeded")).alias("status"),
            "failing_rows",
        )

    def failing(gate: str, name: str) -> DataFrame:
        failed = ~F.coalesce(F.col("passed"), F.lit(False))
        return store.read(gate).agg(F.sort_array(F.collect_list(F.when(failed, F.col(name)))).alias("failing_rows"))

    nothing = spark.range(1).select(F.array().cast("array<string>").alias("failing_rows"))
    return (
        step(1, "layered_load", nothing)
        .unionByName(step(2, "checkpoint_gate", failing("checkpoint_gate", "table_name")))
        .unionByName(step(3, "threshold_gate", failing("threshold_gate", "metric_name")))
        .unionByName(step(4, "evidence_log", nothing))
    )


def evidence_log_job(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Append both gates' results to the evidence table of ``store``; return this run's rows."""
    return _gates(spark, data_dir, "evidence_log", store)[2]


# ---------------------------------------------------------------------------
# The same results stated in SQL (DuckDB dialect), used by the tests
# ---------------------------------------------------------------------------

AMOUNT_RULE_BREAKS_SQL = (
    "WITH "
    + STANDARDIZED_ORDERS_CTE
    + """
SELECT order_id, source_file, line_number, quantity, unit_price, order_amount,
       (quantity * unit_price)::DECIMAL(18,2) AS expected_amount
FROM std_orders
WHERE NOT coalesce(quantity IS NOT NULL AND unit_price IS NOT NULL AND order_amount IS NOT NULL
                   AND order_amount = quantity * unit_price, false)"""
)

DUPLICATE_KEYS_SQL = """
SELECT 'customer_feed' AS table_name, trim(customer_id, ' ') AS key_value, count(*)::BIGINT AS occurrences
FROM customer_feed GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'product_feed', trim(product_id, ' '), count(*)::BIGINT FROM product_feed GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'order_feed', trim(order_id, ' '), count(*)::BIGINT FROM order_feed GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'warehouse_orders', trim(order_id, ' '), count(*)::BIGINT FROM warehouse_orders
GROUP BY 2 HAVING count(*) > 1"""

DOMAIN_VIOLATIONS_SQL = """
SELECT 'order_feed' AS table_name, 'order_status' AS column_name, v AS value, count(*)::BIGINT AS row_count
FROM (SELECT trim(order_status, ' ') AS v FROM order_feed)
WHERE v IS NULL OR v NOT IN ('Shipped', 'Processing', 'Cancelled') GROUP BY v
UNION ALL SELECT 'customer_feed', 'region', v, count(*)::BIGINT FROM (SELECT trim(region, ' ') AS v FROM customer_feed)
WHERE v IS NULL OR v NOT IN ('East', 'North', 'South', 'West') GROUP BY v
UNION ALL SELECT 'customer_feed', 'customer_type', v, count(*)::BIGINT
FROM (SELECT trim(customer_type, ' ') AS v FROM customer_feed)
WHERE v IS NULL OR v NOT IN ('Enterprise', 'SMB') GROUP BY v
UNION ALL SELECT 'customer_feed', 'is_active', v, count(*)::BIGINT FROM (SELECT trim(is_active, ' ') AS v FROM customer_feed)
WHERE v IS NULL OR v NOT IN ('Y', 'N') GROUP BY v
UNION ALL SELECT 'product_feed', 'category', v, count(*)::BIGINT FROM (SELECT trim(category, ' ') AS v FROM product_feed)
WHERE v IS NULL OR v NOT IN ('Accessories', 'Apparel', 'Bikes', 'Components') GROUP BY v
UNION ALL SELECT 'product_feed', 'is_active', v, count(*)::BIGINT FROM (SELECT trim(is_active, ' ') AS v FROM product_feed)
WHERE v IS NULL OR v NOT IN ('Y', 'N') GROUP BY v"""

ORPHAN_KEYS_SQL = (
    FULL_LOAD_PRELUDE
    + """SELECT 'customer_id' AS reference, k AS key_value, count(*)::BIGINT AS row_count
FROM (SELECT trim(customer_id, ' ') AS k FROM order_feed)
WHERE k IS NOT NULL AND k <> '' AND k NOT IN (SELECT customer_id FROM silver_customers) GROUP BY k
UNION ALL
SELECT 'product_id', k, count(*)::BIGINT FROM (SELECT trim(product_id, ' ') AS k FROM order_feed)
WHERE k IS NOT NULL AND k <> '' AND k NOT IN (SELECT product_id FROM silver_products) GROUP BY k"""
)

CHECKPOINT_GATE_SQL = (
    FULL_LOAD_PRELUDE
    + """, counts AS (
  SELECT 'bronze_customers' AS table_name, (SELECT count(*) FROM customer_feed)::BIGINT AS row_count
  UNION ALL SELECT 'bronze_products', (SELECT count(*) FROM product_feed)::BIGINT
  UNION ALL SELECT 'bronze_orders', (SELECT count(*) FROM order_feed)::BIGINT
  UNION ALL SELECT 'silver_customers', (SELECT count(*) FROM silver_customers)::BIGINT
  UNION ALL SELECT 'silver_products', (SELECT count(*) FROM silver_products)::BIGINT
  UNION ALL SELECT 'silver_orders', (SELECT count(*) FROM routed_orders WHERE rejection_reason IS NULL)::BIGINT
  UNION ALL SELECT 'silver_order_rejections',
                   (SELECT count(*) FROM routed_orders WHERE rejection_reason IS NOT NULL)::BIGINT
  UNION ALL SELECT 'gold_region_sales_summary',
                   (SELECT count(DISTINCT region) FROM routed_orders WHERE rejection_reason IS NULL)::BIGINT
)
SELECT table_name, row_count, 1::BIGINT AS min_rows, row_count >= 1 AS passed FROM counts"""
)

COMPLETENESS_SQL = """
WITH cf AS (SELECT * REPLACE (line_number::VARCHAR AS line_number) FROM customer_feed),
pf AS (SELECT * REPLACE (line_number::VARCHAR AS line_number) FROM product_feed),
of AS (SELECT * REPLACE (line_number::VARCHAR AS line_number) FROM order_feed),
cells AS (
  SELECT 'customer_feed' AS table_name, column_name, value FROM cf UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    customer_id, customer_name, region, customer_type, is_active, source_file, line_number))
  UNION ALL
  SELECT 'product_feed', column_name, value FROM pf UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    product_id, product_name, category, standard_price, is_active, source_file, line_number))
  UNION ALL
  SELECT 'order_feed', column_name, value FROM of UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    order_id, order_date, customer_id, product_id, quantity, unit_price, order_amount, order_status,
    source_file, line_number))
)
SELECT table_name, column_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE value IS NULL)::BIGINT AS null_count,
       count(*) FILTER (WHERE value IS NOT NULL AND column_name <> 'line_number'
                        AND trim(value, ' ') = '')::BIGINT AS blank_count
FROM cells GROUP BY table_name, column_name"""

_MONEY = (
    r"CASE WHEN regexp_full_match({c}, '\s*[+-]?[0-9]+(\.[0-9]{{0,2}})?\s*') "
    r"THEN TRY_CAST(regexp_replace({c}, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)) END"
)

SCORECARD_SQL = (
    FULL_LOAD_PRELUDE
    + """, o AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE s.customer_id IS NULL OR s.customer_id = '') AS missing_customer,
         count(*) FILTER (WHERE NOT (s.customer_id IS NULL OR s.customer_id = '')
                          AND s.customer_id NOT IN (SELECT customer_id FROM silver_customers)) AS unknown_customer,
         count(*) FILTER (WHERE s.product_id IS NULL
                          OR s.product_id NOT IN (SELECT product_id FROM silver_products)) AS unknown_product,
         count(*) FILTER (WHERE s.order_status IS NULL
                          OR s.order_status NOT IN ('Shipped', 'Processing', 'Cancelled')) AS invalid_status,
         count(*) - count(DISTINCT s.order_id) - max(CASE WHEN s.order_id IS NULL THEN 1 ELSE 0 END) AS duplicate_key,
         count(*) FILTER (WHERE s.order_date IS NULL) AS bad_date,
         count(*) FILTER (WHERE NOT coalesce(s.quantity IS NOT NULL AND s.unit_price IS NOT NULL
                                             AND s.order_amount IS NOT NULL
                                             AND s.order_amount = s.quantity * s.unit_price, false)) AS amount_rule
  FROM std_orders s
), c AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE region IS NULL OR trim(region, ' ') = '') AS missing_region,
         count(*) - count(DISTINCT trim(customer_id, ' ')) AS duplicate_key
  FROM customer_feed
), p AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE category IS NULL OR trim(category, ' ') = '') AS missing_category,
         count(*) FILTER (WHERE (""" + _MONEY.format(c="standard_price") + """) IS NULL) AS bad_price,
         count(*) - count(DISTINCT trim(product_id, ' ')) AS duplicate_key
  FROM product_feed
), checks AS (
  SELECT 'order_feed' AS table_name, x.check_name, o.n AS rows_checked, x.failing_rows FROM o, LATERAL (VALUES
    ('missing_customer', o.missing_customer), ('unknown_customer', o.unknown_customer),
    ('unknown_product', o.unknown_product), ('invalid_status', o.invalid_status),
    ('duplicate_key', o.duplicate_key), ('bad_date', o.bad_date), ('amount_rule', o.amount_rule))
    x(check_name, failing_rows)
  UNION ALL
  SELECT 'customer_feed', x.check_name, c.n, x.failing_rows FROM c, LATERAL (VALUES
    ('missing_region', c.missing_region), ('duplicate_key', c.duplicate_key)) x(check_name, failing_rows)
  UNION ALL
  SELECT 'product_feed', x.check_name, p.n, x.failing_rows FROM p, LATERAL (VALUES
    ('missing_category', p.missing_category), ('bad_price', p.bad_price), ('duplicate_key', p.duplicate_key))
    x(check_name, failing_rows)
)
SELECT table_name, check_name, rows_checked::BIGINT AS rows_checked, failing_rows::BIGINT AS failing_rows,
       failing_rows::DOUBLE / rows_checked AS failing_rate, failing_rows = 0 AS passed
FROM checks"""
)

CUSTOMER_ATTRIBUTE_DRIFT_SQL = """
WITH t AS (
  SELECT DISTINCT trim(customer_id, ' ') AS customer_id, trim(region, ' ') AS region,
         trim(customer_type, ' ') AS customer_type, trim(is_active, ' ') AS is_active, source_file, line_number
  FROM customer_feed
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY source_file, line_number) AS up,
            row_number() OVER (PARTITION BY customer_id ORDER BY source_file DESC, line_number DESC) AS down,
            count(*) OVER (PARTITION BY customer_id) AS versions
  FROM t
)
SELECT f.customer_id, f.versions::BIGINT AS versions,
       f.region AS first_region, l.region AS last_region,
       f.customer_type AS first_customer_type, l.customer_type AS last_customer_type,
       f.is_active AS first_is_active, l.is_active AS last_is_active,
       list_filter([CASE WHEN f.region IS DISTINCT FROM l.region THEN 'region' END,
                    CASE WHEN f.customer_type IS DISTINCT FROM l.customer_type THEN 'customer_type' END,
                    CASE WHEN f.is_active IS DISTINCT FROM l.is_active THEN 'is_active' END],
                   lambda x: x IS NOT NULL) AS changed_attributes
FROM r f JOIN r l ON f.customer_id = l.customer_id AND f.up = 1 AND l.down = 1
WHERE f.versions > 1 AND len(changed_attributes) > 0"""

_STRICT_DATE = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
    "THEN try_strptime({c}, '%Y-%m-%d')::DATE END"
)
_INTEGER = (
    r"CASE WHEN regexp_full_match({c}, '\s*[+-]?[0-9]+\s*') "
    r"THEN TRY_CAST(regexp_replace({c}, '^\s+|\s+$', '', 'g') AS INTEGER) END"
)

FEED_CELLS_CTE = """
cells AS (
  SELECT 'customers' AS table_name, source_file, line_number, col, val
  FROM customer_feed UNPIVOT INCLUDE NULLS (val FOR col IN (customer_id, customer_name, region, customer_type, is_active))
  UNION ALL
  SELECT 'products', source_file, line_number, col, val
  FROM product_feed UNPIVOT INCLUDE NULLS (val FOR col IN (product_id, product_name, category, standard_price, is_active))
  UNION ALL
  SELECT 'sales_orders', source_file, line_number, col, val
  FROM order_feed UNPIVOT INCLUDE NULLS (val FOR col IN (order_id, order_date, customer_id, product_id, quantity,
                                                         unit_price, order_amount, order_status))
),
contracts AS (
  SELECT DISTINCT table_name, column_name, data_type, max_length, required,
         lower(replace(column_name, '_', '')) AS norm
  FROM column_contracts
),
typed AS (
  SELECT c.*, k.column_name, k.data_type, k.max_length, k.required,
         CASE k.data_type WHEN 'date' THEN (""" + _STRICT_DATE.format(c="c.val") + """) IS NULL
                          WHEN 'int' THEN (""" + _INTEGER.format(c="c.val") + """) IS NULL
                          WHEN 'decimal(18,2)' THEN (""" + _MONEY.format(c="c.val") + """) IS NULL
                          ELSE c.val IS NULL END AS typed_null
  FROM cells c JOIN contracts k ON k.table_name = c.table_name AND k.norm = lower(replace(c.col, '_', ''))
)"""

CONTRACT_VIOLATIONS_SQL = (
    "WITH "
    + FEED_CELLS_CTE
    + """
SELECT table_name, source_file, line_number, column_name, 'null' AS violation
FROM typed WHERE required AND typed_null AND NOT (table_name = 'customers' AND col = 'is_active')
UNION ALL
SELECT table_name, source_file, line_number, column_name, 'too_long'
FROM typed
WHERE max_length IS NOT NULL AND data_type = 'string' AND length(val) > max_length
  AND NOT (table_name = 'customers' AND col = 'is_active')"""
)

SCHEMA_CHECK_SQL = (
    "WITH "
    + FEED_CELLS_CTE
    + """,
feed_columns AS (SELECT DISTINCT table_name, col, lower(replace(col, '_', '')) AS norm FROM cells),
ok AS (
  SELECT table_name, column_name, 'ok' AS presence,
         count(*) FILTER (WHERE val IS NULL OR trim(val, ' ') = '')::BIGINT AS null_count,
         count(*) FILTER (WHERE NOT (val IS NULL OR trim(val, ' ') = '') AND typed_null)::BIGINT AS uncastable_count,
         coalesce(count(*) FILTER (WHERE length(trim(val, ' ')) > max_length), 0)::BIGINT AS overlong_count
  FROM typed GROUP BY table_name, column_name
)
SELECT * FROM ok
UNION ALL
SELECT k.table_name, k.column_name, 'missing', NULL, NULL, NULL FROM contracts k
WHERE NOT EXISTS (SELECT 1 FROM feed_columns f WHERE f.table_name = k.table_name AND f.norm = k.norm)
UNION ALL
SELECT f.table_name, f.col, 'unexpected', NULL, NULL, NULL FROM feed_columns f
WHERE NOT EXISTS (SELECT 1 FROM contracts k WHERE k.table_name = f.table_name AND k.norm = f.norm)"""
)

THRESHOLD_GATE_SQL = (
    BATCH_PRELUDE
    + """, silver AS (SELECT * FROM full_silver),
wh_groups AS (
  SELECT c.region FROM warehouse_orders w LEFT JOIN silver_customers c ON w.customer_id = c.customer_id
  GROUP BY c.region
),
lake_groups AS (SELECT region FROM silver GROUP BY region),
unmatched AS (
  SELECT count(*) AS n FROM lake_groups l FULL OUTER JOIN wh_groups w ON l.region IS NOT DISTINCT FROM w.region
  WHERE l.region IS NULL AND NOT EXISTS (SELECT 1 FROM lake_groups x WHERE x.region IS NULL)
     OR w.region IS NULL AND NOT EXISTS (SELECT 1 FROM wh_groups x WHERE x.region IS NULL)
),
latest AS (SELECT max(order_date) AS d FROM silver),
metrics AS (
  SELECT 'order_count' AS metric_name, (SELECT count(*) FROM silver)::DOUBLE AS value
  UNION ALL SELECT 'total_sales', (SELECT sum(order_amount) FROM silver)::DECIMAL(18,2)::DOUBLE
  UNION ALL SELECT 'average_order_value',
                   (SELECT round(sum(order_amount) / nullif(count(*), 0), 2) FROM silver)::DECIMAL(18,2)::DOUBLE
  UNION ALL SELECT 'rejection_rate', (SELECT count(*) FROM routed_orders WHERE rejection_reason IS NOT NULL)::DOUBLE
                                     / (SELECT count(*) FROM order_feed)
  UNION ALL SELECT 'late_row_rate',
                   (SELECT count(*) FROM std_batches b
                    WHERE NOT coalesce(b.order_id IN (SELECT order_id FROM silver WHERE order_id IS NOT NULL), false)
                      AND b.order_date < (SELECT d FROM latest))::DOUBLE / (SELECT count(*) FROM order_batches)
  UNION ALL SELECT 'unmatched_group_count', (SELECT n FROM unmatched)::DOUBLE
)
SELECT b.metric_name, m.value, b.lower_bound, b.upper_bound,
       coalesce(m.value IS NOT NULL AND (b.lower_bound IS NULL OR m.value >= b.lower_bound::DOUBLE)
                AND (b.upper_bound IS NULL OR m.value <= b.upper_bound::DOUBLE), false) AS passed
FROM metric_bounds b LEFT JOIN metrics m USING (metric_name)"""
)

PRODUCT_ATTRIBUTE_DRIFT_SQL = (
    """
WITH t AS (
  SELECT DISTINCT trim(product_id, ' ') AS product_id, """
    + _MONEY.format(c="standard_price")
    + """ AS standard_price,
         trim(category, ' ') AS category, trim(is_active, ' ') AS is_active, source_file, line_number
  FROM product_feed
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY source_file, line_number) AS up,
            row_number() OVER (PARTITION BY product_id ORDER BY source_file DESC, line_number DESC) AS down,
            count(*) OVER (PARTITION BY product_id) AS versions
  FROM t
)
SELECT f.product_id, f.versions::BIGINT AS versions,
       f.standard_price AS first_standard_price, l.standard_price AS last_standard_price,
       f.category AS first_category, l.category AS last_category,
       f.is_active AS first_is_active, l.is_active AS last_is_active,
       list_filter([CASE WHEN f.standard_price IS DISTINCT FROM l.standard_price THEN 'standard_price' END,
                    CASE WHEN f.category IS DISTINCT FROM l.category THEN 'category' END,
                    CASE WHEN f.is_active IS DISTINCT FROM l.is_active THEN 'is_active' END],
                   lambda x: x IS NOT NULL) AS changed_attributes
FROM r f JOIN r l ON f.product_id = l.product_id AND f.up = 1 AND l.down = 1
WHERE f.versions > 1 AND len(changed_attributes) > 0"""
)
