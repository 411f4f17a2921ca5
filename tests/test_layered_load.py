"""The layered full load against the same results stated in SQL over the landed tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from conftest import assert_same_bag

from lakecheck.plans import layered as L

CASES = [
    (L.standardize_orders_job, L.STANDARDIZED_ORDERS_SQL),
    (L.silver_customers_job, L.SILVER_CUSTOMERS_SQL),
    (L.silver_products_job, L.SILVER_PRODUCTS_SQL),
    (L.silver_orders_job, L.SILVER_ORDERS_SQL),
    (L.silver_rejections_job, L.SILVER_REJECTIONS_SQL),
    (L.rejection_counts_job, L.REJECTION_COUNTS_SQL),
    (L.silver_gold_build_job, L.GOLD_REGION_SUMMARY_SQL),
    (L.table_row_counts_job, L.LAYERED_TABLE_COUNTS_SQL),
    (L.duplicate_rank_job, L.DUPLICATE_RANK_SQL),
    (L.dedupe_orders_by_key_job, L.DEDUPED_ORDERS_SQL),
    (L.distinct_order_keys_job, L.DISTINCT_ORDER_KEYS_SQL),
    (L.bronze_landing_job, L.BRONZE_ORDERS_SQL),
    (L.typed_store_load_job, L.TYPED_SALES_ORDERS_SQL),
    (L.status_chart_series_job, L.STATUS_CHART_SERIES_SQL),
    (L.curated_build_job, L.CURATED_REGION_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_statement(spark, sf_dir, duck, job, sql):
    assert_same_bag(job(spark, sf_dir), duck, sql)


def test_routing_keeps_every_row(spark, sf_dir):
    lines = L.routed_full_load(spark, sf_dir)
    feed_rows = spark.read.parquet(f"{sf_dir}/order_feed.parquet").count()
    rows = L.routed_rows(lines)
    accepted = rows.where("rejection_reason IS NULL").count()
    rejected = rows.where("rejection_reason IS NOT NULL").count()
    assert accepted + rejected == feed_rows
    counts = L.routed_counts(lines).collect()[0]
    assert counts.input_rows == feed_rows and counts.accepted_rows == accepted


def test_rerun_of_layered_load_gives_same_tables(spark, tiny_dir):
    first = L.silver_gold_build_job(spark, tiny_dir).collect()
    second = L.silver_gold_build_job(spark, tiny_dir).collect()
    assert sorted(first) == sorted(second)


def test_approx_distinct_customers_within_five_percent(spark, sf_dir):
    silver = L.accepted_orders(L.routed_full_load(spark, sf_dir))
    approx = {r.region: r for r in L.approx_distinct_customers(silver).collect()}
    exact = {r.region: r for r in silver.groupBy("region").agg(
        F.countDistinct("customer_id").alias("n"), F.count(F.lit(1)).alias("orders")).collect()}
    assert approx.keys() == exact.keys()
    for region, row in approx.items():
        assert row.order_count == exact[region].orders
        assert abs(row.approx_customers - exact[region].n) <= 0.05 * exact[region].n
        assert row.approx_customers <= row.order_count


def test_full_load_deals_its_rows_by_order_once(spark, sf_dir):
    plan = L.routed_full_load(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(order_id") == 1
