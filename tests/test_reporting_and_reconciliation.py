"""Star model, role filters, reconciliation and data-quality checks against the same results stated in SQL."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from conftest import assert_same_bag

from lakecheck.operators.checks import GateFailed, enforce
from lakecheck.plans import quality as Q
from lakecheck.plans import reconciliation as C
from lakecheck.plans import reporting as R

CASES = [
    (R.kpi_cards_job, R.KPI_CARDS_SQL),
    (R.measure_matrix_job, R.MEASURE_MATRIX_SQL),
    (R.role_visible_orders_job, R.ROLE_VISIBLE_ORDERS_SQL),
    (R.role_report_job, R.ROLE_REPORT_SQL),
    (R.star_filtered_sales_job, R.STAR_FILTERED_SALES_SQL),
    (R.check_role_isolation_job, R.ROLE_ISOLATION_SQL),
    (R.check_measure_parity_job, R.MEASURE_PARITY_SQL),
    (R.check_cardinality_job, R.CARDINALITY_SQL),
    (C.reconcile_totals_job, C.RECONCILE_TOTALS_SQL),
    (C.reconcile_groups_job, C.RECONCILE_GROUPS_SQL),
    (C.reconcile_stores_job, C.RECONCILE_STORES_SQL),
    (Q.amount_rule_breaks_job, Q.AMOUNT_RULE_BREAKS_SQL),
    (Q.check_duplicates_job, Q.DUPLICATE_KEYS_SQL),
    (Q.check_domain_job, Q.DOMAIN_VIOLATIONS_SQL),
    (Q.check_references_job, Q.ORPHAN_KEYS_SQL),
    (Q.checkpoint_gate_job, Q.CHECKPOINT_GATE_SQL),
    (Q.customer_attribute_drift_job, Q.CUSTOMER_ATTRIBUTE_DRIFT_SQL),
    (Q.product_attribute_drift_job, Q.PRODUCT_ATTRIBUTE_DRIFT_SQL),
    (Q.contract_violations_job, Q.CONTRACT_VIOLATIONS_SQL),
    (Q.check_schema_job, Q.SCHEMA_CHECK_SQL),
    (Q.threshold_gate_job, Q.THRESHOLD_GATE_SQL),
    (R.check_refresh_stable_job, R.REFRESH_STABLE_SQL),
    (C.compare_expected_job, C.COMPARE_EXPECTED_SQL),
    (Q.check_completeness_job, Q.COMPLETENESS_SQL),
    (Q.data_quality_scorecard_job, Q.SCORECARD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_statement(spark, sf_dir, duck, job, sql):
    assert_same_bag(job(spark, sf_dir), duck, sql)


def test_refresh_is_stable(spark, sf_dir):
    assert R.check_refresh_stable_job(spark, sf_dir).count() == 0


def test_leaky_role_filter_is_caught(spark):
    fact = spark.createDataFrame(
        [("O1", "C1", Decimal("10.00")), ("O2", "C2", Decimal("20.00"))],
        "order_id string, customer_id string, order_amount decimal(18,2)",
    )
    customers = spark.createDataFrame([("C1", "North"), ("C2", "South")], "customer_id string, region string")
    roles = spark.createDataFrame([("north_only", "North")], "role_name string, region string")
    good = {r.role_name: r.forbidden_rows for r in R.role_isolation(fact, customers, roles).collect()}
    assert good["north_only"] == 0
    # a filter that forgets the region test and shows every customer to the role
    leaky = R.unrestricted_view(fact, customers).select(F.lit("north_only").alias("role_name"), "*")
    caught = {r.role_name: r.forbidden_rows for r in R.role_isolation(fact, customers, roles, leaky).collect()}
    assert caught["north_only"] == 1
    # one that also labels every row with the region that the role may see
    relabelled = leaky.withColumn("region", F.lit("North"))
    assert {r.role_name: r.forbidden_rows for r in R.role_isolation(fact, customers, roles, relabelled).collect()}["north_only"] == 1


def test_threshold_gate_stops_a_failing_run(spark, sf_dir):
    rows = Q.threshold_gate_job(spark, sf_dir)
    failing = rows.where("NOT passed").count()
    if failing:
        with pytest.raises(GateFailed):
            enforce(rows, "metric_name", "threshold gate")


def test_completeness_counts_every_row(spark, sf_dir):
    rows = Q.check_completeness_job(spark, sf_dir).collect()
    feed = {r.column_name: r for r in rows if r.table_name == "order_feed"}
    assert feed["order_id"].row_count == spark.read.parquet(f"{sf_dir}/order_feed.parquet").count()


def test_gated_run_stops_exactly_when_a_gate_fails(spark, tiny_dir):
    failing = [r.metric_name for r in Q.threshold_gate_job(spark, tiny_dir).where("NOT passed").collect()]
    failing += [r.table_name for r in Q.checkpoint_gate_job(spark, tiny_dir).where("NOT passed").collect()]
    if failing:
        with pytest.raises(GateFailed) as stopped:
            Q.gated_run(spark, tiny_dir)
        assert all(name in str(stopped.value) for name in failing)
    else:
        assert Q.gated_run(spark, tiny_dir).where("status = 'Fail'").count() == 0
