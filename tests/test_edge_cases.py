"""Edge cases of routing, incremental loads and run logs on made-up rows."""

from __future__ import annotations

import datetime as dt

from lakecheck.plans import incremental as I
from lakecheck.plans import layered as L
from lakecheck.plans import retail
from lakecheck.plans import run_history as H

OFEED = "order_id string, order_date string, customer_id string, product_id string, quantity string, " \
        "unit_price string, order_amount string, order_status string, source_file string, line_number int"
CFEED = "customer_id string, customer_name string, region string, customer_type string, is_active string, " \
        "source_file string, line_number int"
PFEED = "product_id string, product_name string, category string, standard_price string, is_active string, " \
        "source_file string, line_number int"


def _dims(spark):
    customers = spark.createDataFrame([
        ("C1", "Ash", "North", "SMB", "Y", "c1.csv", 2),
        ("C1", "Ash", "West", "SMB", "Y", "c2.csv", 2),  # repeated key: the later landing wins
        ("C2", "Oak", "East", "SMB", "Y", "c1.csv", 3),
    ], CFEED)
    products = spark.createDataFrame([("P1", "Bell", "Accessories", "5.00", "Y", "p.csv", 2)], PFEED)
    return L.silver_customers(customers), L.silver_products(products)


def _route(spark, rows):
    customers, products = _dims(spark)
    lines = L.route_full_load(L.standardize_orders(spark.createDataFrame(rows, OFEED)), customers, products)
    return sorted(((r.order_id, r.line_number, r.rejection_reason) for r in L.routed_rows(lines).collect()),
                  key=repr)


def test_routing_edges(spark):
    rows = [
        ("A", "2025-01-02", "C1", "P1", "1", "5.00", "5.00", None, "o.csv", 2),       # NULL status
        ("B", "2025-01-02", "C9", "PX", "1", "5.00", "5.00", "Bad", "o.csv", 3),      # several defects
        ("D", "2025-01-03", "C1", "P1", "1", "5.00", "5.00", "Shipped", "o.csv", 5),  # same date: line decides
        ("D", "2025-01-03", "C1", "P1", "1", "5.00", "5.00", "Shipped", "o.csv", 4),
        ("E", None, "C2", "P1", "1", "5.00", "5.00", "Shipped", "o.csv", 7),          # NULL date ranks first
        ("E", "2025-01-01", "C2", "P1", "1", "5.00", "5.00", "Shipped", "o.csv", 6),
        ("F", "2025-01-01", "C2", "P1", "1", "5.00", "5.00", "Bad", "o.csv", 8),      # invalid original
        ("F", "2025-01-02", "C2", "P1", "1", "5.00", "5.00", "Shipped", "o.csv", 9),  # valid later copy
        (None, "2025-01-01", "C2", "P1", "1", "5.00", "5.00", "Shipped", "o.csv", 10),  # NULL keys form one key
        (None, "2025-01-02", "C2", "P1", "1", "5.00", "5.00", "Shipped", "o.csv", 11),
    ]
    got = _route(spark, rows)
    assert got == sorted([
        ("A", 2, retail.INVALID_STATUS),
        ("B", 3, retail.UNKNOWN_CUSTOMER),
        ("D", 4, None), ("D", 5, retail.DUPLICATE_ORDER),
        ("E", 7, None), ("E", 6, retail.DUPLICATE_ORDER),
        ("F", 8, retail.INVALID_STATUS), ("F", 9, retail.DUPLICATE_ORDER),
        (None, 10, None), (None, 11, retail.DUPLICATE_ORDER),
    ], key=repr)


def test_repeated_dimension_key_keeps_last_landing(spark):
    customers, _ = _dims(spark)
    assert {r.customer_id: r.region for r in customers.collect()} == {"C1": "West", "C2": "East"}


def test_empty_batch_changes_nothing(spark):
    customers, products = _dims(spark)
    feed = spark.createDataFrame([("A", "2025-01-02", "C1", "P1", "1", "5.00", "5.00", "Shipped", "o.csv", 2)], OFEED)
    silver = L.accepted_orders(L.route_full_load(L.standardize_orders(feed), customers, products))
    empty = spark.createDataFrame([], "batch_id bigint, arrived_at timestamp_ntz, " + OFEED)
    after, rejected = I.apply_batches_rerun_safe(
        silver, L.distinct_order_keys(feed), I.standardize_batches(empty), customers, products
    )
    assert sorted(after.collect(), key=repr) == sorted(silver.collect(), key=repr) and rejected.count() == 0
    appended, rejected = I.apply_batches_append(silver, I.standardize_batches(empty), customers, products)
    assert appended.count() == 1 and rejected.count() == 0


LOG = (
    "record_id bigint, run_id bigint, pipeline_name string, activity_name string, attempt int, status string, "
    "started_at timestamp_ntz, ended_at timestamp_ntz, duration_seconds double, message string, "
    "logged_at timestamp_ntz"
)


def test_failure_without_rerun_and_early_start(spark):
    t = [dt.datetime(2026, 2, 1, 8) + dt.timedelta(minutes=i) for i in range(6)]
    edges = spark.createDataFrame([("p", "a", None), ("p", "b", "a"), ("p", "c", "b")],
                                  "pipeline_name string, activity_name string, depends_on string")
    # made-up run log: 'b' starts before 'a' ended, then fails; 'c' never runs; no later run exists
    log = spark.createDataFrame([
        (1, 7, "p", "a", 1, "Succeeded", t[0], t[2], 120.0, None, t[2]),
        (2, 7, "p", "b", 1, "Failed", t[1], t[3], 120.0, "disk full", t[3]),
    ], LOG)
    summary = H.run_summary(log)
    rerun = H.compare_reruns(summary).collect()[0]
    assert rerun.next_run_id is None and rerun.next_status is None and rerun.recovered is False
    issues = {(r.activity_name, r.predecessor): r.issue for r in H.activity_order_issues(log, edges).collect()}
    assert issues == {("b", "a"): "started_before_predecessor_end"}
    blocked = {r.activity_name: (r.depth, r.ran) for r in H.blocked_activities(log, edges).collect()}
    assert blocked == {"c": (1, False)}
    assert H.critical_paths(log, edges).count() == 0  # the only run failed
