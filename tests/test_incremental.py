"""Incremental batch loads: SQL statements of the results, rerun laws and a brute-force replay of the append order."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from conftest import assert_same_bag
from pyspark.sql import functions as F

from lakecheck.plans import incremental as I
from lakecheck.plans import retail
from lakecheck.sources.store import TableStore

CASES = [
    (I.incremental_rerun_safe_job, I.RERUN_SAFE_SILVER_SQL),
    (I.incremental_rejections_job, I.INCREMENTAL_REJECTIONS_SQL),
    (I.incremental_append_job, I.APPEND_SILVER_SQL),
    (I.check_batch_arrivals_job, I.BATCH_ARRIVALS_SQL),
    (I.batch_quality_report_job, I.BATCH_QUALITY_SQL),
    (I.routing_balance_job, I.ROUTING_BALANCE_SQL),
    (I.order_routing_trace_job, I.ORDER_ROUTING_TRACE_SQL),
    (I.rerun_drift_check_job, I.RERUN_DRIFT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_statement(spark, sf_dir, duck, job, sql):
    assert_same_bag(job(spark, sf_dir), duck, sql)


BATCH_SCHEMA = (
    "batch_id bigint, arrived_at timestamp_ntz, order_id string, order_date date, customer_id string, "
    "product_id string, quantity int, unit_price decimal(18,2), order_amount decimal(18,2), order_status string, "
    "source_file string, line_number int"
)


def _batch_rows():
    """Made-up batch rows covering replays, repeats in one batch, a late valid resend and NULL keys."""
    t1, t2, t3 = (dt.datetime(2026, 1, d) for d in (1, 2, 3))
    day = dt.date(2026, 1, 1)
    rows = []
    specs = [
        (1, t1, "A", "C1", "P1", "Shipped"),
        (1, t1, "A", "C1", "P1", "Shipped"),      # repeat inside one batch: both accepted
        (1, t1, "B", "C1", "P1", "Bogus"),        # invalid first, valid later
        (2, t2, "B", "C1", "P1", "Shipped"),
        (2, t2, "A", "C1", "P1", "Shipped"),      # replay of a key accepted in batch 1
        (2, t2, "S", "C1", "P1", "Shipped"),      # key already in silver
        (3, t3, "B", "C9", "P1", "Shipped"),      # unknown customer beats replay
        (3, t3, None, "C1", "P1", "Shipped"),     # NULL key never replays
        (3, t3, None, "C1", "P1", "Shipped"),
        (3, t3, "C", "C1", "P1", None),           # NULL status
        (2, t2, "D", "C1", "PX", "Shipped"),      # unknown product
    ]
    for i, (b, t, oid, cust, prod, status) in enumerate(specs):
        rows.append((b, t, oid, day, cust, prod, 1, Decimal("1.00"), Decimal("1.00"), status, f"batch_{b}.csv", i + 2))
    return rows


def _simulate(rows, silver_keys):
    """Apply batches one at a time in arrival order, as the append behaviour defines it."""
    state = set(silver_keys)
    accepted, rejected = [], []
    for batch in sorted({(r[1], r[0]) for r in rows}):
        start = set(state)
        for r in [r for r in rows if (r[1], r[0]) == batch]:
            if r[4] not in ("C1",):
                reason = retail.UNKNOWN_CUSTOMER
            elif r[5] not in ("P1",):
                reason = retail.UNKNOWN_PRODUCT
            elif r[2] is not None and r[2] in start:
                reason = retail.DUPLICATE_REPLAY
            elif r[9] not in retail.VALID_ORDER_STATUSES:
                reason = retail.INVALID_STATUS
            else:
                reason = None
            (accepted if reason is None else rejected).append((r[2], r[0], reason))
            if reason is None and r[2] is not None:
                state.add(r[2])
    return sorted(accepted, key=repr), sorted(rejected, key=repr)


def test_append_matches_batch_by_batch_replay(spark):
    rows = _batch_rows()
    batches = spark.createDataFrame(rows, BATCH_SCHEMA)
    customers = spark.createDataFrame([("C1", "North")], "customer_id string, region string")
    products = spark.createDataFrame([("P1",)], "product_id string")
    silver = spark.createDataFrame([("S",)], "order_id string")
    routed = I.route_batches_append(batches, customers, products, silver).collect()
    got_acc = sorted(((r.order_id, r.batch_id, None) for r in routed if r.rejection_reason is None), key=repr)
    got_rej = sorted(((r.order_id, r.batch_id, r.rejection_reason) for r in routed if r.rejection_reason), key=repr)
    want_acc, want_rej = _simulate(rows, {"S"})
    assert got_acc == want_acc
    assert got_rej == want_rej


def test_rerun_safe_is_idempotent(spark):
    rows = _batch_rows()
    batches = spark.createDataFrame(rows, BATCH_SCHEMA)
    twice = batches.unionByName(batches)
    customers = spark.createDataFrame([("C1", "North")], "customer_id string, region string")
    products = spark.createDataFrame([("P1",)], "product_id string")
    silver = spark.createDataFrame(
        [("S", None, "C1", "P1", 1, None, None, "Shipped", "North")],
        "order_id string, order_date date, customer_id string, product_id string, quantity int, "
        "unit_price decimal(18,2), order_amount decimal(18,2), order_status string, region string",
    )
    keys = spark.createDataFrame([("S",)], "order_id string")
    once_silver, once_rej = I.apply_batches_rerun_safe(silver, keys, batches, customers, products)
    twice_silver, twice_rej = I.apply_batches_rerun_safe(silver, keys, twice, customers, products)
    assert sorted(once_silver.collect(), key=repr) == sorted(twice_silver.collect(), key=repr)
    assert sorted(once_rej.collect(), key=repr) == sorted(twice_rej.collect(), key=repr)


def test_rerun_drift_shows_append_rejections_grow(spark, tiny_dir):
    drift = I.rerun_drift_check_job(spark, tiny_dir)
    rows = drift.where("table_name = 'silver_order_rejections'").collect()
    assert rows and all(r.rows_twice > r.rows_once for r in rows)


def test_rerun_safe_load_keeps_full_load_rows_in_place(spark):
    silver = spark.createDataFrame([("A", "East"), (None, "West")], "order_id string, region string")
    silver = silver.select(*[F.col(c) if c in silver.columns else F.lit(None).cast("string").alias(c) for c in I.SILVER_COLUMNS])
    batch = silver.unionByName(silver.where("order_id = 'A'").withColumn("order_id", F.lit("B"))).selectExpr(
        "*", "timestamp_ntz'2026-01-01' arrived_at", "1L batch_id", "'b' source_file", "2 line_number")
    kept = I.keep_first_per_key(silver, batch)
    assert sorted((r.order_id or "", r.region) for r in kept.collect()) == [("", "West"), ("A", "East"), ("B", "East")]
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Union") < plan.index("Aggregate")  # only batch rows are grouped


def test_a_stored_load_writes_only_the_orders_that_the_batches_add(spark, tmp_path):
    order = ("order_id string, order_date date, customer_id string, product_id string, quantity int, "
             "unit_price decimal(18,2), order_amount decimal(18,2), order_status string")
    store = TableStore(spark, str(tmp_path))
    values = (None, "C", "P", 1, None, None, "Shipped")
    loaded = [("a", *values, "East"), ("b", *values, "East")]
    silver = store.write(retail.SILVER_ORDERS, spark.createDataFrame(loaded, order + ", region string"))
    keys = silver.select("order_id")
    arrived = [(1, dt.datetime(2026, 1, 1), key, *values, "f", line) for line, key in enumerate("bcc")]
    batches = spark.createDataFrame(arrived, f"batch_id long, arrived_at timestamp, {order}, source_file string, line_number int")
    customers = spark.createDataFrame([("C", "East")], "customer_id string, region string")
    products = spark.createDataFrame([("P",)], "product_id string")
    for added in (["c"], []):
        silver = I.add_batches_to_store(store, silver, keys, batches, customers, products)
        assert sorted(r.order_id for r in silver.collect()) == ["a", "b", "c"]
        newest = store.versions(retail.SILVER_ORDERS)[-1]
        written = spark.read.parquet(f"{tmp_path}/{retail.SILVER_ORDERS}/a{newest}")
        assert [r.order_id for r in written.collect()] == added
