"""Lost orders and the synchronised warehouse: the landed tables against SQL, and made-up rows by hand."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from conftest import assert_same_bag, duck_views

from lakecheck.plans import incremental, retail, store_sync
from lakecheck.plans.layered import silver_orders_job
from lakecheck.plans.recovery import LOST_ORDERS_SQL, lost_order_recovery_job, lost_orders
from lakecheck.plans.warehouse import read_store
from lakecheck.sources.store import TableStore

ORDER = ("order_id string, order_date date, customer_id string, product_id string, quantity int, "
         "unit_price decimal(18,2), order_amount decimal(18,2), order_status string")
PLACE = ", source_file string, line_number int"


def order(key, day=1, customer="C", product="P", amount="4.00", status="Shipped"):
    return (key, date(2025, 5, day), customer, product, 2, Decimal("2.00"), amount and Decimal(amount), status)


def test_lost_orders_equal_the_sql(spark, duck, sf_dir):
    assert_same_bag(lost_order_recovery_job(spark, sf_dir), duck, LOST_ORDERS_SQL)


def test_lost_orders_are_not_in_silver(spark, sf_dir):
    lost = lost_order_recovery_job(spark, sf_dir).cache()
    assert lost.count() > 10
    silver = incremental.incremental_rerun_safe_job(spark, sf_dir).select("order_id")
    assert lost.join(silver, lost.order_id.eqNullSafe(silver.order_id), "left_semi").count() == 0
    assert lost.where("original_reason is null or original_reason = 'Duplicate OrderID'").count() == 0


def test_first_valid_copy_is_recovered(spark):
    feed = [
        (*order("A", 1, customer="nobody"), "f1", 2), (*order("A", 3), "f1", 9), (*order("A", 2, amount="6.00"), "f1", 5),
        (*order("B", 1, status="lost"), "f1", 3),
        (*order("D", 1), "f1", 4), (*order("D", 2, customer=""), "f1", 6),  # the original is valid
        (*order("E", 1, customer=None), "f1", 7),                          # no valid copy
        (*order(None, 1, product="none"), "f1", 8),
    ]
    first, second = datetime(2025, 6, 1), datetime(2025, 6, 2)
    batches = [
        (2, second, *order("B", 8), "b2", 2), (1, first, *order("B", 9), "b1", 7), (1, first, *order("B", 7), "b1", 8),
        (1, first, *order("G", 1), "b1", 2),     # new in a batch: accepted there
        (1, first, *order(None, 1), "b1", 3),    # a NULL id is never a replay: accepted there
        (1, first, *order("E", 1, status="?"), "b1", 4),
    ]
    customers = spark.createDataFrame([("C", "East")], "customer_id string, region string")
    products = spark.createDataFrame([("P",)], "product_id string")
    args = (spark.createDataFrame(batches + batches[:3], "batch_id long, arrived_at timestamp_ntz, " + ORDER + PLACE),
            customers, products)
    got = lost_orders(spark.createDataFrame(feed + feed[:3], ORDER + PLACE), *args).collect()
    assert {(r.order_id, r.order_date.day, r.order_amount, r.region, r.found_in, r.original_reason) for r in got} == {
        ("A", 2, Decimal("6.00"), "East", "order_feed", retail.UNKNOWN_CUSTOMER),
        ("B", 9, Decimal("4.00"), "East", "order_batches", retail.INVALID_STATUS)}
    assert len(got) == 2


@pytest.fixture(scope="module")
def synced(spark, sf_dir):
    store = TableStore.for_job(spark, "synced")
    return store, store_sync.warehouse_sync_job(spark, sf_dir, store)


def test_change_set_equals_the_sql(synced, duck):
    assert_same_bag(synced[1], duck, store_sync.CHANGE_SET_SQL)


def test_merged_warehouse_needs_no_more_changes(spark, sf_dir, synced):
    store, changes = synced
    merged = store.read(store_sync.WAREHOUSE)
    inserted = changes.where("operation_type = 'INSERT'").count()
    assert merged.count() == read_store(spark, sf_dir).count() + inserted
    assert merged.where(store_sync.has_null(retail.ORDER_COLUMNS)).count() == 0
    assert store_sync.warehouse_sync_job(spark, sf_dir, store).count() == 0
    quarantined = store.read(store_sync.QUARANTINE)
    silver = silver_orders_job(spark, sf_dir)
    assert quarantined.count() == silver.where(store_sync.has_null(retail.ORDER_COLUMNS)).count() > 0


def test_changes_by_hand(spark):
    silver = [order("same"), order("new"), order("other amount", amount="9.00"), order("one copy differs"), order("case")]
    held = [order("same"), order("same"), order("other amount"), order("one copy differs"),
            order("one copy differs", status="Cancelled"), order("case", status="shipped"), order("warehouse only")]
    target = spark.createDataFrame(held, ORDER)
    changes = store_sync.derive_changes(spark.createDataFrame(silver, ORDER), target, "order_id", ("UPDATE", "INSERT"))
    assert {(r.operation_type, r.order_id) for r in changes.collect()} == {
        ("INSERT", "new"), ("UPDATE", "other amount"), ("UPDATE", "one copy differs"), ("UPDATE", "case")}
    merged = [tuple(r) for r in store_sync.apply_changes(target, changes, "order_id").collect()]
    want = [order("same")] * 2 + [order("one copy differs")] * 2 + [order("other amount", amount="9.00"), order("case"),
                                                                    order("new"), order("warehouse only")]
    assert sorted(merged) == sorted(want)


def test_smallest_tables(spark, tiny_dir):
    duck = duck_views(tiny_dir)
    assert_same_bag(lost_order_recovery_job(spark, tiny_dir), duck, LOST_ORDERS_SQL)
    assert_same_bag(store_sync.warehouse_sync_job(spark, tiny_dir), duck, store_sync.CHANGE_SET_SQL)
