"""Row history of the warehouse and changes to both stores: landed tables against SQL, made-up rows against a replay."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from conftest import assert_same_bag, bag

from lakecheck.plans import both_stores, order_history, retail
from lakecheck.sources.store import TableStore

ORDER = ("order_id string, order_date date, customer_id string, product_id string, quantity int, "
         "unit_price decimal(18,2), order_amount decimal(18,2), order_status string")
CHANGE = "change_id long, changed_at timestamp_ntz, operation_type string, " + ORDER


def order(key, amount="4.00", status="Shipped"):
    return (key, date(2025, 5, 1), "C", "P", 2, Decimal("2.00"), amount and Decimal(amount), status)


# Invented orders and changes: repeated and missing ids, updates before and after an insert, unknown tags.
HELD = [order("twice"), order("twice", "5.00"), order("once"), order("quiet")]
CHANGES = [
    ("UPDATE", order("twice", "6.00")), ("INSERT", order("once", "9.00")), ("UPDATE", order("new", "1.00")),
    ("INSERT", order("new", "2.00")), ("INSERT", order("new", "3.00")), ("UPDATE", order("new", None)),
    ("INSERT", order(None, "7.00")), ("UPDATE", order(None, "8.00")), ("INSERT", order(None, "7.00")),
    ("update", order("quiet", "0.00")), ("UPDATE", order("once")), ("UPDATE", order("twice", "6.00")), ("UPDATE", order("gone")),
]


def moment(number):
    return datetime(2026, 1, 1, number)


@pytest.fixture(scope="module")
def changes(spark):
    rows = [(i, moment(i), tag, *row) for i, (tag, row) in enumerate(CHANGES)]
    return spark.createDataFrame(rows[::-1], CHANGE)


def replay(last):
    """The store after the changes up to number ``last``, one at a time."""
    store = list(HELD)
    for tag, row in CHANGES[: last + 1]:
        hits = [i for i, held in enumerate(store) if row[0] is not None and held[0] == row[0]]
        if tag == "UPDATE":
            for i in hits:
                store[i] = row
        elif tag == "INSERT" and not hits:
            store.append(row)
    return bag(store)


def test_store_at_any_moment_equals_a_replay(spark, changes):
    history = order_history.order_versions(spark.createDataFrame(HELD, ORDER), changes).cache()
    for number in range(len(CHANGES)):
        assert bag(order_history.store_at(history, moment(number)).collect()) == replay(number), number
    assert bag(order_history.store_at(history).collect()) == replay(len(CHANGES))
    assert [r.version_no for r in history.where("order_id = 'twice'").orderBy("version_no").collect()] == [1, 1, 2, 2, 3, 3]


def test_versions_equal_the_sql(spark, duck, sf_dir):
    assert_same_bag(order_history.order_versions_job(spark, sf_dir), duck, order_history.ORDER_VERSIONS_SQL)


def test_changed_orders_by_hand(spark, changes):
    store = TableStore.for_job(spark, "changed_by_hand")
    customers = spark.createDataFrame([("C", "East")], "customer_id string, region string")
    silver = spark.createDataFrame([order("once"), order("twice")], ORDER)
    got = both_stores.change_both_stores(silver, spark.createDataFrame(HELD, ORDER), changes, customers, store)
    four, six = Decimal("4.00"), Decimal("6.00")
    assert bag(got.select("order_id", "lake_rows", "warehouse_rows", "lake_total", "warehouse_total", "aligned").collect()) == bag([
        ("once", 2, 1, Decimal("13.00"), four, False),    # the plain insert does not look for the id
        ("twice", 1, 2, six, Decimal("12.00"), False),
        ("new", 2, 2, Decimal("5.00"), Decimal("5.00"), True),
        (None, 2, 2, Decimal("14.00"), Decimal("14.00"), True),
        ("gone", 0, 0, None, None, True)])
    assert store.read(both_stores.CHANGED_TOTALS).first()[:2] == (7, 8)
    assert store.read(both_stores.CHANGED_REGIONS).first().region == "East"
    assert store.versions(retail.SILVER_ORDERS) == store.versions(both_stores.WAREHOUSE) == [0, 1]


def test_changed_orders_equal_the_sql(spark, duck, sf_dir):
    got = both_stores.change_both_stores_job(spark, sf_dir)
    assert got.columns == ["order_id", "lake_rows", "warehouse_rows", "lake_total", "warehouse_total", "aligned"]
    assert_same_bag(got, duck, both_stores.CHANGED_ORDERS_SQL)
