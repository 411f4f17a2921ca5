"""Small made-up scenarios with known figures that the jobs must reproduce exactly.

Identifiers and values are invented; each scenario is one step of the retail
flow with results worked out by hand: per-region and per-status counts and totals,
the outcome of a dirty full load and an incremental batch, a merge that makes
a snapshot stale, report measures under roles, and failed runs with their reruns.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from lakecheck.plans import incremental as I
from lakecheck.plans import layered as L
from lakecheck.plans import reporting as R
from lakecheck.plans import retail
from lakecheck.plans import run_history as H
from lakecheck.plans import warehouse as W
from lakecheck.operators.reconcile import bag_difference

STORE = (
    "order_id string, order_date date, customer_id string, product_id string, quantity int, "
    "unit_price decimal(18,2), order_amount decimal(18,2), order_status string"
)
DIM = "customer_id string, customer_name string, region string, customer_type string, is_active string"
DAY = dt.date(2025, 3, 1)


def _store(spark, rows):
    """rows: (order id, customer, status, amount) with quantity 1 and unit price = amount."""
    return spark.createDataFrame(
        [(o, DAY, c, "PX1", 1, Decimal(a), Decimal(a), s) for o, c, s, a in rows], STORE
    )


def _customers(spark, regions):
    return spark.createDataFrame([(c, f"Shop {c}", r, "SMB", "Y") for c, r in regions.items()], DIM)


def _summary(df, key):
    return {r[key]: (r["order_count"], r["total_order_amount"]) for r in df.collect()}


def test_nursery_summaries(spark):
    """A plant nursery: nobody buys in the north, and one order is of a customer who is not on file."""
    regions = {"oak": "East", "elm": "East", "fir": "West", "yew": "South", "ash": "North"}
    orders = _store(spark, [
        ("n1", "oak", "Shipped", "12.40"), ("n2", "oak", "Shipped", "7.60"), ("n3", "elm", "Cancelled", "31.05"),
        ("n4", "fir", "Shipped", "0.99"), ("n5", "fir", "Processing", "104.01"), ("n6", "yew", "Processing", "55.55"),
        ("n7", "ivy", "Shipped", "3.00"),
    ])
    assert _summary(W.region_summary(orders, _customers(spark, regions)), "region") == {
        "East": (3, Decimal("51.05")), "West": (2, Decimal("105.00")), "South": (1, Decimal("55.55"))}
    assert _summary(W.status_summary(orders), "order_status") == {
        "Shipped": (4, Decimal("23.99")), "Cancelled": (1, Decimal("31.05")), "Processing": (2, Decimal("159.56"))}
    kpis = W.order_kpis(orders).collect()[0]  # 214.60 / 7 = 30.657...
    assert tuple(kpis) == (7, Decimal("214.60"), Decimal("30.66"))


FEED = "customer_id string, customer_name string, region string, customer_type string, is_active string, " \
       "source_file string, line_number int"
PFEED = "product_id string, product_name string, category string, standard_price string, is_active string, " \
        "source_file string, line_number int"
OFEED = "order_id string, order_date string, customer_id string, product_id string, quantity string, " \
        "unit_price string, order_amount string, order_status string, source_file string, line_number int"


def _market_feeds(spark):
    """Made-up feeds of a food market: a retired supplier region, an unpriced product and six kinds of bad order lines."""
    customers = spark.createDataFrame([
        ("H-10", "Harbour Deli", "West", "SMB", "Y", "shops.csv", 2), ("H-11", "Night Stall", "lowlands", "SMB", "Y", "shops.csv", 3),
        ("H-12", "Hill Canteen", "South", "Enterprise", "Y", "shops.csv", 4),
    ], FEED)
    products = spark.createDataFrame([
        ("F-7", "Cool box", "Accessories", "12.50", "Y", "goods.csv", 2), ("F-8", "Apron", "Apparel", "8.00", "Y", "goods.csv", 3),
    ], PFEED)
    orders = spark.createDataFrame([
        ("Q5", "2024-11-30", "H-12", "F-8", "3", "8.00", "24.00", "lost", "day.csv", 2),         # status outside the list
        ("Q1", "2024-11-30", "H-10", "F-7", "4", "12.50", "50.00", "Shipped", "day.csv", 3),
        ("Q3", "2024-12-01", "H-99", "F-7", "1", "12.50", "12.50", "Shipped", "day.csv", 4),     # nobody has this key
        ("Q2", "2024-12-01", "H-12", "F-8", "5", "8.00", "40.00", "Cancelled", "day.csv", 5),
        ("Q6", "2024-12-02", "H-10", "F-0", "2", "1.00", "2.00", "Shipped", "day.csv", 6),       # no such product
        ("Q1", "2024-12-03", "H-10", "F-7", "4", "12.50", "50.00", "Shipped", "day.csv", 7),     # resent three days later
        ("Q4", "2024-12-03", None, "F-8", "1", "8.00", "8.00", "Processing", "day.csv", 8),      # customer left out
        ("Q7", "2024-12-04", "H-12", "F-7", "2", "12.50", "25.00", "Processing", "day.csv", 9),
    ], OFEED)
    return customers, products, orders


def test_market_load_and_batch(spark):
    customers, products, orders = _market_feeds(spark)
    cust, prod = L.silver_customers(customers), L.silver_products(products)
    lines = L.route_full_load(L.standardize_orders(orders), cust, prod)
    silver = L.accepted_orders(lines)
    assert _summary(L.gold_summary(silver), "region") == {"West": (1, Decimal("50.00")), "South": (2, Decimal("65.00"))}
    reasons = {r.order_id: r.rejection_reason for r in L.rejected_orders(lines).collect()}
    assert reasons == {"Q1": retail.DUPLICATE_ORDER, "Q3": retail.UNKNOWN_CUSTOMER, "Q4": retail.MISSING_CUSTOMER,
                       "Q5": retail.INVALID_STATUS, "Q6": retail.UNKNOWN_PRODUCT}
    arrived = dt.datetime(2024, 12, 9, 4)
    batch = spark.createDataFrame([
        (7, arrived, "Q2", "2024-12-01", "H-12", "F-8", "5", "8.00", "40.00", "Cancelled", "late.csv", 2),  # sent before
        (7, arrived, "Q9", "2024-12-08", "H-12", "F-7", "6", "12.50", "75.00", "Shipped", "late.csv", 3),
        (7, arrived, "Q8", "2024-12-08", "H-77", "F-7", "1", "12.50", "12.50", "Shipped", "late.csv", 4),
    ], "batch_id bigint, arrived_at timestamp_ntz, " + OFEED)
    after, rejected = I.apply_batches_rerun_safe(silver, L.distinct_order_keys(orders), I.standardize_batches(batch), cust, prod)
    assert _summary(L.gold_summary(after), "region") == {"West": (1, Decimal("50.00")), "South": (3, Decimal("140.00"))}
    assert {r.order_id: r.rejection_reason for r in rejected.collect()} == {
        "Q2": retail.DUPLICATE_REPLAY, "Q8": retail.UNKNOWN_CUSTOMER}


def test_workshop_merge_makes_the_snapshot_stale(spark):
    """A repair workshop: one order is stored twice, one change is revised, and two changes match nothing."""
    customers = _customers(spark, {"rim": "East", "hub": "West", "cog": "South"})
    base = _store(spark, [("w1", "rim", "Processing", "10.00"), ("w1", "rim", "Processing", "10.00"),
                          ("w2", "hub", "Shipped", "20.50"), ("w3", "hub", "Shipped", "4.25")])
    snapshot = W.region_summary(base, customers)
    assert _summary(snapshot, "region") == {"East": (2, Decimal("20.00")), "West": (2, Decimal("24.75"))}

    def change(number, tag, order, customer, amount):
        return (number, tag, order, DAY, customer, "PX1", 1, Decimal(amount), Decimal(amount), "Shipped")

    changes = spark.createDataFrame([
        change(1, "UPDATE", "w1", "rim", "11.50"), change(4, "UPDATE", "w1", "rim", "12.00"),  # the later one counts
        change(2, "INSERT", "w2", "hub", "99.00"),                                             # exists already
        change(3, "INSERT", "w4", "cog", "8.80"), change(5, "UPDATE", "w9", "cog", "1.00"),    # w9 does not exist
    ], "change_id bigint, operation_type string, " + STORE)
    after = W.apply_merge(base, changes)
    now = W.region_summary(after, customers)
    assert _summary(now, "region") == {
        "East": (2, Decimal("24.00")), "West": (2, Decimal("24.75")), "South": (1, Decimal("8.80"))}
    stale = bag_difference(snapshot, now, "stored_only", "recomputed_only")
    assert stale.count() == 3  # East as it was and as it is, and the new South
    assert {r.order_id: r.change_kind for r in W.merge_diff(base, after).collect()} == {"w1": "updated", "w4": "inserted"}


def test_library_measures_and_roles(spark):
    """A lending library: one role sees two regions, and half of all fees are of readers who are not on file."""
    customers = _customers(spark, {"ada": "North", "bo": "East", "cy": "West"})
    fact = _store(spark, [("f1", "ada", "Shipped", "3.10"), ("f2", "ada", "Shipped", "6.20"), ("f3", "bo", "Shipped", "40.00"),
                          ("f4", "cy", "Shipped", "0.70"), ("f5", "who", "Shipped", "50.00")])
    assert tuple(R.kpi_cards(fact).collect()[0]) == (Decimal("100.00"), 5, Decimal("20.00"))
    roles = spark.createDataFrame([("coast", "East"), ("coast", "West"), ("hills", "North")], "role_name string, region string")
    totals = {r.role_name: (r.order_count, r.total_sales, r.average_order_value)
              for r in R.role_report(fact, customers, roles).where("row_kind = 'total'").collect()}
    assert totals == {"coast": (2, Decimal("40.70"), Decimal("20.35")), "hills": (2, Decimal("9.30"), Decimal("4.65")),
                      None: (5, Decimal("100.00"), Decimal("20.00"))}
    assert all(r.forbidden_rows == 0 for r in R.role_isolation(fact, customers, roles).collect())


LOG = (
    "record_id bigint, run_id bigint, pipeline_name string, activity_name string, attempt int, status string, "
    "started_at timestamp_ntz, ended_at timestamp_ntz, duration_seconds double, message string, "
    "logged_at timestamp_ntz"
)


def test_two_failed_runs_then_recovery(spark):
    """A made-up run log: a run fails at its second step, the next at its last one, and the third gets through."""
    midnight = dt.datetime(2026, 2, 10)
    steps = [("fetch", 4.25), ("sort", 61.5), ("send", 0.5)]
    rows = []
    for run, (hour, good) in {7: (1, 1), 8: (3, 2), 9: (4, 3)}.items():
        for number, (name, seconds) in enumerate(steps[: good + 1]):
            begin = midnight + dt.timedelta(hours=hour, minutes=2 * number)
            end = begin + dt.timedelta(seconds=seconds)
            failed = number == good
            rows.append((len(rows), run, "nightly", name, 1, "Failed" if failed else "Succeeded", begin, end, seconds,
                         f"{name} gave up" if failed else None, end))
    log = spark.createDataFrame(rows, LOG)
    summary = H.run_summary(log)
    assert {r.run_id: r.run_status for r in summary.collect()} == {7: "Failed", 8: "Failed", 9: "Succeeded"}
    assert {r.run_id: (r.next_run_id, r.recovered) for r in H.compare_reruns(summary).collect()} == {7: (8, False), 8: (9, True)}
    failures = {r.run_id: (r.failed_activity, r.message, r.completed_before) for r in H.failure_pattern(log).collect()}
    assert failures == {7: ("sort", "sort gave up", ["fetch"]), 8: ("send", "send gave up", ["fetch", "sort"])}
    durations = {r.run_id: (r.difference_seconds, r.slow_longer)
                 for r in H.compare_durations(log, "nightly", "fetch", "sort").collect()}
    assert durations[8] == durations[9] == (57.25, True)
