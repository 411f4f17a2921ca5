"""Monthly sales and the order listing: landed tables against SQL, made-up rows by hand."""

from __future__ import annotations

import csv
from datetime import date
from decimal import Decimal
from pathlib import Path

from conftest import assert_same_bag, bag

from lakecheck.plans import sales_report
from lakecheck.session import job_folder

ORDER = ("order_id string, order_date date, customer_id string, product_id string, quantity int, "
         "unit_price decimal(18,2), order_amount decimal(18,2), order_status string, region string")


def order(key, day, customer="C", product="P", amount="4.00", region="East", status="Shipped"):
    return (key, day, customer, product, 2, Decimal("2.00"), amount and Decimal(amount), status, region)


def test_monthly_sales_equal_the_sql(spark, duck, sf_dir):
    assert_same_bag(sales_report.monthly_sales_report_job(spark, sf_dir), duck, sales_report.MONTHLY_SALES_SQL)


def test_monthly_sales_by_hand(spark):
    products = spark.createDataFrame([("P", "Bikes"), ("Q", "bikes")], "product_id string, category string")
    may, june = date(2025, 5, 31), date(2025, 6, 1)
    orders = [order("a", may), order("b", may, product="Q", amount="0.01"), order("c", june, "D", amount=None), order("d", None)]
    got = bag(sales_report.monthly_sales(spark.createDataFrame(orders, ORDER), products).collect())
    first, two, four, east = date(2025, 5, 1), Decimal("2.01"), Decimal("4.00"), "East"
    assert got == bag([
        ("total", None, None, None, 4, 2, Decimal("8.01"), Decimal("2.00")),
        ("month", first, None, None, 2, 1, Decimal("4.01"), two), ("region", first, east, None, 2, 1, Decimal("4.01"), two),
        ("category", first, east, "Bikes", 1, 1, four, four),
        ("category", first, east, "bikes", 1, 1, Decimal("0.01"), Decimal("0.01")),
        ("month", june, None, None, 1, 1, None, None), ("region", june, east, None, 1, 1, None, None),
        ("category", june, east, "Bikes", 1, 1, None, None),
        ("month", None, None, None, 1, 1, four, four), ("region", None, east, None, 1, 1, four, four),
        ("category", None, east, "Bikes", 1, 1, four, four)])
    nothing = sales_report.monthly_sales(spark.createDataFrame([], ORDER), products).collect()
    assert [tuple(r) for r in nothing] == [("total", None, None, None, 0, 0, None, None)]


def test_listing_equals_the_sql(spark, duck, sf_dir):
    assert_same_bag(sales_report.order_listing_job(spark, sf_dir), duck, sales_report.ORDER_LISTING_SQL)


def test_listing_files_keep_order_and_texts(spark, monkeypatch):
    monkeypatch.setattr(sales_report, "LINES_PER_BLOCK", 3)
    day = date(2025, 5, 1)
    # Invented texts that are hard to keep in a CSV file.
    texts = ["", " padded ", 'say "hi", ok', '"', "two\nlines", "back\\slash", "\\", "a\r\nb", "a\rb", "#", "\\N", "null", "é ", ","]
    orders = [order(None, day, amount=None, status=None), *[order(f"k{i:02d}", day, t, amount="1.50", status=t) for i, t in enumerate(texts)],
              order("K", day), order("\U0001f600", day), order("￮", day)]
    listing = sales_report.numbered_listing(spark.createDataFrame(orders, ORDER).repartition(4))
    path = job_folder(spark, "listing_files") + "/csv"
    got = sales_report.write_listing(listing, path).orderBy("position").collect()
    want = sorted(orders, key=lambda r: (r[0] is not None, r[0] or ""))
    for line, order_row in zip(got, want, strict=True):
        assert tuple(line)[1:9] == order_row[:8]
    assert [r.position for r in got] == list(range(1, len(orders) + 1))
    totals = [sum(r[6] or 0 for r in want[: i + 1]) for i in range(len(want))]
    assert [r.running_total for r in got] == totals
    positions = []
    for file in sorted(Path(path.removeprefix("file:")).glob("part-*")):
        with open(file, newline="", encoding="utf-8") as lines:
            positions += [int(row["position"]) for row in csv.DictReader(lines)]
    assert positions == list(range(1, len(orders) + 1))
