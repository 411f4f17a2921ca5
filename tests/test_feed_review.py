"""Causes of rejections and shapes of values: landed tables against SQL, made-up rows by hand."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from conftest import assert_same_bag, bag
from pyspark.sql import functions as F

from lakecheck.operators import keys
from lakecheck.plans import feed_review, layered, retail

ORDER = ("order_id string, order_date date, customer_id string, product_id string, quantity int, "
         "unit_price decimal(18,2), order_amount decimal(18,2), order_status string, source_file string, line_number int")


def order(line, key, customer="C", product="P", status="Shipped", amount="4.00"):
    return (key, date(2025, 5, 1), customer, product, 2, Decimal("2.00"), amount and Decimal(amount), status, "orders", line)


def test_causes_equal_the_sql(spark, duck, sf_dir):
    causes = feed_review.rejection_root_causes_job(spark, sf_dir).cache()
    assert_same_bag(causes, duck, feed_review.REJECTION_CAUSES_SQL)
    others = layered.rejection_counts_job(spark, sf_dir).where(F.col("rejection_reason") != retail.DUPLICATE_ORDER)
    assert causes.agg(F.sum("rejected_rows")).first()[0] == others.agg(F.sum("row_count")).first()[0]


def test_causes_by_hand(spark):
    place = ", source_file string, line_number int"
    customers = spark.createDataFrame(
        [("C", "East", "c1", 2), (" D ", "East", "c1", 3), ("D", "", "c2", 2)], "customer_id string, region string" + place)
    products = spark.createDataFrame([("P", "c1", 2)], "product_id string" + place)
    orders = [
        order(2, "a", "D"), order(2, "a", "D"), order(3, "a", "D"),      # landed twice, and again on a later line
        order(4, "b", "D", status="lost"),                              # two faults: not recoverable by one
        order(5, "c", None), order(6, "d", "", amount=None), order(7, "e", product="X"), order(8, "f", status=None),
        order(9, "g", status=""), order(10, "h"), order(11, "h", status=""),
    ]
    lines = layered.judged_lines(spark.createDataFrame(orders, ORDER), customers.where("region <> '' and customer_id = 'C'"), products)
    four = Decimal("4.00")
    assert bag(feed_review.rejection_causes(lines, customers, products).collect()) == bag([
        (retail.UNKNOWN_CUSTOMER, "D", 4, 1, four, "c2", 2), (retail.MISSING_CUSTOMER, None, 2, 2, four, None, None),
        (retail.UNKNOWN_PRODUCT, "X", 1, 1, four, None, None), (retail.INVALID_STATUS, None, 1, 1, four, None, None),
        (retail.INVALID_STATUS, "", 2, 1, four, None, None)])


def test_profile_equals_the_sql(spark, duck, sf_dir):
    assert_same_bag(feed_review.profile_feeds_job(spark, sf_dir), duck, feed_review.PROFILE_SQL)


def test_patterns_by_hand(spark):
    shapes = {"2025-1-05": "9999-9-99", " Shipped": " Aa", "": "", "éa日本B\U0001f600\n": "UaUAU\n", "U9é": "A9U", None: None}
    rows = spark.createDataFrame([(text,) for text in shapes], "text string")
    assert {r.text: r.shape for r in rows.select("text", feed_review.value_pattern(F.col("text")).alias("shape")).collect()} == shapes


def test_profile_of_a_larger_table_uses_more_tasks(spark, monkeypatch):
    table = spark.range(300).selectExpr("if(id % 7 = 0, null, concat('A', id % 120)) code")
    want = bag(feed_review.profile_texts({"t": table}).collect())
    monkeypatch.setattr(keys, "ROWS_PER_TASK", 10)
    dealt = feed_review.profile_texts({"t": table})
    assert bag(dealt.collect()) == want
    assert ", 31), REPARTITION_BY_NUM" in dealt._jdf.queryExecution().executedPlan().toString()
