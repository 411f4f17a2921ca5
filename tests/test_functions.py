"""Parsing and money rules on made-up values, including the odd ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from lakecheck.functions import average_amount, flag_to_boolean, parse_int, parse_money, strict_date, trim_spaces


def test_parsing_rules(spark):
    values = [" 12 ", "+3", "-4", "3.0", "two", "99999999999", "\t7\t", None, "", "1,200.00", "$5.00", "12.5", "12.345",
              "5."]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = {r.v: (r.i, r.m) for r in df.select("v", parse_int("v").alias("i"), parse_money("v").alias("m")).collect()}
    assert got[" 12 "] == (12, Decimal("12.00"))
    assert got["+3"] == (3, Decimal("3.00")) and got["-4"] == (-4, Decimal("-4.00"))
    assert got["3.0"] == (None, Decimal("3.00"))
    assert got["two"] == (None, None) and got["99999999999"][0] is None
    assert got["\t7\t"] == (7, Decimal("7.00"))
    assert got[None] == (None, None) and got[""] == (None, None)
    assert got["1,200.00"] == (None, None) and got["$5.00"] == (None, None)
    assert got["12.345"] == (None, None) and got["12.5"] == (None, Decimal("12.50"))


def test_strict_dates(spark):
    values = ["2025-01-05", " 2025-01-05", "2025-1-5", "05/01/2025", "2025-02-30", "2024-02-29", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = {r.v: r.d for r in df.select("v", strict_date("v").alias("d")).collect()}
    assert got["2025-01-05"] == dt.date(2025, 1, 5) and got["2024-02-29"] == dt.date(2024, 2, 29)
    assert all(got[v] is None for v in [" 2025-01-05", "2025-1-5", "05/01/2025", "2025-02-30", None])


def test_trim_keeps_tabs_and_nbsp(spark):
    df = spark.createDataFrame([(" North ",), ("North ",), ("\tEast",), ("   ",)], "v string")
    got = [r.t for r in df.select(trim_spaces("v").alias("t")).collect()]
    assert got == ["North", "North ", "\tEast", ""]


def test_flags_and_half_up_average(spark):
    df = spark.createDataFrame([("Y",), ("y",), (None,), (" Y",)], "v string")
    assert [r.b for r in df.select(flag_to_boolean("v").alias("b")).collect()] == [True, False, False, False]
    amounts = spark.createDataFrame([(Decimal("0.01"),), (Decimal("0.00"),), (None,)], "a decimal(18,2)")
    assert amounts.agg(average_amount("a").alias("avg")).collect()[0].avg == Decimal("0.01")
    empty = amounts.where(F.lit(False))
    assert empty.agg(average_amount("a").alias("avg")).collect()[0].avg is None


def test_strict_date_rejects_trailing_line_end(spark):
    from lakecheck.functions.parse import strict_date

    # made-up values
    rows = spark.createDataFrame([("2025-01-05\n",), ("2025-01-05",)], "d string").select(strict_date("d").alias("d")).collect()
    assert [r.d is None for r in rows] == [True, False]
