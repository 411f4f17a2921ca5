"""Merge, update, history and data checks on small made-up tables, including odd rows."""

from __future__ import annotations

import datetime as dt
import re
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from lakecheck.operators import keys
from lakecheck.operators.changes import change_history, diff_snapshots, key_changes, merge_changes, update_where
from lakecheck.operators.checks import domain_violations, duplicate_keys, orphan_keys, rule_breaks
from lakecheck.operators.reconcile import bag_difference, reconcile_groups
from lakecheck.plans.warehouse import apply_merge, apply_update_then_insert

ORDER = (
    "order_id string, order_date date, customer_id string, product_id string, quantity int, "
    "unit_price decimal(18,2), order_amount decimal(18,2), order_status string"
)
CHANGE = "change_id bigint, operation_type string, " + ORDER
DAY = dt.date(2025, 1, 1)


def _order(oid, qty, status="Shipped"):
    return (oid, DAY, "C1", "P1", qty, Decimal("1.00"), Decimal(qty), status)


def test_merge_cases(spark):
    target = spark.createDataFrame([_order("A", 1), _order("B", 1), _order("B", 1), _order("D", 1)], ORDER)
    changes = spark.createDataFrame(
        [
            (1, "UPDATE", *_order("A", 5)),            # matched update
            (2, "UPDATE", *_order("A", 7)),            # a later update of the same key wins
            (3, "INSERT", *_order("B", 9)),            # matched insert: nothing
            (4, "UPDATE", *_order("Z", 9)),            # unmatched update: nothing
            (5, "INSERT", *_order("N", 2)),            # unmatched insert: added
            (6, "INSERT", *_order("N", 2)),            # repeated unmatched insert: added again
            (7, "INSERT", *_order(None, 3)),           # NULL key never matches: added
            (8, "UPDATE", *_order(None, 3)),           # NULL key update: nothing
            (9, "UPDATE", "D", DAY, "C1", "P1", None, None, None, None),  # update to NULL values
            (10, "update", *_order("B", 4)),           # tag in other case: nothing
        ],
        CHANGE,
    )
    merged = apply_merge(target, changes)
    got = sorted(((r.order_id, r.quantity) for r in merged.collect()), key=repr)
    assert got == sorted([("A", 7), ("B", 1), ("B", 1), ("D", None), ("N", 2), ("N", 2), (None, 3)], key=repr)
    updated, inserted = apply_update_then_insert(target, changes)
    assert inserted.count() == merged.count() + 1  # the matched INSERT is appended by the plain insert


def test_update_reads_the_old_row(spark):
    df = spark.createDataFrame([(1, 2), (3, 4)], "a int, b int")
    out = update_where(df, F.col("a") == 1, {"a": F.col("b"), "b": F.col("a")}).collect()
    assert sorted(tuple(r) for r in out) == [(2, 1), (3, 4)]


def test_history_and_diff(spark):
    v0 = spark.createDataFrame([_order("A", 1), _order("B", 1)], ORDER)
    v1 = spark.createDataFrame([_order("A", 2), _order("B", 1), _order("C", 1)], ORDER)
    v2 = spark.createDataFrame([_order("A", 2), _order("C", 1), _order("C", 1)], ORDER)
    hist = {r.version: r for r in change_history([(0, "WRITE", v0), (1, "UPDATE", v1), (2, "MERGE", v2)],
                                                 ["order_id"]).collect()}
    assert (hist[0].keys_inserted, hist[0].row_count) == (2, 2)
    assert (hist[1].keys_inserted, hist[1].keys_updated, hist[1].keys_removed) == (1, 1, 0)
    assert (hist[2].keys_inserted, hist[2].keys_updated, hist[2].keys_removed) == (0, 1, 1)
    diff = {r.order_id: r for r in diff_snapshots(v1, v2, ["order_id"], ["quantity"]).collect()}
    assert diff["B"].change_kind == "removed" and diff["C"].new_rows == 2 and diff["C"].new_quantity == 1


def test_checks_pass_on_clean_rows_and_fail_on_seeded_defects(spark):
    clean = spark.createDataFrame([("O1", "C1", "Shipped"), ("O2", "C2", "Cancelled")], "o string, c string, s string")
    dims = spark.createDataFrame([("C1",), ("C2",)], "c string")
    assert duplicate_keys(clean, "t", F.col("o")).count() == 0
    assert orphan_keys(clean, F.col("c"), dims, "c").count() == 0
    assert domain_violations(clean, "t", "s", ["Shipped", "Cancelled"]).count() == 0
    # made-up defects: a repeated key, an orphan customer, a NULL and a misspelt status
    dirty = clean.union(spark.createDataFrame([("O1", "C9", None), ("O3", "C1", "shipped")], clean.schema))
    assert [tuple(r) for r in duplicate_keys(dirty, "t", F.col("o")).collect()] == [("t", "O1", 2)]
    assert [r.key_value for r in orphan_keys(dirty, F.col("c"), dims, "c").collect()] == ["C9"]
    assert sorted(r.value or "" for r in domain_violations(dirty, "t", "s", ["Shipped", "Cancelled"]).collect()) == [
        "",
        "shipped",
    ]
    assert rule_breaks(dirty, F.col("s") == "Shipped").count() == 3


def test_bag_difference_and_null_groups(spark):
    a = spark.createDataFrame([("x", 1), ("x", 1), (None, 2)], "g string, n int")
    b = spark.createDataFrame([("x", 1), (None, 2), ("y", 3)], "g string, n int")
    diff = sorted(tuple(r) for r in bag_difference(a, b, "left_only", "right_only").collect())
    assert diff == [("left_only", "x", 1), ("right_only", "y", 3)]
    left = spark.createDataFrame([(None, Decimal("1.00")), ("x", Decimal("2.00"))], "g string, amount decimal(18,2)")
    right = spark.createDataFrame([(None, Decimal("1.00"))], "g string, amount decimal(18,2)")
    rows = {r.g: r for r in reconcile_groups(left, right, "g", "amount", "l", "r").collect()}
    assert rows[None].count_difference == 0 and rows["x"].r_count is None and rows["x"].count_difference == 1


def test_feed_checks_see_added_and_removed_columns(spark, tiny_dir):
    from lakecheck.plans import quality as Q

    folder = tempfile.mkdtemp(prefix="changed-feed-")
    for name in ("order_feed", "customer_feed", "product_feed", "column_contracts"):
        df = spark.read.parquet(f"{tiny_dir}/{name}.parquet")
        if name == "customer_feed":
            df = df.drop("customer_type").withColumn("loyalty_tier", F.lit(" "))  # a made-up column
        df.write.parquet(f"{folder}/{name}.parquet")
    customers = spark.read.parquet(f"{folder}/customer_feed.parquet").count()
    presence = {r.column_name.lower().replace("_", ""): r.presence for r in Q.check_schema_job(spark, folder).collect()
                if r.table_name == "customers"}
    assert presence["customertype"] == "missing" and presence["loyaltytier"] == "unexpected"
    assert presence["customerid"] == "ok"
    found = {r.column_name: tuple(r)[2:] for r in Q.check_completeness_job(spark, folder).collect()
             if r.table_name == "customer_feed"}
    assert found["loyalty_tier"] == (customers, 0, customers) and "customer_type" not in found


def test_merge_neither_copies_the_changes_to_every_task_nor_sorts_the_target(spark):
    target = spark.createDataFrame([("A", 1), ("A", 2), ("B", 3), (None, 4)], "k string, v int")
    changes = spark.createDataFrame(
        [("A", 7, "U", 1), ("A", None, "U", 2), ("B", 8, "I", 3), ("C", 9, "I", 4), ("C", 9, "I", 5), (None, 5, "I", 6), (None, 6, "U", 7)],
        "k string, v int, tag string, n int")
    merged = merge_changes(target, changes, ["k"], F.col("tag") == "U", F.col("tag") == "I", [F.col("n")])
    rows = sorted((tuple(r) for r in merged.collect()), key=repr)
    assert rows == sorted([("A", None), ("A", None), ("B", 3), (None, 4), ("C", 9), ("C", 9), (None, 5)], key=repr)
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ShuffledHashJoin") >= 3
    assert "BroadcastHashJoin" not in plan and "SortMergeJoin" not in plan


def _numbered_orders(spark, count):
    return spark.createDataFrame([_order(f"O{i}", i) for i in range(count)], ORDER)


def test_merge_of_a_larger_table_uses_more_tasks(spark, monkeypatch):
    target = _numbered_orders(spark, 60)
    changes = spark.createDataFrame(
        [(i, "UPDATE" if i < 60 else "INSERT", *_order(f"O{i}", i + 1)) for i in range(50, 70)], CHANGE)
    monkeypatch.setattr(keys, "ROWS_PER_TASK", 4)
    merged = apply_merge(target, changes)
    assert merged.rdd.getNumPartitions() >= 80 // 4
    assert {r.order_id: r.quantity for r in merged.collect()} == {f"O{i}": i + (i >= 50) for i in range(70)}


def test_comparison_of_larger_versions_uses_more_tasks(spark, monkeypatch):
    before, after = _numbered_orders(spark, 50), _numbered_orders(spark, 54)
    monkeypatch.setattr(keys, "ROWS_PER_TASK", 4)
    compared = key_changes(before, after, ["order_id"])
    assert compared.rdd.getNumPartitions() >= 104 // 4
    assert sorted(r.order_id for r in compared.where("changed").collect()) == ["O50", "O51", "O52", "O53"]


def test_history_of_a_larger_first_version_uses_more_tasks(spark, monkeypatch, capsys):
    monkeypatch.setattr(keys, "ROWS_PER_TASK", 4)
    history = change_history([(0, "WRITE", _numbered_orders(spark, 50))], ["order_id"])
    history.explain()
    assert re.search(r"hashpartitioning\(order_id#\d+, 13\)", capsys.readouterr().out)
    assert [tuple(r) for r in history.collect()] == [(0, "WRITE", 50, 50, 0, 0)]
