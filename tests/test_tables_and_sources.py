"""Catalog tables from contracts, checked inserts, snapshots, CSV landing and the versioned store."""

from __future__ import annotations

import os
import tempfile

import pytest

from lakecheck.functions import parse_int, parse_money, strict_date, trim_spaces
from lakecheck.operators.checks import ColumnContract
from lakecheck.sources import tables
from lakecheck.sources.feeds import ORDER_FEED_COLUMNS, as_text_feed, csv_scan
from lakecheck.sources.store import TableStore

CONTRACT = [
    ColumnContract("t_orders", "OrderID", 1, "string", 12, True),
    ColumnContract("t_orders", "Quantity", 2, "int", None, True),
    ColumnContract("t_orders", "OrderAmount", 3, "decimal(18,2)", None, False),
]


def test_typed_table_refuses_contract_breaks(spark):
    tables.create_typed_table(spark, "t_orders", CONTRACT)
    assert [f.dataType.simpleString() for f in spark.table("t_orders").schema] == ["string", "int", "decimal(18,2)"]
    good = spark.createDataFrame([("SO1", 2, "3.50")], "a string, b int, c string")
    tables.insert_checked(spark, "t_orders", good, CONTRACT)
    assert spark.table("t_orders").collect()[0]["OrderAmount"] == pytest.approx(3.5)
    missing = spark.createDataFrame([(None, 2, "1.00")], "a string, b int, c string")
    with pytest.raises(tables.ContractViolation):
        tables.insert_checked(spark, "t_orders", missing, CONTRACT)
    too_long = spark.createDataFrame([("SO-0000000000001", 1, None)], "a string, b int, c string")
    with pytest.raises(tables.ContractViolation):
        tables.insert_checked(spark, "t_orders", too_long, CONTRACT)
    assert spark.table("t_orders").count() == 1


def test_ctas_is_a_snapshot(spark):
    source = spark.createDataFrame([("North", 1)], "region string, n int")
    tables.ctas(spark, "t_snapshot", source.groupBy("region").count())
    tables.ctas(spark, "t_snapshot", source.groupBy("region").count())
    assert spark.table("t_snapshot").count() == 1
    tables.drop_table(spark, "t_snapshot")
    assert not spark.catalog.tableExists("t_snapshot")


def test_csv_landing_binds_by_header_name(spark):
    folder = tempfile.mkdtemp(prefix="csv-landing-")
    path = os.path.join(folder, "orders.csv")
    # made-up order lines with the columns in a different order and an empty field
    with open(path, "w") as f:
        f.write("order_status,order_id,quantity,unit_price,order_amount,order_date,customer_id,product_id\n")
        f.write(" Shipped ,SO1,2,1.50,3.00,2025-01-05,C1,P1\n")
        f.write("Processing,SO2,two,$1.00,,2025-1-5,,P2\n")
    feed = as_text_feed(csv_scan(spark, path), ORDER_FEED_COLUMNS, keep=[])
    rows = {r.order_id: r for r in feed.collect()}
    assert rows["SO1"].order_status == " Shipped " and rows["SO2"].customer_id is None
    typed = feed.select(
        trim_spaces("order_status").alias("s"),
        parse_int("quantity").alias("q"),
        parse_money("unit_price").alias("p"),
        strict_date("order_date").alias("d"),
    ).collect()
    assert typed[0].s == "Shipped" and typed[0].q == 2 and str(typed[0].p) == "1.50"
    assert typed[1].q is None and typed[1].p is None and typed[1].d is None


def test_store_versions_replace_and_append(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    df = spark.createDataFrame([(1,), (2,)], "k int")
    store.write("t", df)
    store.append("t", spark.createDataFrame([(3,)], "k int"))
    assert sorted(r.k for r in store.read("t").collect()) == [1, 2, 3]
    assert sorted(r.k for r in store.read("t", 0).collect()) == [1, 2]
    store.write("t", spark.createDataFrame([(9,)], "k int"))
    assert [r.k for r in store.read("t").collect()] == [9]
    assert store.versions("t") == [0, 1, 2]


def test_land_csv_feeds_replaces_bronze(spark):
    from lakecheck.plans.layered import land_csv_feeds
    from lakecheck.sources.feeds import CUSTOMER_FEED_COLUMNS

    folder = tempfile.mkdtemp(prefix="csv-bronze-")
    path = os.path.join(folder, "customers.csv")
    # made-up customer lines, one with an empty region and padded text
    with open(path, "w") as f:
        f.write("customer_id,customer_name,region,customer_type,is_active\n")
        f.write("C1, Ana ,North,SMB,Y\n")
        f.write("C2,Bo,,Enterprise,N\n")
    store = TableStore(spark, tempfile.mkdtemp(prefix="bronze-store-"))
    first = land_csv_feeds(spark, {"bronze_customers": path}, {"bronze_customers": CUSTOMER_FEED_COLUMNS}, store)
    again = land_csv_feeds(spark, {"bronze_customers": path}, {"bronze_customers": CUSTOMER_FEED_COLUMNS}, store)
    rows = sorted(again["bronze_customers"].collect(), key=repr)
    assert len(rows) == 2 and rows[0].customer_name == " Ana " and rows[1].region is None
    assert rows[0].source_file == "customers.csv"
    assert sorted(first["bronze_customers"].collect(), key=repr) == rows


def test_command_line_lists_every_job():
    from lakecheck.__main__ import jobs

    names = jobs()
    assert {"region_summary", "silver_gold_build", "stream_run_status", "critical_path_duration"} <= set(names)
    assert all(fn.__doc__ for fn in names.values())


def test_write_after_a_stopped_write(spark, tmp_path):
    from lakecheck.sources.store import TableStore

    store = TableStore(spark, str(tmp_path))
    (tmp_path / "t" / "v0").mkdir(parents=True)  # what a stopped write leaves: a folder without its success marker
    assert store.write("t", spark.range(3)).count() == 3
    assert store.versions("t") == [1]


def test_jobs_continue_the_tables_of_a_named_store(spark, tiny_dir):
    from lakecheck.plans import incremental, layered, quality, warehouse

    store = TableStore(spark, tempfile.mkdtemp(prefix="lasting-store-"))

    def rows(df):
        return sorted(map(tuple, df.collect()), key=repr)

    layered.silver_gold_build_job(spark, tiny_dir, store)
    batches = incremental.read_std_batches(spark, tiny_dir)
    first = rows(incremental.apply_batches_to_store(store, batches))
    rejected = rows(store.read("batch_rejections"))
    assert first == rows(incremental.incremental_rerun_safe_job(spark, tiny_dir))
    assert first == rows(incremental.apply_batches_to_store(store, batches))
    assert rejected == rows(store.read("batch_rejections")) == rows(incremental.incremental_rejections_job(spark, tiny_dir))
    snapshot = rows(warehouse.region_snapshot_ctas_job(spark, tiny_dir, store))
    assert snapshot == rows(warehouse.region_snapshot_ctas_job(spark, tiny_dir, store))
    once = rows(quality.evidence_log_job(spark, tiny_dir, store))
    assert rows(quality.evidence_log_job(spark, tiny_dir, store)) == once
    assert rows(store.read("evidence_log")) == sorted(once + once, key=repr)


def test_quarantine_keeps_the_stored_table_of_a_refused_one(spark, tiny_dir):
    from lakecheck.plans import quality

    store = TableStore(spark, tempfile.mkdtemp(prefix="quarantine-store-"))
    for name in ("customers", "products", "sales_orders"):
        store.write(name, spark.createDataFrame([("earlier",)], "k string"))
    verdicts = {r.table_name: r for r in quality.quarantine_write_job(spark, tiny_dir, store).collect()}
    found = quality.contract_violations_job(spark, tiny_dir).groupBy("table_name").count().collect()
    assert {r["table_name"]: r["count"] for r in found} == {
        n: r.violation_count for n, r in verdicts.items() if r.violation_count}
    for name, verdict in verdicts.items():
        assert verdict.written == (verdict.violation_count == 0)
        assert (store.read(name).columns == ["k"]) != verdict.written


def test_gated_run_reports_what_its_error_names(spark, tiny_dir):
    from lakecheck.operators.checks import GateFailed
    from lakecheck.plans import quality

    steps = quality.gated_run_job(spark, tiny_dir).orderBy("step_order").collect()
    assert [s.step_name for s in steps] == ["layered_load", "checkpoint_gate", "threshold_gate", "evidence_log"]
    failing = sorted(n for s in steps for n in s.failing_rows)
    try:
        quality.gated_run(spark, tiny_dir)
        named = []
    except GateFailed as stop:
        named = str(stop).split(": ")[1].split(", ")
    assert named == failing


def test_csv_files_load_up_to_gold(spark):
    from lakecheck.plans.layered import load_csv_files

    folder = tempfile.mkdtemp(prefix="csv-load-")
    # made-up feeds: C1 is landed twice, SO2 has an unknown customer and SO1 comes again at the end
    orders = [f"SO{i},2025-01-05,{'C9' if i == 2 else 'C1'},P1,1,2.00,2.00,Shipped" for i in range(1, 301)]
    files = {
        "customers": ["customer_id,customer_name,region,customer_type,is_active", "C1,Ana,North,SMB,Y", "C1,Ana,South,SMB,Y"],
        "products": ["product_id,product_name,category,standard_price,is_active", "P1,Pen,Office,2.00,Y"],
        "orders": [",".join(ORDER_FEED_COLUMNS), *orders, orders[0]],
    }
    for name, lines in files.items():
        with open(os.path.join(folder, f"{name}.csv"), "w") as f:
            f.write("\n".join(lines) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")  # several blocks for the orders
    try:
        paths = [os.path.join(folder, f"{name}.csv") for name in files]
        load = load_csv_files(spark, *paths, TableStore(spark, tempfile.mkdtemp(prefix="csv-load-store-")))
        assert spark.read.csv(paths[2]).rdd.getNumPartitions() > 3
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    landed = load.tables["bronze_orders"].orderBy("line_number").collect()
    assert [(r.line_number, r.order_id) for r in landed] == [(i + 1, x.split(",")[0]) for i, x in enumerate(files["orders"][1:])]
    assert [(r.region, r.order_count, str(r.total_order_amount)) for r in load.gold.collect()] == [("South", 299, "598.00")]
    reasons = sorted((r.order_id, r.rejection_reason) for r in load.tables["silver_order_rejections"].collect())
    assert [x for x, _ in reasons] == ["SO1", "SO2"] and reasons[0][1] == "Duplicate OrderID"
