"""CSV files as people write them, from quoted text to the gold table; all rows are made up."""

from __future__ import annotations

import csv

import pytest

from lakecheck.plans import retail
from lakecheck.plans.layered import load_csv_files
from lakecheck.sources.feeds import (
    CUSTOMER_FEED_COLUMNS,
    ORDER_FEED_COLUMNS,
    PRODUCT_FEED_COLUMNS,
    csv_lines,
    csv_scan,
)
from lakecheck.sources.store import TableStore

AWKWARD = ['say "hi", ok', '"', '""', ",", "a\nb", "a\r\nb\n", "\n", "\\", 'c:\\new\\"x"', "\\n", " padded ", "größe, 名前", "#1",
           "tab\there", "'", "a\n\nb", '",\n"', "0012", "\u00a0"]


def write_csv(path, columns, rows, **options):
    with open(path, "w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file, **options)
        writer.writerow(columns)
        writer.writerows(rows)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_text_survives_exactly(spark, tmp_path, line_end, quoting):
    rows = [(str(i), text, text[::-1]) for i, text in enumerate(AWKWARD)] + [("x", "", "last"), ("y", "z", "")]
    write_csv(tmp_path / "a.csv", ["k", "a text", "b.c"], rows, lineterminator=line_end, quoting=quoting)
    write_csv(tmp_path / "b.csv", ["k", "a text", "b.c"], rows[::-1], lineterminator=line_end, quoting=quoting)
    got = csv_lines(spark, f"{tmp_path}/*.csv").orderBy("source_file", "line_number").collect()
    # Files whose records end in CR LF lose the CR of such a pair inside a field.
    want = [tuple(x.replace("\r\n", "\n") if line_end == "\r\n" else x for x in row) for row in rows]
    want = [tuple(x or None for x in row) for row in want]
    assert [tuple(r)[:3] for r in got] == want + want[::-1]
    assert [r.line_number for r in got] == [*range(1, len(rows) + 1)] * 2
    assert csv_scan(spark, f"{tmp_path}/a.csv").columns == ["k", "a text", "b.c"]


def test_quoted_files_load_up_to_a_sorted_gold_table(spark, tmp_path):
    write_csv(tmp_path / "shops.csv", CUSTOMER_FEED_COLUMNS,
              [("S1", 'The "Corner", Ltd', "West", "SMB", "Y"), ("S2", "Two\nlines", "East", "SMB", "N"),
               ("S3", "No region", "", "SMB", "Y"), ("S4", "back\\slash", "North", "SMB", "Y")])
    write_csv(tmp_path / "goods.csv", PRODUCT_FEED_COLUMNS, [("G1", 'Pipe 3/4"', "Components", "2.50", "Y")])
    write_csv(tmp_path / "sales.csv", ORDER_FEED_COLUMNS, [
        ("N1", "2025-03-01", "S1", "G1", "2", "2.50", "5.00", "Shipped"),
        ("N2", "2025-03-01", "S2", "G1", "4", "2.50", "10.00", "Shipped"),
        ("N3", "2025-03-02", "S3", "G1", "1", "2.50", "2.50", "Shipped"),
        ("N4", "2025-03-02", "S4", "G1", "1", "2.50", "", "Processing"),
        ("N5", "2025-03-02", "S4", "G1", "1", "2.50", "2.50", 'Shipped, "late"'),
        ("N1", "2025-03-03", "S1", "G1", "2", "2.50", "5.00", "Shipped")])
    store = TableStore(spark, f"{tmp_path}/tables")
    load = load_csv_files(spark, *(f"{tmp_path}/{x}.csv" for x in ("shops", "goods", "sales")), store)
    rows = [(r.region, r.order_count, r.total_order_amount and float(r.total_order_amount)) for r in load.gold.collect()]
    assert rows == [("East", 1, 10.0), ("North", 1, None), ("West", 1, 5.0)]  # read in stored order
    counts = {r.table_name: r.row_count for r in store.read(retail.ROW_COUNTS).collect()}
    assert (counts["bronze_orders"], counts["silver_orders"], counts["silver_order_rejections"]) == (6, 3, 3)


def test_numbering_lines_leaves_records_where_they_were_read(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n1,2\n3,4\n")
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # as if the files were too large to be copied to every task
    try:
        lines = csv_lines(spark, f"{tmp_path}/*.csv")
        assert "SortMergeJoin" not in lines._jdf.queryExecution().executedPlan().toString()
        assert sorted((r.x, r.line_number) for r in lines.collect()) == [("1", 1), ("3", 2)]
    finally:
        spark.conf.set(threshold, before)
