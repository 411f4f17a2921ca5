"""Reading landed feeds and stored tables.

Raw feeds are always read as text: names come from the header (or the file
schema), types are never inferred, and every business column is a string so
that defects survive landing.  Typing happens later, by name, with the strict
rules of :mod:`lakecheck.functions.parse`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns of the raw feeds, in landing order.  ``source_file`` and
# ``line_number`` locate a landed line; everything else is business text.
LOCATION_COLUMNS = ["source_file", "line_number"]
CUSTOMER_FEED_COLUMNS = ["customer_id", "customer_name", "region", "customer_type", "is_active"]
PRODUCT_FEED_COLUMNS = ["product_id", "product_name", "category", "standard_price", "is_active"]
ORDER_FEED_COLUMNS = [
    "order_id",
    "order_date",
    "customer_id",
    "product_id",
    "quantity",
    "unit_price",
    "order_amount",
    "order_status",
]
BATCH_COLUMNS = ["batch_id", "arrived_at"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(data_dir: str, name: str) -> str:
    """The table's path for a file stream, which takes a single file only by a pattern; a folder works the same."""
    return f"{data_dir.rstrip('/')}/{{{name}}}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def csv_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with a header; every column is a string and an empty field, quoted or not, is NULL.

    A quoted field can hold separators, line breaks, backslashes and, doubled, quotes.  All text is kept as it is,
    except that CR LF inside a field becomes LF in files whose records end in CR LF.
    Only the quotes before it tell whether a line break ends a record, so one task reads a whole file: land a large
    feed as many files.
    """
    return _csv_records(spark, path, [])


def _csv_records(spark: SparkSession, path: str, extra: list[Column]) -> DataFrame:
    rows = spark.read.options(header=True, inferSchema=False, multiLine=True, escape='"').csv(path)
    return rows.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in rows.columns], *extra)


def csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """:func:`csv_scan` with ``source_file`` and ``line_number``, the position of each record in its file from 1.

    Records get rising numbers as they are read; the first number of each file, one row per file, gives where its own
    numbers start.  These few rows go to every task, so the records stay where they were read.
    """
    place = [
        F.col("_metadata.file_name").alias("source_file"),
        F.col("_metadata.file_path").alias("_path"),
        F.monotonically_increasing_id().alias("_id"),
    ]
    lines = _csv_records(spark, path, place)
    starts = lines.groupBy("_path").agg(F.min("_id").alias("_first"))
    return lines.join(F.broadcast(starts), "_path").withColumn("line_number", F.col("_id") - F.col("_first") + 1).drop(
        "_path", "_id", "_first"
    )


def as_text_feed(df: DataFrame, business_columns: list[str], keep: list[str] | None = None) -> DataFrame:
    """Select a feed's business columns by name as strings, plus location columns.

    Binding by name (not by position) means a file with reordered columns
    still lands every value under the right name.
    """
    keep = LOCATION_COLUMNS if keep is None else keep
    cols = [F.col(c).cast("string").alias(c) for c in business_columns]
    cols += [F.col(c) for c in keep if c in df.columns]
    return df.select(*cols)


def read_customer_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return as_text_feed(read_table(spark, data_dir, "customer_feed"), CUSTOMER_FEED_COLUMNS)


def read_product_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return as_text_feed(read_table(spark, data_dir, "product_feed"), PRODUCT_FEED_COLUMNS)


def read_order_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return as_text_feed(read_table(spark, data_dir, "order_feed"), ORDER_FEED_COLUMNS)


def read_order_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, "order_batches")
    return df.select(*BATCH_COLUMNS, *[F.col(c).cast("string").alias(c) for c in ORDER_FEED_COLUMNS], *LOCATION_COLUMNS)
