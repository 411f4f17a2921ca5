"""Daily loads that continue from each other, with a ledger of what every run added.

The first run is the full load; every later one applies one order batch to the tables that the runs before it left in
the store.  A batch reads the stored keys but writes in proportion to its own size: new orders and rejections are
appended, marked with their batch, and gold is updated by their sums.

Batches that wait together are applied together (:func:`run_waiting_batches`), with the same tables and ledger rows as
one run after the other: a row belongs to the first batch that brings it, so the state after every run can be read from
the marks, and gold after every run is stored beside the latest one.

The ledger row is a run's last write.  A run that stops earlier is simply started again: rows that it had stored
already are found by their mark and not stored twice, and gold is always built from the version that the last
finished run left.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from lakecheck.functions import MONEY_TYPE
from lakecheck.operators.keys import first_per_key, join_null_safe
from lakecheck.plans import retail
from lakecheck.plans.incremental import (
    BATCH_KEYS,
    REJECTION_COLUMNS,
    SILVER_COLUMNS,
    accepted_batch_rows,
    batch_order,
    first_rejection_per_key,
    read_std_batches,
    rejected_batch_rows,
    route_batches_rerun_safe,
)
from lakecheck.plans.layered import (
    accepted_orders,
    distinct_order_keys,
    gold_summary,
    rejected_orders,
    route_full_load,
    silver_customers,
    silver_products,
    standardize_orders,
)
from lakecheck.sources.feeds import read_customer_feed, read_order_feed, read_product_feed
from lakecheck.sources.store import TableStore

LOADED_KEYS = "loaded_order_keys"
BATCH_REJECTIONS = "batch_rejections"
LEDGER = "load_ledger"
GOLD_AFTER_RUNS = "gold_after_runs"
LEDGER_COLUMNS = ["arrived_at", "batch_id", "added_orders", "added_rejections", "silver_rows", "silver_total"]
#: ``gold_version`` is the version that holds gold after the run; without one, GOLD_AFTER_RUNS holds it.
_LEDGER_SCHEMA = ("run int, arrived_at timestamp_ntz, batch_id long, added_orders long, added_rejections long, "
                  "silver_rows long, silver_total decimal(18,2), gold_version int")


def finished_runs(store: TableStore) -> list[Row]:
    """The ledger's rows, one per run and so few, in the order of the runs."""
    return store.read(LEDGER).orderBy("run").collect() if store.exists(LEDGER) else []


def _finish(store: TableStore, before: list[Row], batch: tuple, added: Row, rejections: int, gold: DataFrame) -> None:
    """Store gold and then the run's ledger row, which makes the run count."""
    store.write(retail.GOLD_REGION_SUMMARY, gold.orderBy("region"))
    amounts = [x for x in (before[-1].silver_total if before else None, added.total) if x is not None]
    rows = added.rows + (before[-1].silver_rows if before else 0)
    version = store.versions(retail.GOLD_REGION_SUMMARY)[-1]
    row = (len(before), *batch, added.rows, rejections, rows, sum(amounts, Decimal(0)) if amounts else None, version)
    store.append(LEDGER, store.spark.createDataFrame([row], _LEDGER_SCHEMA))


def _rows_and_total(orders: DataFrame) -> Row:
    return orders.agg(F.count(F.lit(1)).alias("rows"), F.sum("order_amount").cast(MONEY_TYPE).alias("total")).first()


def run_full_load(customer_feed: DataFrame, product_feed: DataFrame, order_feed: DataFrame, store: TableStore) -> None:
    """The first run: build silver and gold from the feeds.  Does nothing when the ledger has a run."""
    if finished_runs(store):
        return
    customers = store.write(retail.SILVER_CUSTOMERS, silver_customers(customer_feed))
    products = store.write(retail.SILVER_PRODUCTS, silver_products(product_feed))
    store.write(LOADED_KEYS, distinct_order_keys(order_feed))
    routed = route_full_load(standardize_orders(order_feed), customers, products).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        no_batch = [F.lit(None).cast("long").alias("batch_id"), F.lit(None).cast("timestamp_ntz").alias("arrived_at")]
        silver = store.write(retail.SILVER_ORDERS, accepted_orders(routed).select(*SILVER_COLUMNS, *no_batch))
        rejections = store.write(retail.SILVER_REJECTIONS, rejected_orders(routed))
    finally:
        routed.unpersist()
    _finish(store, [], (None, None), _rows_and_total(silver), rejections.count(), gold_summary(silver))


def _not_stored(rows: DataFrame, stored: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` whose keys, NULLs included, ``stored`` lacks.

    The stored keys are first reduced to those that occur in ``rows``, the small side, so they are scanned and
    not shuffled.
    """
    met = join_null_safe(stored.select(*keys), rows.select(*keys).distinct(), keys, "left_semi").distinct()
    return join_null_safe(rows, met, keys, "left_anti")


def _store_batches(std_batches: DataFrame, store: TableStore) -> tuple[DataFrame, DataFrame]:
    """Append what the given batches add to silver and to the rejections; return both tables whole.

    Of a key that several batches bring, the first row in arrival order is taken, as if they came one at a time.
    """
    met = join_null_safe(store.read(LOADED_KEYS), std_batches.select("order_id").distinct(), ["order_id"], "left_semi")
    routed = route_batches_rerun_safe(
        std_batches, store.read(retail.SILVER_CUSTOMERS), store.read(retail.SILVER_PRODUCTS), met
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        accepted = first_per_key(accepted_batch_rows(routed), ["order_id"], batch_order())
        new_orders = _not_stored(accepted, store.read(retail.SILVER_ORDERS), ["order_id"])
        silver = store.append(retail.SILVER_ORDERS, new_orders.select(*SILVER_COLUMNS, *BATCH_KEYS))
        rejected = first_rejection_per_key(rejected_batch_rows(routed), keep=["arrived_at"])
        if store.exists(BATCH_REJECTIONS):
            rejected = _not_stored(rejected, store.read(BATCH_REJECTIONS), ["order_id", "rejection_reason"])
        rejections = store.append(BATCH_REJECTIONS, rejected.select(*REJECTION_COLUMNS, *BATCH_KEYS))
    finally:
        routed.unpersist()
    return silver, rejections


def run_batch(std_batches: DataFrame, arrived_at: datetime, batch_id: int, store: TableStore) -> None:
    """Apply one batch to the stored tables, by the rules of the rerun-safe load.

    ``std_batches`` holds standardized rows of this batch and maybe others.  Running a finished batch again adds nothing.
    """
    runs = finished_runs(store)
    arrived = F.lit(arrived_at.isoformat(" ")).cast("timestamp_ntz")

    def of_batch(df: DataFrame) -> DataFrame:
        own: Column = (F.col("batch_id") == batch_id) & (F.col("arrived_at") == arrived)
        return df.where(own)

    silver, rejections = _store_batches(of_batch(std_batches), store)
    if any((x.arrived_at, x.batch_id) == (arrived_at, batch_id) for x in runs):
        return
    added = of_batch(silver)
    before = store.read(retail.GOLD_REGION_SUMMARY, runs[-1].gold_version)
    gold = before.unionByName(gold_summary(added)).groupBy("region").agg(
        F.sum("order_count").alias("order_count"), F.sum("total_order_amount").cast(MONEY_TYPE).alias("total_order_amount"))
    _finish(store, runs, (arrived_at, batch_id), _rows_and_total(added), of_batch(rejections).count(), gold)


def run_waiting_batches(std_batches: DataFrame, store: TableStore) -> None:
    """Apply all batches that the ledger lacks in one pass, each as a run of its own in the order of arrival.

    The number of Spark jobs does not grow with the number of batches.  Gold after every one of these runs is stored in
    :data:`GOLD_AFTER_RUNS`, with one row per run and region.
    """
    finished = finished_runs(store)
    last, done = finished[-1], {(x.arrived_at, x.batch_id) for x in finished}
    found = std_batches.select("arrived_at", "batch_id").distinct().orderBy("arrived_at", "batch_id").collect()
    waiting = [tuple(row) for row in found if tuple(row) not in done]
    if not waiting:
        return
    runs = F.broadcast(store.spark.createDataFrame(
        [(last.run + i, *batch) for i, batch in enumerate(waiting, 1)], "run int, arrived_at timestamp_ntz, batch_id long"))
    silver, rejections = _store_batches(std_batches.join(runs, BATCH_KEYS, "left_semi"), store)

    # What each run added to each region, then running sums that begin with gold and the ledger as the last run left them.
    so_far = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, 0)
    before = store.read(retail.GOLD_REGION_SUMMARY, last.gold_version).withColumn("run", F.lit(last.run))
    added = silver.join(runs, BATCH_KEYS).groupBy("run", "region").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("order_amount").cast(MONEY_TYPE).alias("total_order_amount")
    ).unionByName(before).persist()
    try:
        places = runs.select("run").crossJoin(added.select("region").distinct()).unionByName(before.select("run", "region"))
        by_region = Window.partitionBy("region").orderBy("run").rowsBetween(Window.unboundedPreceding, 0)
        gold = places.join(added, ["run", "region"], "left").select(
            "run", "region", F.sum("order_count").over(by_region).alias("order_count"),
            F.sum("total_order_amount").over(by_region).cast(MONEY_TYPE).alias("total_order_amount"))
        gold = gold.where((F.col("run") > last.run) & F.col("order_count").isNotNull())
        if store.exists(GOLD_AFTER_RUNS):
            gold = store.read(GOLD_AFTER_RUNS).where(F.col("run") <= last.run).unionByName(gold)
        gold = store.write(GOLD_AFTER_RUNS, gold)
        latest = last.run + len(waiting)
        store.write(retail.GOLD_REGION_SUMMARY, gold.where(F.col("run") == latest).drop("run").orderBy("region"))
        version = store.versions(retail.GOLD_REGION_SUMMARY)[-1]

        orders = added.groupBy("run").agg(F.sum("order_count").alias("added_orders"), F.sum("total_order_amount").alias("_total"))
        refused = rejections.join(runs, BATCH_KEYS).groupBy("run").agg(F.count(F.lit(1)).alias("added_rejections"))
        start = store.spark.createDataFrame([(last.run, None, None)], "run int, arrived_at timestamp_ntz, batch_id long")
        rows = runs.unionByName(start).join(orders, "run", "left").join(refused, "run", "left").fillna(
            0, ["added_orders", "added_rejections"])
        ledger = rows.select(
            "run", *BATCH_KEYS, "added_orders", "added_rejections",
            F.sum("added_orders").over(so_far).alias("silver_rows"),
            F.sum("_total").over(so_far).cast(MONEY_TYPE).alias("silver_total"),
            F.when(F.col("run") == latest, F.lit(version)).alias("gold_version"))
        store.append(LEDGER, ledger.where(F.col("run") > last.run))
    finally:
        added.unpersist()


def daily_load_ledger_job(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Run the full load and each order batch that ``store`` has not seen yet; return what every run added."""
    store = store or TableStore.for_job(spark, "daily_loads")
    run_full_load(
        read_customer_feed(spark, data_dir), read_product_feed(spark, data_dir), read_order_feed(spark, data_dir), store)
    run_waiting_batches(read_std_batches(spark, data_dir), store)
    return store.read(LEDGER).select(*LEDGER_COLUMNS)
