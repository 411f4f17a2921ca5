"""Streaming jobs give the batch result however the input is split into micro-batches."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from lakecheck.plans import incremental as I
from lakecheck.plans import run_history as H
from lakecheck.plans.layered import distinct_order_keys, gold_summary
from lakecheck.sources.feeds import read_order_feed
from lakecheck.streaming import orders as S
from lakecheck.streaming import runs as SR


def _split_into_files(df, folder: str, key: str, parts: int) -> None:
    """Write ``df`` as several files, one per slice of ``key``, so the stream sees several micro-batches."""
    for i in range(parts):
        df.where(f"{key} % {parts} = {i}").coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))


def test_order_stream_matches_rerun_safe_batch(spark, tiny_dir):
    full = I.full_load_state(spark, tiny_dir)
    batches = spark.read.parquet(f"{tiny_dir}/order_batches.parquet")
    work = tempfile.mkdtemp(prefix="order-stream-")
    landing = os.path.join(work, "landing")
    _split_into_files(batches.unionByName(batches), landing, "line_number", 3)  # every line delivered twice
    state = S.OrderStreamState(
        full_silver=full.silver.cache(),
        loaded_keys=distinct_order_keys(read_order_feed(spark, tiny_dir)).cache(),
        customers=full.customers.cache(),
        products=full.products.cache(),
        root=os.path.join(work, "out"),
    )
    source = S.read_batch_stream(spark, landing + "/*", files_per_trigger=1)
    S.run_order_stream(spark, source, state, os.path.join(work, "ckpt"))
    # a restart over the same checkpoint adds nothing
    S.run_order_stream(spark, S.read_batch_stream(spark, landing + "/*"), state, os.path.join(work, "ckpt"))
    streamed = sorted(S.current_silver(spark, state).collect(), key=repr)
    batch = sorted(I.incremental_rerun_safe_job(spark, tiny_dir).collect(), key=repr)
    assert streamed == batch
    gold = sorted(S.current_gold(spark, state).collect(), key=repr)
    want = sorted(gold_summary(I.incremental_rerun_safe_job(spark, tiny_dir)).collect(), key=repr)
    assert gold == want


def test_run_stream_matches_batch_summary(spark, tiny_dir):
    log = spark.read.parquet(f"{tiny_dir}/run_log.parquet")
    work = tempfile.mkdtemp(prefix="run-stream-")
    landing = os.path.join(work, "landing")
    _split_into_files(log, landing, "record_id", 4)
    SR.run_run_stream(spark, SR.read_run_log_stream(spark, landing + "/*"), os.path.join(work, "out"))
    streamed = sorted(SR.current_runs(spark, os.path.join(work, "out")).collect(), key=repr)
    batch = sorted(H.run_summary(log).collect(), key=repr)
    assert streamed == batch


def _rows(df) -> list:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_batches_delivered_again_later_change_nothing(spark, tiny_dir):
    full = I.full_load_state(spark, tiny_dir)
    batches = spark.read.parquet(f"{tiny_dir}/order_batches.parquet")
    # made-up rows without an order id, next to the landed ones
    unkeyed = batches.limit(20).withColumn("order_id", F.lit(None).cast("string")).withColumn(
        "line_number", F.col("line_number") + 1_000_000)
    batches = batches.unionByName(unkeyed).cache()
    work = tempfile.mkdtemp(prefix="order-redelivery-")
    landing = os.path.join(work, "landing")
    state = S.OrderStreamState(
        full_silver=full.silver.where("order_id IS NOT NULL").cache(),
        loaded_keys=distinct_order_keys(read_order_feed(spark, tiny_dir)).where("order_id IS NOT NULL").cache(),
        customers=full.customers.cache(),
        products=full.products.cache(),
        root=os.path.join(work, "out"),
    )
    results = []
    for delivery in range(2):
        batches.coalesce(1).write.parquet(f"{landing}/delivery{delivery}")
        S.run_order_stream(spark, S.read_batch_stream(spark, landing + "/*"), state, os.path.join(work, "ckpt"))
        results.append([_rows(current(spark, state)) for current in (
            S.current_silver, S.current_rejections, S.current_rejection_counts, S.current_gold)])
    assert results[0] == results[1]
    silver, rejections = I.apply_batches_rerun_safe(
        state.full_silver, state.loaded_keys, I.standardize_batches(batches), state.customers, state.products)
    assert results[1][0] == _rows(silver)
    assert results[1][1] == _rows(rejections.select(*S.current_rejections(spark, state).columns))
    assert results[1][3] == _rows(gold_summary(silver))


def test_streams_read_tables_stored_as_folders(spark, tiny_dir):
    folder = tempfile.mkdtemp(prefix="folder-tables-")
    for name in ("order_feed", "customer_feed", "product_feed", "order_batches", "run_log"):
        spark.read.parquet(f"{tiny_dir}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    for job in (S.stream_rejection_counts_job, S.stream_gold_totals_job, SR.stream_run_status_job):
        rows = _rows(job(spark, folder))
        assert rows and rows == _rows(job(spark, tiny_dir))
