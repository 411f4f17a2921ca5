"""Order batches ingested as a stream, with the rerun-safe routing rules.

Three streaming queries read the same batch source:

* **silver**: accepted rows are reduced per order key to the first row in
  arrival order by a streaming aggregation.  Spark keeps the per-key minimum
  in its checkpointed state store, so a stop and restart neither loses nor
  repeats rows, and a line delivered twice cannot change the minimum.  Each
  micro-batch's changed keys are written to ``silver_changes/epoch=N``
  (overwritten if the epoch is retried), and the per-region gold totals are
  updated from +1/-1 deltas after every micro-batch (see
  :func:`survivor_deltas`), reading only the previous totals and the
  micro-batch's changes when the source arrives in order.
* **rejections**: the first rejected row per (order key, reason), the same way.
* **rejection counts**: batch lines are de-duplicated on their landing
  position in state, then counted per reason.

The full-load silver orders, the full-load keys and the dimensions are static
DataFrames joined to the stream.  Reading the current silver table merges the
full load (which wins) with the latest survivor of every streamed key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakecheck.functions import MONEY_TYPE
from lakecheck.operators.keys import attach_scalars, first_per_key
from lakecheck.plans import retail
from lakecheck.plans.incremental import (
    BATCH_PRELUDE,
    RERUN_SAFE_SILVER_SQL,
    SILVER_COLUMNS,
    keep_first_per_key,
    route_batches_rerun_safe,
    standardize_batches,
)
from lakecheck.plans.layered import gold_summary
from lakecheck.sources.feeds import BATCH_COLUMNS, LOCATION_COLUMNS, ORDER_FEED_COLUMNS, stream_path

ARRIVAL_FIELDS = ["arrived_at", "batch_id", "source_file", "line_number"]


def batch_source_schema() -> StructType:
    """Schema of a landed batch file: batch columns, the order feed's text columns, location."""
    fields = ["batch_id bigint", "arrived_at timestamp_ntz"]
    fields += [f"{c} string" for c in ORDER_FEED_COLUMNS]
    fields += ["source_file string", "line_number int"]
    return StructType.fromDDL(", ".join(fields))


def read_batch_stream(spark: SparkSession, path: str, files_per_trigger: int = 1000) -> DataFrame:
    """Stream the Parquet batch files under ``path`` (oldest first), with the order feed's text schema."""
    return (
        spark.readStream.schema(batch_source_schema())
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(path)
        .select(*BATCH_COLUMNS, *ORDER_FEED_COLUMNS, *LOCATION_COLUMNS)
    )


@dataclass
class OrderStreamState:
    """Static inputs of the stream and the folder its outputs live in."""

    full_silver: DataFrame
    loaded_keys: DataFrame
    customers: DataFrame
    products: DataFrame
    root: str

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"


def _epoch_writer(state: OrderStreamState, table: str, after=None):
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{state.path(table)}/epoch={epoch_id}")
        if after is not None:
            after(epoch_id)

    return write


def _changes(spark: SparkSession, state: OrderStreamState, table: str, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(state.path(table))
    except Exception as missing:  # no micro-batch has written yet
        if "PATH_NOT_FOUND" in str(missing) or "UNABLE_TO_INFER_SCHEMA" in str(missing):
            return spark.createDataFrame([], schema + ", epoch int")
        raise


SURVIVOR_SCHEMA = (
    "order_id string, order_date date, customer_id string, product_id string, quantity int, "
    "unit_price decimal(18,2), order_amount decimal(18,2), order_status string, region string, "
    "arrived_at timestamp_ntz, batch_id bigint, source_file string, line_number int"
)


def current_silver(spark: SparkSession, state: OrderStreamState) -> DataFrame:
    """Silver orders now: the full load plus the first accepted row of every streamed key."""
    changes = _changes(spark, state, "silver_changes", SURVIVOR_SCHEMA).drop("epoch")
    return keep_first_per_key(state.full_silver, changes)


def current_rejections(spark: SparkSession, state: OrderStreamState) -> DataFrame:
    schema = SURVIVOR_SCHEMA.replace("region string", "rejection_reason string")
    changes = _changes(spark, state, "rejection_changes", schema)
    latest = changes.groupBy("order_id", "rejection_reason").agg(
        F.min(F.struct(*ARRIVAL_FIELDS, *[c for c in retail.ORDER_COLUMNS if c != "order_id"])).alias("_r")
    )
    return latest.select("order_id", "rejection_reason", "_r.batch_id",
                         *[F.col(f"_r.{c}").alias(c) for c in retail.ORDER_COLUMNS if c != "order_id"])


def current_rejection_counts(spark: SparkSession, state: OrderStreamState) -> DataFrame:
    changes = _changes(spark, state, "rejection_counts", "rejection_reason string, rejected_rows bigint")
    latest = changes.groupBy("rejection_reason").agg(F.max(F.struct("epoch", "rejected_rows")).alias("_l"))
    return latest.select("rejection_reason", F.col("_l.rejected_rows").cast("bigint").alias("rejected_rows"))


def current_gold(spark: SparkSession, state: OrderStreamState) -> DataFrame:
    """Gold totals after the latest micro-batch (the full-load gold before any)."""
    try:
        running = spark.read.parquet(state.path("gold_running"))
        latest = running.agg(F.max("epoch").alias("epoch"))
        totals = running.join(latest, "epoch").drop("epoch")
    except Exception as missing:  # no micro-batch has written yet
        if "PATH_NOT_FOUND" not in str(missing) and "UNABLE_TO_INFER_SCHEMA" not in str(missing):
            raise
        return gold_summary(state.full_silver)
    return totals.select(
        "region",
        F.col("order_count").cast("bigint"),
        F.when(F.col("valued_rows") > 0, F.col("amount_sum")).cast(MONEY_TYPE).alias("total_order_amount"),
    )


# Type of the running amount per region, fixed so every epoch's totals share one schema.
RUNNING_SUM_TYPE = "decimal(38,2)"


def first_accepted_changes(accepted: DataFrame) -> DataFrame:
    """Per order key, the first accepted row in arrival order, kept as a streaming aggregation.

    In update mode every micro-batch emits only the keys whose first row
    changed.  Spark keeps the per-key minimum in its checkpointed state store
    and reduces each partition before the shuffle, so a hot key costs one
    row per task.
    """
    payload = [c for c in SILVER_COLUMNS if c != "order_id"]
    return (
        accepted.groupBy("order_id")
        .agg(F.min(F.struct(*ARRIVAL_FIELDS, *payload)).alias("_s"))
        .select("order_id", *[F.col(f"_s.{c}").alias(c) for c in payload + ARRIVAL_FIELDS])
    )


def _arrival_struct() -> Column:
    return F.struct(*[F.col(c) for c in ARRIVAL_FIELDS])


def survivor_deltas(spark: SparkSession, state: OrderStreamState, changed: DataFrame, epoch_id: int) -> DataFrame:
    """+1 rows for this epoch's new survivors and -1 rows for the survivors they replace.

    ``changed`` holds every key the micro-batch touched, also those whose
    survivor stayed the same.  A key that had a survivor before has one now
    that arrived no later than the latest arrival of earlier epochs; when the
    source delivers only new keys in arrival order no such row exists and
    nothing but this epoch's changes is read.  Otherwise the earlier survivors
    are looked up, and one that stayed the same adds +1 and -1.
    """
    added = changed.withColumn("delta", F.lit(1))
    high = _previous_high_mark(spark, state, epoch_id)
    if high is None:
        return added
    early = attach_scalars(changed, high).where(_arrival_struct() <= F.col("high")).select(F.col("order_id").alias("_key"))
    if not early.limit(1).count():
        return added
    history = spark.read.parquet(state.path("silver_changes")).where(F.col("epoch") < epoch_id).drop("epoch")
    replaced = first_per_key(
        history.join(early, F.col("order_id").eqNullSafe(F.col("_key")), "left_semi"), ["order_id"], [F.col(c) for c in ARRIVAL_FIELDS]
    )
    return added.unionByName(replaced.select(*changed.columns).withColumn("delta", F.lit(-1)))


def _previous_high_mark(spark: SparkSession, state: OrderStreamState, epoch_id: int) -> DataFrame | None:
    """One row: the latest arrival seen in epochs before ``epoch_id``; None before the first epoch."""
    try:
        marks = spark.read.parquet(state.path("arrival_high"))
    except Exception as missing:  # no earlier epoch was written
        if "PATH_NOT_FOUND" not in str(missing) and "UNABLE_TO_INFER_SCHEMA" not in str(missing):
            raise
        return None
    return marks.where(F.col("epoch") < epoch_id).agg(F.max("high").alias("high"))


def _write_high_mark(state: OrderStreamState, changed: DataFrame, epoch_id: int, previous: DataFrame | None) -> None:
    high = changed.select(_arrival_struct().alias("high"))
    if previous is not None:
        high = high.unionByName(previous)
    high = high.agg(F.max("high").alias("high"))
    high.write.mode("overwrite").parquet(f"{state.path('arrival_high')}/epoch={epoch_id}")


def apply_gold_deltas(spark: SparkSession, state: OrderStreamState, changes: DataFrame, epoch_id: int) -> None:
    """Gold after this micro-batch: the latest earlier totals plus this micro-batch's deltas.

    Only the per-region totals (a row per region) and this micro-batch's
    changes are read, so the cost does not grow with the silver table.
    Rerunning an epoch recomputes it from the same earlier totals.
    """
    deltas = changes.groupBy("region").agg(
        F.sum("delta").alias("d_count"),
        F.sum(F.when(F.col("delta") > 0, F.col("order_amount")).otherwise(-F.col("order_amount"))).alias("d_sum"),
        F.sum(F.when(F.col("order_amount").isNotNull(), F.col("delta")).otherwise(0)).alias("d_valued"),
    )
    previous = _previous_gold(spark, state, epoch_id)
    merged = previous.join(deltas, "region", "full_outer").select(
        "region",
        (F.coalesce(F.col("order_count"), F.lit(0)) + F.coalesce(F.col("d_count"), F.lit(0)))
        .cast("bigint").alias("order_count"),
        (F.coalesce(F.col("amount_sum"), F.lit(0)) + F.coalesce(F.col("d_sum"), F.lit(0)))
        .cast(RUNNING_SUM_TYPE).alias("amount_sum"),
        (F.coalesce(F.col("valued_rows"), F.lit(0)) + F.coalesce(F.col("d_valued"), F.lit(0)))
        .cast("bigint").alias("valued_rows"),
    ).where(F.col("order_count") > 0)
    merged.write.mode("overwrite").parquet(f"{state.path('gold_running')}/epoch={epoch_id}")


def _previous_gold(spark: SparkSession, state: OrderStreamState, epoch_id: int) -> DataFrame:
    """Running totals after the latest epoch before ``epoch_id``, or the full-load gold."""
    try:
        running = spark.read.parquet(state.path("gold_running")).where(F.col("epoch") < epoch_id)
        latest = running.agg(F.max("epoch").alias("epoch")).collect()[0]["epoch"]
    except Exception as missing:  # no earlier epoch was written
        if "PATH_NOT_FOUND" not in str(missing) and "UNABLE_TO_INFER_SCHEMA" not in str(missing):
            raise
        latest = None
    if latest is not None:
        return running.where(F.col("epoch") == latest).drop("epoch")
    full = state.full_silver.groupBy("region").agg(
        F.count(F.lit(1)).cast("bigint").alias("order_count"),
        F.sum("order_amount").cast(RUNNING_SUM_TYPE).alias("amount_sum"),
        F.count("order_amount").cast("bigint").alias("valued_rows"),
    )
    return full


def run_order_stream(
    spark: SparkSession,
    source: DataFrame,
    state: OrderStreamState,
    checkpoint: str,
    available_now: bool = True,
    outputs: Sequence[str] = ("silver", "rejections", "counts"),
) -> None:
    """Run the streaming queries named in ``outputs`` until the source is drained (or forever when not ``available_now``)."""
    routed = route_batches_rerun_safe(
        standardize_batches(source), state.customers, state.products, state.loaded_keys
    )
    accepted = routed.where(F.col("rejection_reason").isNull())
    if state.full_silver.where(F.col("order_id").isNull()).limit(1).count():
        # the full load already holds the NULL key, which always wins over batch rows
        accepted = accepted.where(F.col("order_id").isNotNull())
    silver = first_accepted_changes(accepted)
    rej_payload = [c for c in retail.ORDER_COLUMNS if c != "order_id"]
    rejections = (
        routed.where(F.col("rejection_reason").isNotNull())
        .groupBy("order_id", "rejection_reason")
        .agg(F.min(F.struct(*ARRIVAL_FIELDS, *rej_payload)).alias("_s"))
        .select("order_id", *[F.col(f"_s.{c}").alias(c) for c in rej_payload], "rejection_reason",
                *[F.col(f"_s.{c}").alias(c) for c in ARRIVAL_FIELDS])
    )
    lines = standardize_batches(source.dropDuplicates(["source_file", "line_number"]))
    counts = (
        route_batches_rerun_safe(lines, state.customers, state.products, state.loaded_keys)
        .where(F.col("rejection_reason").isNotNull())
        .groupBy("rejection_reason")
        .agg(F.count(F.lit(1)).alias("rejected_rows"))
    )

    def write_silver(changed: DataFrame, epoch_id: int) -> None:
        changed = changed.persist()
        try:
            previous = _previous_high_mark(spark, state, epoch_id)
            deltas = survivor_deltas(spark, state, changed, epoch_id)
            changed.write.mode("overwrite").parquet(f"{state.path('silver_changes')}/epoch={epoch_id}")
            apply_gold_deltas(spark, state, deltas, epoch_id)
            _write_high_mark(state, changed, epoch_id, previous)
        finally:
            changed.unpersist()

    queries = []
    for name, frame, writer, mode in (
        ("silver", silver, write_silver, "update"),
        ("rejections", rejections, _epoch_writer(state, "rejection_changes"), "update"),
        ("counts", counts, _epoch_writer(state, "rejection_counts"), "update"),
    ):
        if name not in outputs:
            continue
        w = frame.writeStream.outputMode(mode).foreachBatch(writer).option(
            "checkpointLocation", f"{checkpoint}/{name}"
        )
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
        queries.append(w.start())
    for q in queries:
        q.awaitTermination()


# ---------------------------------------------------------------------------
# Jobs over a folder of landed tables
# ---------------------------------------------------------------------------


def _run(spark: SparkSession, data_dir: str, job: str, outputs: Sequence[str]) -> OrderStreamState:
    from lakecheck.plans.incremental import full_load_state
    from lakecheck.plans.layered import distinct_order_keys
    from lakecheck.session import job_folder
    from lakecheck.sources.feeds import read_order_feed
    from lakecheck.sources.store import TableStore

    root = job_folder(spark, job)
    store = TableStore(spark, f"{root}/tables")
    full = full_load_state(spark, data_dir)
    state = OrderStreamState(
        full_silver=store.write(retail.SILVER_ORDERS, full.silver),
        loaded_keys=store.write("full_load_keys", distinct_order_keys(read_order_feed(spark, data_dir))),
        customers=store.write(retail.SILVER_CUSTOMERS, full.customers),
        products=store.write(retail.SILVER_PRODUCTS, full.products),
        root=f"{root}/stream",
    )
    source = read_batch_stream(spark, stream_path(data_dir, "order_batches"))
    run_order_stream(spark, source, state, f"{root}/checkpoints", outputs=outputs)
    return state


def stream_order_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order batches into silver; return silver orders after the whole stream."""
    state = _run(spark, data_dir, "stream_order_ingest", ["silver", "rejections"])
    return current_silver(spark, state)


def stream_rejections_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the batches and return the first rejected row per order key and reason after the whole stream."""
    state = _run(spark, data_dir, "stream_rejections", ["rejections"])
    return current_rejections(spark, state)


def stream_rejection_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the batches and return rejected lines per reason after the whole stream."""
    state = _run(spark, data_dir, "stream_rejection_counts", ["counts"])
    return current_rejection_counts(spark, state)


def stream_gold_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the batches and return the gold totals after the whole stream."""
    state = _run(spark, data_dir, "stream_gold_totals", ["silver"])
    return current_gold(spark, state)


# ---------------------------------------------------------------------------
# The same results stated in SQL (DuckDB dialect), used by the tests
# ---------------------------------------------------------------------------

STREAM_REJECTION_COUNTS_SQL = (
    BATCH_PRELUDE
    + """SELECT rejection_reason, count(*)::BIGINT AS rejected_rows
FROM (SELECT DISTINCT source_file, line_number, rejection_reason FROM routed_batches
      WHERE rejection_reason IS NOT NULL)
GROUP BY rejection_reason"""
)

STREAM_GOLD_TOTALS_SQL = (
    "SELECT region, count(*)::BIGINT AS order_count, sum(order_amount)::DECIMAL(18,2) AS total_order_amount\n"
    "FROM (" + RERUN_SAFE_SILVER_SQL + ") GROUP BY region"
)
