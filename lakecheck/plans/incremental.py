"""Incremental order batches on top of the full load.

Two behaviours are provided:

* **append** (:func:`apply_batches_append`): batches apply in arrival order;
  a row is a replay when its key is in silver at the start of its batch (the
  full load plus rows accepted from earlier batches).  A rerun turns every
  accepted row into a replay rejection.
* **rerun-safe** (:func:`apply_batches_rerun_safe`): replays are judged
  against the full-load feed keys, and the result keeps one row per key, so
  applying the batches again, or a batch twice, changes nothing.

The arrival order is never replayed one batch at a time.  For the append
behaviour, the batch in which a key is first accepted is found by one
aggregation (the least ``(arrived_at, batch_id)`` among rows that would pass
every other rule); a row is then a replay exactly when its batch comes after
that one.  All batches are routed in a single distributed pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.operators.keys import attach_scalars, first_per_key, join_null_safe
from lakecheck.operators.routing import Rule, classify, flag_keys, lookup, outside_domain
from lakecheck.plans import retail
from lakecheck.plans.layered import (
    FULL_LOAD_PRELUDE,
    accepted_orders,
    distinct_order_keys,
    gold_summary,
    rejected_orders,
    route_full_load,
    silver_customers,
    silver_products,
    standardize_orders,
)
from lakecheck.sources.feeds import (
    LOCATION_COLUMNS,
    read_customer_feed,
    read_order_batches,
    read_order_feed,
    read_product_feed,
)
from lakecheck.sources.store import TableStore

BATCH_KEYS = ["batch_id", "arrived_at"]
SILVER_COLUMNS = [*retail.ORDER_COLUMNS, "region"]
REJECTION_COLUMNS = [*retail.ORDER_COLUMNS, "rejection_reason"]


def standardize_batches(batches: DataFrame) -> DataFrame:
    """Batch rows standardized like the full load, keeping batch id and arrival time."""
    return standardize_orders(batches, carry=BATCH_KEYS)


def batch_order() -> list[Column]:
    """Arrival order of batch rows: arrival time, batch id, then landing position."""
    return [F.col("arrived_at"), F.col("batch_id"), F.col("source_file"), F.col("line_number")]


def _batch_checks(df: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    looked = lookup(df, customers, "customer_id", "customer_id", ["region"], "_known_customer")
    looked = lookup(looked, products, "product_id", "product_id", [], "_known_product")
    return looked.withColumns(
        {
            "_bad_customer": F.col("customer_id").isNull()
            | (F.col("customer_id") == "")
            | ~F.col("_known_customer"),
            "_bad_product": ~F.col("_known_product"),
            "_bad_status": outside_domain("order_status", retail.VALID_ORDER_STATUSES),
        }
    )


def _reason(replay: Column) -> list[Rule]:
    return [
        Rule(retail.UNKNOWN_CUSTOMER, F.col("_bad_customer")),
        Rule(retail.UNKNOWN_PRODUCT, F.col("_bad_product")),
        Rule(retail.DUPLICATE_REPLAY, replay),
        Rule(retail.INVALID_STATUS, F.col("_bad_status")),
    ]


def _flag_keys(df: DataFrame, keys: DataFrame, flag: str) -> DataFrame:
    return flag_keys(df, keys, "order_id", flag)


ROUTED_BATCH_COLUMNS = [*BATCH_KEYS, *retail.ORDER_COLUMNS, *LOCATION_COLUMNS, "region", "rejection_reason"]


def route_batches_rerun_safe(
    std_batches: DataFrame, customers: DataFrame, products: DataFrame, loaded_keys: DataFrame
) -> DataFrame:
    """Route every batch row; a replay is a key found in ``loaded_keys`` (the full-load feed keys)."""
    checked = _flag_keys(_batch_checks(std_batches, customers, products), loaded_keys, "_loaded")
    return classify(checked, _reason(F.col("_loaded"))).select(*ROUTED_BATCH_COLUMNS)


def route_batches_append(
    std_batches: DataFrame, customers: DataFrame, products: DataFrame, silver_state: DataFrame
) -> DataFrame:
    """Route every batch row as if the batches were applied one at a time in arrival order.

    ``silver_state`` holds the silver orders before the first batch.
    """
    checked = _flag_keys(_batch_checks(std_batches, customers, products), silver_state, "_in_state")
    batch_pos = F.struct(F.col("arrived_at"), F.col("batch_id"))
    would_accept = (
        ~F.col("_bad_customer") & ~F.col("_bad_product") & ~F.col("_bad_status") & ~F.col("_in_state")
        & F.col("order_id").isNotNull()
    )
    first_accept = (
        checked.where(would_accept)
        .groupBy("order_id")
        .agg(F.min(batch_pos).alias("_first_batch"))
    )
    with_first = checked.join(first_accept, "order_id", "left")
    replay = F.col("_in_state") | (F.col("_first_batch").isNotNull() & (batch_pos > F.col("_first_batch")))
    return classify(with_first, _reason(replay)).select(*ROUTED_BATCH_COLUMNS)


def added_orders(silver: DataFrame, accepted_batch_rows: DataFrame) -> DataFrame:
    """What the batches add to ``silver``: the first accepted row of every order key that it does not hold."""
    batch = accepted_batch_rows.select(*SILVER_COLUMNS, "arrived_at", "batch_id", *LOCATION_COLUMNS)
    first = first_per_key(batch, ["order_id"], batch_order())
    return join_null_safe(first, silver.select("order_id"), ["order_id"], "left_anti").select(*SILVER_COLUMNS)


def keep_first_per_key(full_load_silver: DataFrame, accepted_batch_rows: DataFrame) -> DataFrame:
    """One row per order key: a full-load row wins, else the first accepted batch row.

    The full load has each key once, so its rows stay as they are, and only its keys are compared with the batches.
    """
    return full_load_silver.select(*SILVER_COLUMNS).unionByName(added_orders(full_load_silver, accepted_batch_rows))


def first_rejection_per_key(rejected_batch_rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One rejected batch row per (order key, reason): the first in arrival order, with the ``keep`` columns at the end."""
    cols = ["order_id", "rejection_reason", "batch_id", *[c for c in retail.ORDER_COLUMNS if c != "order_id"]]
    picked = first_per_key(
        rejected_batch_rows.select(*cols, "arrived_at", "source_file", "line_number"),
        ["order_id", "rejection_reason"],
        batch_order(),
    )
    return picked.select(*cols, *keep)


@dataclass
class FullLoadState:
    """The cleansed dimensions and the routed full load that every batch is judged against."""

    customers: DataFrame
    products: DataFrame
    lines: DataFrame

    @property
    def silver(self) -> DataFrame:
        return accepted_orders(self.lines)

    @property
    def rejections(self) -> DataFrame:
        return rejected_orders(self.lines)

    def stored(self, store: TableStore) -> FullLoadState:
        """The same state read back from stored tables, so later uses do not route the load again."""
        return FullLoadState(
            store.write(retail.SILVER_CUSTOMERS, self.customers),
            store.write(retail.SILVER_PRODUCTS, self.products),
            store.write("routed_full_load", self.lines),
        )


def full_load_state(spark: SparkSession, data_dir: str) -> FullLoadState:
    customers = silver_customers(read_customer_feed(spark, data_dir))
    products = silver_products(read_product_feed(spark, data_dir))
    lines = route_full_load(standardize_orders(read_order_feed(spark, data_dir)), customers, products)
    return FullLoadState(customers, products, lines)


def read_std_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardize_batches(read_order_batches(spark, data_dir))


# ---------------------------------------------------------------------------
# Applying the batches
# ---------------------------------------------------------------------------


def accepted_batch_rows(routed_batches: DataFrame) -> DataFrame:
    return routed_batches.where(F.col("rejection_reason").isNull())


def rejected_batch_rows(routed_batches: DataFrame) -> DataFrame:
    return routed_batches.where(F.col("rejection_reason").isNotNull())


def apply_batches_append(
    silver_state: DataFrame, std_batches: DataFrame, customers: DataFrame, products: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Append-style load: (silver after all batches, rejected batch rows with reason)."""
    routed = route_batches_append(std_batches, customers, products, silver_state)
    silver = silver_state.select(*SILVER_COLUMNS).unionByName(accepted_batch_rows(routed).select(*SILVER_COLUMNS))
    return silver, rejected_batch_rows(routed).select(*REJECTION_COLUMNS)


def apply_batches_rerun_safe(
    full_load_silver: DataFrame,
    loaded_keys: DataFrame,
    std_batches: DataFrame,
    customers: DataFrame,
    products: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Rerun-safe load: (silver with one row per key, one rejection per key and reason)."""
    routed = route_batches_rerun_safe(std_batches, customers, products, loaded_keys)
    silver = keep_first_per_key(full_load_silver, accepted_batch_rows(routed))
    return silver, first_rejection_per_key(rejected_batch_rows(routed))


def arrival_labels(std_batches: DataFrame, loaded_silver: DataFrame) -> DataFrame:
    """Label each batch row 'replay', 'undated', 'late' or 'on_time' against loaded orders.

    'late' means dated before the latest loaded order date.  That date is a
    one-row aggregate, joined to every row by broadcast.
    """
    latest = loaded_silver.agg(F.max("order_date").alias("_latest_loaded"))
    flagged = attach_scalars(_flag_keys(std_batches, loaded_silver, "_replay"), latest)
    label = (
        F.when(F.col("_replay"), F.lit("replay"))
        .when(F.col("order_date").isNull(), F.lit("undated"))
        .when(F.col("order_date") < F.col("_latest_loaded"), F.lit("late"))
        .otherwise(F.lit("on_time"))
    )
    return flagged.withColumn("arrival_label", label).drop("_replay", "_latest_loaded")


# ---------------------------------------------------------------------------
# Jobs over a folder of landed tables
# ---------------------------------------------------------------------------


def _rerun_safe_routing(spark: SparkSession, data_dir: str, state: FullLoadState) -> DataFrame:
    loaded_keys = distinct_order_keys(read_order_feed(spark, data_dir))
    return route_batches_rerun_safe(read_std_batches(spark, data_dir), state.customers, state.products, loaded_keys)


def append_batches_to_store(
    store: TableStore, silver: DataFrame, std_batches: DataFrame, state: FullLoadState
) -> tuple[DataFrame, DataFrame]:
    """Append-style load into stored tables: the new versions of silver orders and rejections.

    The batches are routed once, and only the rows that they add are written.
    """
    routed = store.write("routed_batches", route_batches_append(std_batches, state.customers, state.products, silver))
    rejections = store.append(retail.SILVER_REJECTIONS, rejected_batch_rows(routed).select(*REJECTION_COLUMNS))
    return store.append(retail.SILVER_ORDERS, accepted_batch_rows(routed).select(*SILVER_COLUMNS)), rejections


def incremental_append_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every batch append-style and store the new table versions; return final silver."""
    store = TableStore.for_job(spark, "incremental_append")
    state = full_load_state(spark, data_dir).stored(store)
    silver0 = store.write(retail.SILVER_ORDERS, state.silver)
    store.write(retail.SILVER_REJECTIONS, state.rejections)
    silver, _ = append_batches_to_store(store, silver0, read_std_batches(spark, data_dir), state)
    store.write(retail.GOLD_REGION_SUMMARY, gold_summary(silver))
    return silver


def add_batches_to_store(
    store: TableStore, silver: DataFrame, loaded_keys: DataFrame, std_batches: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Rerun-safe load into stored tables: the new version of silver orders, whose current one is ``silver``.

    The batches are routed once, and only the orders that they add are written.  Rejections of earlier calls stay.
    """
    routed = store.write("routed_batches", route_batches_rerun_safe(std_batches, customers, products, loaded_keys))
    rejections = first_rejection_per_key(rejected_batch_rows(routed))
    if store.exists("batch_rejections"):
        both = store.read("batch_rejections").withColumn("_call", F.lit(0)).unionByName(
            rejections.withColumn("_call", F.lit(1))
        )
        rejections = first_per_key(both, ["order_id", "rejection_reason"], [F.col("_call")]).drop("_call")
    store.write("batch_rejections", rejections)
    silver = store.append(retail.SILVER_ORDERS, added_orders(silver, accepted_batch_rows(routed)))
    store.write(retail.GOLD_REGION_SUMMARY, gold_summary(silver))
    return silver


def incremental_rerun_safe_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every batch rerun-safe and store the new versions; return final silver."""
    store = TableStore.for_job(spark, "incremental_rerun_safe")
    customers = store.write(retail.SILVER_CUSTOMERS, silver_customers(read_customer_feed(spark, data_dir)))
    products = store.write(retail.SILVER_PRODUCTS, silver_products(read_product_feed(spark, data_dir)))
    feed = read_order_feed(spark, data_dir)
    silver = store.write(retail.SILVER_ORDERS, accepted_orders(route_full_load(standardize_orders(feed), customers, products)))
    batches = read_std_batches(spark, data_dir)
    return add_batches_to_store(store, silver, distinct_order_keys(feed), batches, customers, products)


def apply_batches_to_store(store: TableStore, std_batches: DataFrame) -> DataFrame:
    """Apply batches to the tables that the layered load left in ``store``; return the new silver orders.

    Rejections of earlier calls stay, and the same batches applied again leave
    the same tables.
    """
    return add_batches_to_store(
        store,
        store.read(retail.SILVER_ORDERS),
        distinct_order_keys(store.read(retail.BRONZE_ORDERS)),
        std_batches,
        store.read(retail.SILVER_CUSTOMERS),
        store.read(retail.SILVER_PRODUCTS),
    )


def incremental_rejections_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected batch rows under the rerun-safe rules, one per order key and reason."""
    state = full_load_state(spark, data_dir)
    routed = _rerun_safe_routing(spark, data_dir, state)
    return first_rejection_per_key(rejected_batch_rows(routed))


def check_batch_arrivals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every batch row as replay, undated, late or on time against the full load."""
    state = full_load_state(spark, data_dir)
    labelled = arrival_labels(read_std_batches(spark, data_dir), state.silver)
    return labelled.select("batch_id", "source_file", "line_number", "order_id", "order_date", "arrival_label")


def batch_quality_report(routed_batches: DataFrame, loaded_silver: DataFrame) -> DataFrame:
    """Per batch: rows received, accepted, rejected per reason, and late rows."""
    labelled = arrival_labels(routed_batches, loaded_silver)
    reason = F.col("rejection_reason")

    def count_reason(r: str) -> Column:
        return F.count(F.when(reason == F.lit(r), 1)).cast("bigint")

    return labelled.groupBy("batch_id", "arrived_at").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(reason.isNull(), 1)).cast("bigint").alias("accepted_rows"),
        count_reason(retail.UNKNOWN_CUSTOMER).alias("unknown_customer_rows"),
        count_reason(retail.UNKNOWN_PRODUCT).alias("unknown_product_rows"),
        count_reason(retail.DUPLICATE_REPLAY).alias("replay_rows"),
        count_reason(retail.INVALID_STATUS).alias("invalid_status_rows"),
        F.count(F.when(F.col("arrival_label") == "late", 1)).cast("bigint").alias("late_rows"),
    )


def batch_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: rows received, accepted, rejected per reason, and late rows."""
    state = full_load_state(spark, data_dir).stored(TableStore.for_job(spark, "batch_quality_report"))
    return batch_quality_report(_rerun_safe_routing(spark, data_dir, state), state.silver)


def key_count_drift(table_name: str, once: DataFrame, twice: DataFrame) -> DataFrame:
    """Order keys (NULL as one key) whose row counts differ between two versions of a table."""
    both = once.select("order_id", F.lit(1).alias("_o"), F.lit(0).alias("_t")).unionByName(
        twice.select("order_id", F.lit(0).alias("_o"), F.lit(1).alias("_t"))
    )
    counts = both.groupBy("order_id").agg(F.sum("_o").cast("bigint").alias("rows_once"),
                                          F.sum("_t").cast("bigint").alias("rows_twice"))
    return counts.where(F.col("rows_once") != F.col("rows_twice")).select(
        F.lit(table_name).alias("table_name"), "order_id", "rows_once", "rows_twice"
    )


def rerun_drift_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the append-style load twice and list keys whose silver or rejection counts moved."""
    store = TableStore.for_job(spark, "rerun_drift_check")
    state = full_load_state(spark, data_dir).stored(store)
    batches = store.write("std_batches", read_std_batches(spark, data_dir))
    silver0 = store.write(retail.SILVER_ORDERS, state.silver)
    store.write(retail.SILVER_REJECTIONS, state.rejections)
    silver1, rejections1 = append_batches_to_store(store, silver0, batches, state)
    silver2, rejections2 = append_batches_to_store(store, silver1, batches, state)
    return key_count_drift(retail.SILVER_ORDERS, silver1, silver2).unionByName(
        key_count_drift(retail.SILVER_REJECTIONS, rejections1, rejections2)
    )


def routing_balance(full_lines: DataFrame, full_input: DataFrame, batch_routed: DataFrame) -> DataFrame:
    """Per load stage: input rows against accepted plus rejected rows.

    The full load's input is counted on the feed itself and its outcomes on
    the routed lines, so a row lost or doubled by routing shows as imbalance.
    """
    tagged = full_input.select(
        F.lit(1).alias("_input"), F.lit(0).alias("_accepted"), F.lit(0).alias("_rejected")
    ).unionByName(full_lines.select(F.lit(0).alias("_input"), "_accepted", "_rejected"))
    full = tagged.agg(
        F.sum("_input").cast("bigint").alias("input_rows"),
        F.sum("_accepted").cast("bigint").alias("accepted_rows"),
        F.sum("_rejected").cast("bigint").alias("rejected_rows"),
    ).select(F.lit("full_load").alias("stage"), "*")
    batch = batch_routed.groupBy(F.col("batch_id").cast("string").alias("stage")).agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count(F.when(F.col("rejection_reason").isNull(), 1)).cast("bigint").alias("accepted_rows"),
        F.count(F.when(F.col("rejection_reason").isNotNull(), 1)).cast("bigint").alias("rejected_rows"),
    )
    counted = full.unionByName(batch)
    return counted.withColumn("balanced", F.col("input_rows") == F.col("accepted_rows") + F.col("rejected_rows"))


def routing_balance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load stage: input rows against accepted plus rejected rows."""
    state = full_load_state(spark, data_dir)
    return routing_balance(state.lines, read_order_feed(spark, data_dir), _rerun_safe_routing(spark, data_dir, state))


def order_routing_trace(
    feed: DataFrame, batches: DataFrame, full_routed: DataFrame, batch_routed: DataFrame, final_silver: DataFrame
) -> DataFrame:
    """Per order key of the feed and the batches: row counts, acceptance and every reason met.

    Counts, flags and reason sets are all aggregated in one pass over the
    union of the inputs; the reason set of a key is bounded by the number of
    reasons, so even a hot key aggregates in constant memory.
    """
    trimmed = F.btrim(F.col("order_id"), F.lit(" "))
    rows = (
        feed.select(trimmed.alias("order_id"), F.lit(1).alias("_feed"), F.lit(0).alias("_batch"),
                    F.lit(None).cast("string").alias("_reason"), F.lit(False).alias("_accepted"))
        .unionByName(batches.select(trimmed.alias("order_id"), F.lit(0).alias("_feed"), F.lit(1).alias("_batch"),
                                    F.lit(None).cast("string").alias("_reason"), F.lit(False).alias("_accepted")))
        .unionByName(full_routed.select("order_id", F.lit(0).alias("_feed"), F.lit(0).alias("_batch"),
                                        F.col("rejection_reason").alias("_reason"), F.lit(False).alias("_accepted")))
        .unionByName(batch_routed.select("order_id", F.lit(0).alias("_feed"), F.lit(0).alias("_batch"),
                                         F.col("rejection_reason").alias("_reason"), F.lit(False).alias("_accepted")))
        .unionByName(final_silver.select("order_id", F.lit(0).alias("_feed"), F.lit(0).alias("_batch"),
                                         F.lit(None).cast("string").alias("_reason"), F.lit(True).alias("_accepted")))
    )
    return rows.groupBy("order_id").agg(
        F.sum("_feed").cast("bigint").alias("feed_rows"),
        F.sum("_batch").cast("bigint").alias("batch_rows"),
        F.max("_accepted").alias("accepted"),
        F.array_sort(F.collect_set("_reason")).alias("reasons"),
    )


def order_routing_trace_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order key: feed and batch rows, final acceptance and every rejection reason met."""
    state = full_load_state(spark, data_dir).stored(TableStore.for_job(spark, "order_routing_trace"))
    batch_routed = _rerun_safe_routing(spark, data_dir, state)
    final_silver = keep_first_per_key(state.silver, accepted_batch_rows(batch_routed))
    return order_routing_trace(
        read_order_feed(spark, data_dir),
        read_order_batches(spark, data_dir),
        state.lines,
        batch_routed,
        final_silver,
    )


# ---------------------------------------------------------------------------
# The same results stated in SQL (DuckDB dialect), used by the tests
# ---------------------------------------------------------------------------

STANDARDIZED_BATCHES_CTE = r"""
std_batches AS (
  SELECT batch_id, arrived_at,
         trim(order_id, ' ') AS order_id,
         CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(order_date, '%Y-%m-%d')::DATE END AS order_date,
         trim(customer_id, ' ') AS customer_id,
         trim(product_id, ' ') AS product_id,
         CASE WHEN regexp_full_match(quantity, '\s*[+-]?[0-9]+\s*')
              THEN TRY_CAST(regexp_replace(quantity, '^\s+|\s+$', '', 'g') AS INTEGER) END AS quantity,
         CASE WHEN regexp_full_match(unit_price, '\s*[+-]?[0-9]+(\.[0-9]{0,2})?\s*')
              THEN TRY_CAST(regexp_replace(unit_price, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)) END AS unit_price,
         CASE WHEN regexp_full_match(order_amount, '\s*[+-]?[0-9]+(\.[0-9]{0,2})?\s*')
              THEN TRY_CAST(regexp_replace(order_amount, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)) END AS order_amount,
         trim(order_status, ' ') AS order_status,
         source_file, line_number
  FROM order_batches
),
full_silver AS (
  SELECT order_id, order_date, customer_id, product_id, quantity, unit_price, order_amount, order_status, region
  FROM routed_orders WHERE rejection_reason IS NULL
),
checked_batches AS (
  SELECT b.*, c.region,
         (b.customer_id IS NULL OR b.customer_id = '' OR c.customer_id IS NULL) AS bad_customer,
         (p.product_id IS NULL) AS bad_product,
         (b.order_status IS NULL OR b.order_status NOT IN ('Shipped', 'Processing', 'Cancelled')) AS bad_status
  FROM std_batches b
  LEFT JOIN silver_customers c ON b.customer_id = c.customer_id
  LEFT JOIN silver_products p ON b.product_id = p.product_id
),
feed_keys AS (
  SELECT DISTINCT trim(order_id, ' ') AS order_id FROM order_feed WHERE order_id IS NOT NULL
),
routed_batches AS (
  SELECT b.*,
         CASE WHEN bad_customer THEN 'Unknown CustomerID'
              WHEN bad_product THEN 'Unknown ProductID'
              WHEN k.order_id IS NOT NULL THEN 'Duplicate replay'
              WHEN bad_status THEN 'Invalid OrderStatus'
         END AS rejection_reason
  FROM checked_batches b LEFT JOIN feed_keys k ON b.order_id = k.order_id
)"""

BATCH_PRELUDE = FULL_LOAD_PRELUDE.rstrip() + "," + STANDARDIZED_BATCHES_CTE + "\n"

RERUN_SAFE_SILVER_SQL = (
    BATCH_PRELUDE
    + """, candidates AS (
  SELECT *, 0 AS src, NULL::TIMESTAMP AS arrived_at, NULL::BIGINT AS batch_id,
         NULL::VARCHAR AS source_file, NULL::INTEGER AS line_number
  FROM full_silver
  UNION ALL
  SELECT order_id, order_date, customer_id, product_id, quantity, unit_price, order_amount, order_status, region,
         1, arrived_at, batch_id, source_file, line_number
  FROM routed_batches WHERE rejection_reason IS NULL
)
SELECT order_id, order_date, customer_id, product_id, quantity, unit_price, order_amount, order_status, region
FROM (SELECT *, row_number() OVER (PARTITION BY order_id
                                   ORDER BY src, arrived_at, batch_id, source_file, line_number) AS rn
      FROM candidates)
WHERE rn = 1"""
)

INCREMENTAL_REJECTIONS_SQL = (
    BATCH_PRELUDE
    + """SELECT order_id, rejection_reason, batch_id, order_date, customer_id, product_id, quantity, unit_price,
       order_amount, order_status
FROM (SELECT *, row_number() OVER (PARTITION BY order_id, rejection_reason
                                   ORDER BY arrived_at, batch_id, source_file, line_number) AS rn
      FROM routed_batches WHERE rejection_reason IS NOT NULL)
WHERE rn = 1"""
)

APPEND_SILVER_SQL = (
    BATCH_PRELUDE
    + """, batch_rank AS (
  SELECT batch_id, arrived_at, dense_rank() OVER (ORDER BY arrived_at, batch_id) AS pos
  FROM (SELECT DISTINCT batch_id, arrived_at FROM std_batches)
),
staged AS (
  SELECT b.*, r.pos,
         coalesce(b.order_id IN (SELECT order_id FROM full_silver WHERE order_id IS NOT NULL), false) AS in_state
  FROM checked_batches b JOIN batch_rank r USING (batch_id, arrived_at)
),
first_accept AS (
  SELECT order_id, min(pos) AS first_pos FROM staged
  WHERE NOT bad_customer AND NOT bad_product AND NOT bad_status AND NOT in_state AND order_id IS NOT NULL
  GROUP BY order_id
)
SELECT order_id, order_date, customer_id, product_id, quantity, unit_price, order_amount, order_status, region
FROM full_silver
UNION ALL
SELECT s.order_id, s.order_date, s.customer_id, s.product_id, s.quantity, s.unit_price, s.order_amount,
       s.order_status, s.region
FROM staged s LEFT JOIN first_accept f ON s.order_id = f.order_id
WHERE NOT s.bad_customer AND NOT s.bad_product AND NOT s.bad_status AND NOT s.in_state
  AND (f.first_pos IS NULL OR s.pos <= f.first_pos)"""
)

BATCH_ARRIVALS_SQL = (
    BATCH_PRELUDE
    + """SELECT batch_id, source_file, line_number, order_id, order_date,
       CASE WHEN order_id IN (SELECT order_id FROM full_silver WHERE order_id IS NOT NULL) THEN 'replay'
            WHEN order_date IS NULL THEN 'undated'
            WHEN order_date < (SELECT max(order_date) FROM full_silver) THEN 'late'
            ELSE 'on_time' END AS arrival_label
FROM std_batches"""
)

BATCH_QUALITY_SQL = (
    BATCH_PRELUDE
    + """SELECT batch_id, arrived_at, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE rejection_reason IS NULL)::BIGINT AS accepted_rows,
       count(*) FILTER (WHERE rejection_reason = 'Unknown CustomerID')::BIGINT AS unknown_customer_rows,
       count(*) FILTER (WHERE rejection_reason = 'Unknown ProductID')::BIGINT AS unknown_product_rows,
       count(*) FILTER (WHERE rejection_reason = 'Duplicate replay')::BIGINT AS replay_rows,
       count(*) FILTER (WHERE rejection_reason = 'Invalid OrderStatus')::BIGINT AS invalid_status_rows,
       count(*) FILTER (WHERE NOT coalesce(order_id IN (SELECT order_id FROM full_silver
                                                        WHERE order_id IS NOT NULL), false)
                          AND order_date < (SELECT max(order_date) FROM full_silver))::BIGINT AS late_rows
FROM routed_batches GROUP BY batch_id, arrived_at"""
)

ROUTING_BALANCE_SQL = (
    BATCH_PRELUDE
    + """SELECT stage, count(*)::BIGINT AS input_rows,
       count(*) FILTER (WHERE rejection_reason IS NULL)::BIGINT AS accepted_rows,
       count(*) FILTER (WHERE rejection_reason IS NOT NULL)::BIGINT AS rejected_rows,
       true AS balanced
FROM (SELECT 'full_load' AS stage, rejection_reason FROM routed_orders
      UNION ALL SELECT batch_id::VARCHAR, rejection_reason FROM routed_batches)
GROUP BY stage"""
)

ORDER_ROUTING_TRACE_SQL = (
    BATCH_PRELUDE
    + """, candidates AS (
  SELECT order_id, 0 AS src, NULL::TIMESTAMP AS arrived_at, NULL::BIGINT AS batch_id,
         NULL::VARCHAR AS source_file, NULL::INTEGER AS line_number
  FROM full_silver
  UNION ALL
  SELECT order_id, 1, arrived_at, batch_id, source_file, line_number
  FROM routed_batches WHERE rejection_reason IS NULL
),
accepted_keys AS (SELECT DISTINCT order_id FROM candidates),
events AS (
  SELECT trim(order_id, ' ') AS order_id, 1 AS f, 0 AS b, NULL::VARCHAR AS reason FROM order_feed
  UNION ALL SELECT trim(order_id, ' '), 0, 1, NULL FROM order_batches
  UNION ALL SELECT order_id, 0, 0, rejection_reason FROM routed_orders
  UNION ALL SELECT order_id, 0, 0, rejection_reason FROM routed_batches
)
SELECT e.order_id, sum(f)::BIGINT AS feed_rows, sum(b)::BIGINT AS batch_rows,
       bool_or(a.order_id IS NOT NULL OR (e.order_id IS NULL AND EXISTS (
         SELECT 1 FROM accepted_keys WHERE order_id IS NULL))) AS accepted,
       coalesce(list_sort(list_distinct(list(reason) FILTER (WHERE reason IS NOT NULL))), []) AS reasons
FROM events e LEFT JOIN accepted_keys a ON e.order_id = a.order_id
GROUP BY e.order_id"""
)

RERUN_DRIFT_SQL = (
    BATCH_PRELUDE
    + """, batch_rank AS (
  SELECT batch_id, arrived_at, dense_rank() OVER (ORDER BY arrived_at, batch_id) AS pos
  FROM (SELECT DISTINCT batch_id, arrived_at FROM std_batches)
),
staged AS (
  SELECT b.order_id, NOT (b.bad_customer OR b.bad_product OR b.bad_status) AS passes, r.pos
  FROM checked_batches b JOIN batch_rank r USING (batch_id, arrived_at)
),
keys0 AS (SELECT DISTINCT order_id FROM full_silver WHERE order_id IS NOT NULL),
s1 AS (SELECT *, coalesce(order_id IN (SELECT order_id FROM keys0), false) AS in_state FROM staged),
f1 AS (SELECT order_id, min(pos) AS first_pos FROM s1
       WHERE passes AND NOT in_state AND order_id IS NOT NULL GROUP BY order_id),
run1 AS (
  SELECT s1.order_id, s1.passes AND NOT s1.in_state AND (f1.first_pos IS NULL OR s1.pos <= f1.first_pos) AS acc
  FROM s1 LEFT JOIN f1 ON s1.order_id = f1.order_id
),
keys1 AS (SELECT order_id FROM keys0 UNION SELECT order_id FROM run1 WHERE acc AND order_id IS NOT NULL),
s2 AS (SELECT *, coalesce(order_id IN (SELECT order_id FROM keys1), false) AS in_state FROM staged),
f2 AS (SELECT order_id, min(pos) AS first_pos FROM s2
       WHERE passes AND NOT in_state AND order_id IS NOT NULL GROUP BY order_id),
run2 AS (
  SELECT s2.order_id, s2.passes AND NOT s2.in_state AND (f2.first_pos IS NULL OR s2.pos <= f2.first_pos) AS acc
  FROM s2 LEFT JOIN f2 ON s2.order_id = f2.order_id
),
events AS (
  SELECT order_id, 1 AS silver_once, 1 AS silver_twice, 0 AS rej_once, 0 AS rej_twice FROM full_silver
  UNION ALL SELECT order_id, 0, 0, 1, 1 FROM routed_orders WHERE rejection_reason IS NOT NULL
  UNION ALL SELECT order_id, CASE WHEN acc THEN 1 ELSE 0 END, CASE WHEN acc THEN 1 ELSE 0 END,
                   CASE WHEN acc THEN 0 ELSE 1 END, CASE WHEN acc THEN 0 ELSE 1 END FROM run1
  UNION ALL SELECT order_id, 0, CASE WHEN acc THEN 1 ELSE 0 END, 0, CASE WHEN acc THEN 0 ELSE 1 END FROM run2
),
per_key AS (
  SELECT order_id, sum(silver_once) AS so, sum(silver_twice) AS st, sum(rej_once) AS ro, sum(rej_twice) AS rt
  FROM events GROUP BY order_id
)
SELECT 'silver_orders' AS table_name, order_id, so::BIGINT AS rows_once, st::BIGINT AS rows_twice
FROM per_key WHERE so <> st
UNION ALL
SELECT 'silver_order_rejections', order_id, ro::BIGINT, rt::BIGINT FROM per_key WHERE ro <> rt"""
)
