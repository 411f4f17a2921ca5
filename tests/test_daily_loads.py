"""Daily loads against the one-pass incremental load, by hand on made-up rows, and stopped between any two writes."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from lakecheck.plans import daily_loads, incremental, retail
from lakecheck.plans.layered import gold_summary
from lakecheck.sources.feeds import BATCH_COLUMNS
from lakecheck.sources.store import TableStore


def ledger(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: (r[0] is not None, r[0], r[1]))


def test_runs_add_up_to_the_one_pass_load(spark, sf_dir):
    store = TableStore.for_job(spark, "ledger")
    rows = ledger(daily_loads.daily_load_ledger_job(spark, sf_dir, store))
    silver = incremental.incremental_rerun_safe_job(spark, sf_dir)
    assert rows[-1][4] == silver.count()
    assert sum(r[2] for r in rows) == rows[-1][4]
    columns = incremental.SILVER_COLUMNS
    stored = store.read(retail.SILVER_ORDERS)
    assert stored.select(*columns).exceptAll(silver.select(*columns)).count() == 0
    rejected = {r.batch_id: r["count"] for r in incremental.incremental_rejections_job(spark, sf_dir).groupBy("batch_id").count().collect()}
    assert {r[1]: r[3] for r in rows[1:]} == rejected
    gold = store.read(retail.GOLD_REGION_SUMMARY).collect()
    assert gold == gold_summary(stored).orderBy("region").collect()
    assert ledger(daily_loads.daily_load_ledger_job(spark, sf_dir, store)) == rows


MORNING, NOON = datetime(2025, 7, 1, 6), datetime(2025, 7, 1, 12, 0, 0, 5)
FEED = "order_id string, order_date string, customer_id string, product_id string, quantity string, unit_price string, " \
       "order_amount string, order_status string, source_file string, line_number int"


def line(key, number, amount="5.00", customer="K", status="Shipped"):
    return (key, "2025-06-30", customer, "P", "1", "5.00", amount, status, "made up", number)


@pytest.fixture(scope="module")
def tables(spark):
    customers = spark.createDataFrame([("K", "n", "East", "SMB", "Y", "c", 2), ("L", "n", "West", "SMB", "Y", "c", 3)],
                                      "customer_id string, customer_name string, region string, customer_type string, "
                                      "is_active string, source_file string, line_number int")
    products = spark.createDataFrame([("P", "n", "Bikes", "5.00", "Y", "p", 2)],
                                     "product_id string, product_name string, category string, standard_price string, "
                                     "is_active string, source_file string, line_number int")
    orders = spark.createDataFrame([line("A", 2), line("A", 3), line("B", 4, customer="?"), line("C", 5, amount=None)], FEED)
    batches = [
        (1, MORNING, *line("D", 2)), (1, MORNING, *line("D", 3, amount="9.00")), (1, MORNING, *line("B", 4)),  # B: a replay
        (1, MORNING, *line(None, 5, customer="L")), (1, MORNING, *line("E", 6, status="?")),
        (2, NOON, *line("D", 2)), (2, NOON, *line("B", 3)), (2, NOON, *line("E", 4)), (2, NOON, *line("E", 5, status="?")),
        (2, NOON, *line(None, 6)), (2, NOON, *line("F", 7, customer=None)), (2, NOON, *line("F", 7, customer=None))]
    schema = ", ".join(f"{c} {t}" for c, t in zip(BATCH_COLUMNS, ("long", "timestamp_ntz"), strict=True))
    return customers, products, orders, incremental.standardize_batches(spark.createDataFrame(batches, f"{schema}, {FEED}"))


WANT = [(None, None, 2, 2, 2, Decimal("5.00")), (MORNING, 1, 2, 2, 4, Decimal("15.00")), (NOON, 2, 1, 1, 5, Decimal("20.00"))]


def run_all(tables, store):
    *feeds, batches = tables
    daily_loads.run_full_load(*feeds, store)
    for arrived_at, batch_id in ((MORNING, 1), (NOON, 2)):
        if (arrived_at, batch_id) not in {(x.arrived_at, x.batch_id) for x in daily_loads.finished_runs(store)}:
            daily_loads.run_batch(batches, arrived_at, batch_id, store)


class Stopped(Exception):
    pass


class StoppingStore(TableStore):
    """A store whose job ends before the next write, once ``left`` writes are done."""

    left = 0

    def write(self, *args, **options):
        self.left -= 1
        if self.left < 0:
            raise Stopped
        return super().write(*args, **options)

    def append(self, name, df):
        if self.versions(name):  # otherwise the write counts
            self.left -= 1
            if self.left < 0:
                raise Stopped
        return super().append(name, df)


def test_made_up_runs_and_a_repeated_batch(spark, tables, tmp_path):
    store = TableStore(spark, str(tmp_path))
    run_all(tables, store)
    assert ledger(store.read(daily_loads.LEDGER).select(*daily_loads.LEDGER_COLUMNS)) == WANT
    daily_loads.run_batch(tables[-1], NOON, 2, store)
    assert ledger(store.read(daily_loads.LEDGER).select(*daily_loads.LEDGER_COLUMNS)) == WANT
    assert store.read(retail.SILVER_ORDERS).count() == 5 and store.read(daily_loads.BATCH_REJECTIONS).count() == 3
    gold = {r.region: (r.order_count, r.total_order_amount) for r in store.read(retail.GOLD_REGION_SUMMARY).collect()}
    assert gold == {"East": (4, Decimal("15.00")), "West": (1, Decimal("5.00"))}


def test_a_run_stopped_between_any_two_writes_goes_on(spark, tables, tmp_path):
    store = StoppingStore(spark, str(tmp_path))
    # The full load makes 7 writes and each batch 4; every try gets one write further in the run that was stopped.
    for writes in (1, 3, 4, 5, 6, 7, 1, 2, 3, 4, 1, 2, 3):
        store.left = writes
        with pytest.raises(Stopped):
            run_all(tables, store)
    store.left = 4
    run_all(tables, store)
    assert store.left == 0
    assert ledger(store.read(daily_loads.LEDGER).select(*daily_loads.LEDGER_COLUMNS)) == WANT
    assert store.read(retail.SILVER_ORDERS).count() == 5 and store.read(daily_loads.BATCH_REJECTIONS).count() == 3
    assert store.read(retail.GOLD_REGION_SUMMARY).agg({"order_count": "sum"}).first()[0] == 5


def test_waiting_batches_run_together_as_if_one_after_the_other(spark, tables, tmp_path):
    one_by_one, together = TableStore(spark, str(tmp_path / "a")), StoppingStore(spark, str(tmp_path / "b"))
    run_all(tables, one_by_one)
    *feeds, batches = tables
    together.left = 7
    daily_loads.run_full_load(*feeds, together)
    for writes in (1, 2, 3, 4):  # stopped between any two writes
        together.left = writes
        with pytest.raises(Stopped):
            daily_loads.run_waiting_batches(batches, together)
    together.left = 5
    daily_loads.run_waiting_batches(batches, together)
    assert together.left == 0  # no write for a single batch
    assert ledger(together.read(daily_loads.LEDGER).select(*daily_loads.LEDGER_COLUMNS)) == WANT
    for name in (retail.SILVER_ORDERS, daily_loads.BATCH_REJECTIONS, retail.GOLD_REGION_SUMMARY):
        one, other = one_by_one.read(name), together.read(name)
        assert one.columns == other.columns and sorted(one.collect(), key=repr) == sorted(other.collect(), key=repr)
    gold = {tuple(r) for r in together.read(daily_loads.GOLD_AFTER_RUNS).collect()}
    assert gold == {(1, "East", 3, Decimal("10.00")), (1, "West", 1, Decimal("5.00")),
                    (2, "East", 4, Decimal("15.00")), (2, "West", 1, Decimal("5.00"))}
    daily_loads.run_waiting_batches(batches, together)
    assert ledger(together.read(daily_loads.LEDGER).select(*daily_loads.LEDGER_COLUMNS)) == WANT
