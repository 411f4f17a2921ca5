"""Warehouse store summaries and changes against the same results stated in SQL."""

from __future__ import annotations

import pytest
from conftest import assert_same_bag

from lakecheck.plans import warehouse as W

CASES = [
    (W.region_summary_job, W.REGION_SUMMARY_SQL),
    (W.region_summary_filtered_job, W.REGION_SUMMARY_NORTH_SQL),
    (W.status_summary_job, W.STATUS_SUMMARY_SQL),
    (W.order_kpis_job, W.ORDER_KPIS_SQL),
    (W.merge_order_changes_job, W.MERGED_STORE_SQL),
    (W.update_then_insert_job, W.UPDATE_THEN_INSERT_SQL),
    (W.repair_order_amounts_job, W.REPAIRED_AMOUNTS_SQL),
    (W.region_snapshot_ctas_job, W.REGION_SNAPSHOT_SQL),
    (W.change_history_job, W.CHANGE_HISTORY_SQL),
    (W.merge_diff_job, W.MERGE_DIFF_SQL),
    (W.stale_snapshot_check_job, W.STALE_SNAPSHOT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_statement(spark, sf_dir, duck, job, sql):
    assert_same_bag(job(spark, sf_dir), duck, sql)


def test_repair_is_idempotent(spark, sf_dir):
    once = W.repair_amounts(W.read_store(spark, sf_dir)).drop("repaired")
    twice = W.repair_amounts(once).drop("repaired")
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_stale_snapshot_is_detected(spark, sf_dir):
    assert W.stale_snapshot_check_job(spark, sf_dir).count() > 0
