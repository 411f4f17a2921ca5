"""Jobs on the small copy of the tables with NULLs, repeated rows and repeated keys (when present)."""

from __future__ import annotations

import os

import pytest
from conftest import assert_same_bag, data_root, duck_views

from lakecheck.plans import incremental as I
from lakecheck.plans import layered as L
from lakecheck.plans import reporting as R
from lakecheck.plans import warehouse as W


@pytest.fixture(scope="module")
def odd_dir():
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows copy of the tables next to the size folders")
    return path


CASES = [
    (L.silver_orders_job, L.SILVER_ORDERS_SQL),
    (L.silver_rejections_job, L.SILVER_REJECTIONS_SQL),
    (L.duplicate_rank_job, L.DUPLICATE_RANK_SQL),
    (W.merge_order_changes_job, W.MERGED_STORE_SQL),
    (I.incremental_rerun_safe_job, I.RERUN_SAFE_SILVER_SQL),
    (I.incremental_append_job, I.APPEND_SILVER_SQL),
    (R.check_role_isolation_job, R.ROLE_ISOLATION_SQL),
    (R.role_report_job, R.ROLE_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows_match_sql(spark, odd_dir, job, sql):
    assert_same_bag(job(spark, odd_dir), duck_views(odd_dir), sql)
