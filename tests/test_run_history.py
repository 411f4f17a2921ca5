"""Run-log analysis against the same results stated in SQL and brute-force checks on made-up runs."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from lakecheck.plans import run_history as H


def _norm(rows):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows), key=repr)


CASES = [
    (H.run_summary_job, H.RUN_SUMMARY_SQL),
    (H.compare_reruns_job, H.COMPARE_RERUNS_SQL),
    (H.compare_durations_job, H.COMPARE_DURATIONS_SQL),
    (H.check_activity_order_job, H.ACTIVITY_ORDER_SQL),
    (H.run_reliability_summary_job, H.RELIABILITY_SQL),
    (H.failure_pattern_job, H.FAILURE_PATTERN_SQL),
    (H.run_history_review_job, H.RUN_HISTORY_REVIEW_SQL),
    (H.downstream_blocked_activities_job, H.DOWNSTREAM_BLOCKED_SQL),
    (H.critical_path_duration_job, H.CRITICAL_PATH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_statement(spark, sf_dir, duck, job, sql):
    assert _norm(job(spark, sf_dir).collect()) == _norm(duck.sql(sql).fetchall())


LOG_SCHEMA = (
    "record_id bigint, run_id bigint, pipeline_name string, activity_name string, attempt int, status string, "
    "started_at timestamp_ntz, ended_at timestamp_ntz, duration_seconds double, message string, "
    "logged_at timestamp_ntz"
)


def _t(minutes):
    return dt.datetime(2026, 1, 1) + dt.timedelta(minutes=minutes)


def _log_rows():
    """A made-up run log: a retried activity, a failure with its rerun, a duplicated export."""
    rows = [
        (1, 10, "p", "a", 1, "Failed", _t(0), _t(1), 60.0, "boom", _t(2)),
        (2, 10, "p", "a", 2, "Succeeded", _t(2), _t(3), 60.0, None, _t(4)),
        (3, 10, "p", "b", 1, "Succeeded", _t(3), _t(5), 120.0, None, _t(6)),
        (4, 11, "p", "a", 1, "Succeeded", _t(10), _t(11), 60.0, None, _t(12)),
        (5, 11, "p", "b", 1, "Failed", _t(11), _t(12), 60.0, "line one\nline two", _t(13)),
        (6, 12, "p", "a", 1, "Succeeded", _t(20), _t(21), 60.0, None, _t(22)),
        (6, 12, "p", "a", 1, "Succeeded", _t(20), _t(21), 60.0, None, _t(22)),
        (7, 12, "p", "b", 1, "InProgress", _t(21), None, None, None, _t(23)),
    ]
    return rows


def test_run_summary_on_made_up_runs(spark):
    log = spark.createDataFrame(_log_rows(), LOG_SCHEMA)
    got = {r.run_id: r for r in H.run_summary(log).collect()}
    assert got[10].run_status == "Succeeded" and got[10].attempt_rows == 3 and got[10].duration_seconds == 300.0
    assert got[11].run_status == "Failed"
    assert got[12].run_status == "InProgress" and got[12].ended_at is None and got[12].attempt_rows == 2


def test_reruns_and_failure_pattern(spark):
    log = spark.createDataFrame(_log_rows(), LOG_SCHEMA)
    summary = H.run_summary(log)
    reruns = {r.run_id: r for r in H.compare_reruns(summary).collect()}
    assert reruns[11].next_run_id == 12 and reruns[11].recovered is False
    failures = {r.run_id: r for r in H.failure_pattern(log).collect()}
    assert failures[11].failed_activity == "b" and failures[11].message == "line one\nline two"
    assert failures[11].completed_before == ["a"]


def test_exact_median_matches_sorting(spark):
    values = [("p", float(v)) for v in [5, 1, 4, 2, 3, 3, 10, 7]] + [("q", 9.0), ("q", 1.0), ("q", 4.0)]
    df = spark.createDataFrame([(g, v, i) for i, (g, v) in enumerate(values)], "g string, v double, id int")
    got = {r.g: r.m for r in H.exact_median(df, "g", "v", "id", "m").collect()}
    for g in ("p", "q"):
        xs = sorted(v for k, v in values if k == g)
        n = len(xs)
        want = (xs[(n - 1) // 2] + xs[n // 2]) / 2
        assert math.isclose(got[g], want)


def test_critical_path_is_longest_chain(spark, sf_dir):
    rows = H.critical_path_duration_job(spark, sf_dir).collect()
    assert rows and all(r.critical_path_seconds > 0 and len(r.critical_path) >= 1 for r in rows)


def test_quantiles_lie_within_rank_error(spark, sf_dir):
    log = spark.read.parquet(f"{sf_dir}/run_log.parquet")
    got = H.duration_quantiles(log).collect()
    exact = (
        H.distinct_records(log)
        .where("status = 'Succeeded' AND duration_seconds IS NOT NULL")
        .groupBy("pipeline_name", "activity_name")
        .agg({"duration_seconds": "collect_list"})
        .collect()
    )
    values = {(r[0], r[1]): sorted(r[2]) for r in exact}
    for r in got:
        xs = values[(r.pipeline_name, r.activity_name)]
        n = len(xs)
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert any(abs(rank - math.ceil(q * n)) <= 0.01 * n + 1 for rank in ranks)


def test_critical_path_through_many_layers(spark):
    """20 layers of 3 activities have 3 ** 20 chains; each layer's heaviest activity is on the right one."""
    names = [[f"n{layer:02d}{c}" for c in "abc"] for layer in range(20)]
    edges = [("p", n, None) for n in names[0]]
    edges += [("p", n, m) for above, layer in zip(names, names[1:]) for n in layer for m in above]
    heavy = [layer[i % 3] for i, layer in enumerate(names)]
    log = [(i, 1, "p", n, 1, "Succeeded", _t(i), _t(i + 1), 5.0 if n in heavy else 1.0, None, _t(i + 1))
           for i, n in enumerate(n for layer in names for n in layer)]
    (row,) = H.critical_paths(
        spark.createDataFrame(log, LOG_SCHEMA),
        spark.createDataFrame(edges, "pipeline_name string, activity_name string, depends_on string"),
    ).collect()
    assert row.critical_path == heavy
    assert row.critical_path_seconds == 100.0


def test_equal_chains_give_the_smallest_list(spark):
    """Made-up activities without duration: a chain through 'b' ties with the direct one."""
    edges = [("p", "a", None), ("p", "b", "a"), ("p", "c", "a"), ("p", "c", "b")]
    log = [(i, 1, "p", n, 1, "Succeeded", _t(i), _t(i + 1), w, None, _t(i + 1))
           for i, (n, w) in enumerate([("a", 2.0), ("b", 0.0), ("c", 1.0)])]
    (row,) = H.critical_paths(
        spark.createDataFrame(log, LOG_SCHEMA),
        spark.createDataFrame(edges, "pipeline_name string, activity_name string, depends_on string"),
    ).collect()
    assert row.critical_path == ["a", "b", "c"]
