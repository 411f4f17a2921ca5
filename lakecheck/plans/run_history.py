"""Analysis of scheduler run logs: one row per activity attempt, many pipelines.

Runs are summarised from their attempts; failed runs are explained by their
first failed activity and paired with the next run of the same pipeline; the
dependency graph of each pipeline gives blocked activities and critical
paths.  Exported copies of a record (same ``record_id``) count once.

Per-run work is aggregation by ``run_id`` (a run has a bounded number of
attempts).  "Next run of the pipeline" and the exact median are positional,
and use :mod:`lakecheck.operators.ordering` so that a pipeline with most of
the runs is not handled by one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.operators.graph import dependency_order, heaviest_chain, reachability
from lakecheck.operators.keys import first_per_key
from lakecheck.operators.ordering import next_in_group, with_global_index
from lakecheck.sources.feeds import read_table

SUCCEEDED = "Succeeded"
FAILED = "Failed"
IN_PROGRESS = "InProgress"

def seconds_between(start: Column, end: Column) -> Column:
    return (F.timestamp_diff("MICROSECOND", start, end) / F.lit(1_000_000.0)).cast("double")


def distinct_records(log: DataFrame) -> DataFrame:
    """One row per ``record_id``; exported copies are identical, so any copy is the record."""
    return log.dropDuplicates(["record_id"])


def activity_outcomes(records: DataFrame) -> DataFrame:
    """Per (run, activity): the row of its highest attempt (ties by record id)."""
    order = [F.col("attempt"), F.col("record_id")]
    return first_per_key(records, ["run_id", "activity_name"], order, last=True)


def run_summary(log: DataFrame) -> DataFrame:
    """One row per run: pipeline, start, end, duration, activity count, attempt rows and status.

    A run failed when any activity's highest attempt failed; else it is in
    progress when any is in progress; else it succeeded.  The end is NULL
    while any attempt has no end.
    """
    records = distinct_records(log)
    outcome = activity_outcomes(records).select("run_id", "activity_name", F.col("status").alias("outcome"))
    per_activity = records.groupBy("run_id", "activity_name").agg(
        F.min("pipeline_name").alias("pipeline_name"),
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.max(F.col("ended_at").isNull()).alias("open_end"),
        F.count(F.lit(1)).alias("records"),
    ).join(outcome, ["run_id", "activity_name"])
    return summarize_activities(per_activity)


def summarize_activities(per_activity: DataFrame) -> DataFrame:
    """Run rows from one row per run and activity: start, end, whether an end is open, records, outcome."""
    runs = per_activity.groupBy("run_id").agg(
        F.min("pipeline_name").alias("pipeline_name"),
        F.min("started_at").alias("started_at"),
        F.when(~F.max("open_end"), F.max("ended_at")).alias("ended_at"),
        F.count(F.lit(1)).cast("int").alias("activity_count"),
        F.sum("records").cast("int").alias("attempt_rows"),
        F.max((F.col("outcome") == FAILED).cast("int")).alias("_failed"),
        F.max((F.col("outcome") == IN_PROGRESS).cast("int")).alias("_open"),
    )
    status = (
        F.when(F.col("_failed") == 1, F.lit(FAILED))
        .when(F.col("_open") == 1, F.lit(IN_PROGRESS))
        .otherwise(F.lit(SUCCEEDED))
    )
    return runs.select(
        "run_id",
        "pipeline_name",
        "started_at",
        "ended_at",
        seconds_between(F.col("started_at"), F.col("ended_at")).alias("duration_seconds"),
        "activity_count",
        "attempt_rows",
        status.alias("run_status"),
    )


def failure_pattern(log: DataFrame, summary: DataFrame | None = None) -> DataFrame:
    """Per failed run: the first failed activity, its message and the activities completed before it."""
    records = distinct_records(log)
    summary = run_summary(log) if summary is None else summary
    failed_runs = summary.where(F.col("run_status") == FAILED).select("run_id", "pipeline_name")
    outcomes = activity_outcomes(records).where(F.col("status") == FAILED)
    first_failed = outcomes.groupBy("run_id").agg(
        F.min(F.struct("started_at", "record_id", "activity_name", "message")).alias("_f")
    ).select(
        "run_id",
        F.col("_f.activity_name").alias("failed_activity"),
        F.col("_f.started_at").alias("failed_at"),
        F.col("_f.message").alias("message"),
    )
    failed = failed_runs.join(first_failed, "run_id")
    succeeded = records.where(F.col("status") == SUCCEEDED).select("run_id", "activity_name", "ended_at")
    completed = (
        succeeded.join(failed.select("run_id", "failed_at"), "run_id")
        .where(F.col("ended_at") <= F.col("failed_at"))
        .groupBy("run_id")
        .agg(F.array_sort(F.collect_set("activity_name")).alias("completed_before"))
    )
    return failed.join(completed, "run_id", "left").select(
        "run_id",
        "pipeline_name",
        "failed_activity",
        "failed_at",
        "message",
        F.coalesce(F.col("completed_before"), F.array().cast("array<string>")).alias("completed_before"),
        F.size(F.coalesce(F.col("completed_before"), F.array())).cast("int").alias("completed_count"),
    )


def with_next_run(summary: DataFrame) -> DataFrame:
    """Each run with the id, status and start of the next run of its pipeline (by start, then id)."""
    return next_in_group(
        summary,
        ["pipeline_name"],
        [F.col("started_at"), F.col("run_id")],
        "run_id",
        ["run_status", "started_at"],
    )


def compare_reruns(summary: DataFrame) -> DataFrame:
    """Every failed run paired with the next run of its pipeline, and whether that run recovered."""
    nexts = with_next_run(summary).where(F.col("run_status") == FAILED)
    return nexts.select(
        "run_id",
        "pipeline_name",
        "next_run_id",
        F.col("next_run_status").alias("next_status"),
        seconds_between(F.col("ended_at"), F.col("next_started_at")).alias("gap_seconds"),
        F.coalesce(F.col("next_run_status") == SUCCEEDED, F.lit(False)).alias("recovered"),
    )


def run_history_review(summary: DataFrame, failures: DataFrame) -> DataFrame:
    """Every run with its status, timing, failing activity and whether the next run recovered."""
    nexts = with_next_run(summary)
    joined = nexts.join(failures.select("run_id", "failed_activity", F.col("message").alias("failure_message")),
                        "run_id", "left")
    failed = F.col("run_status") == FAILED
    return joined.select(
        "run_id",
        "pipeline_name",
        "run_status",
        "started_at",
        "ended_at",
        "duration_seconds",
        F.when(failed, F.col("failed_activity")).alias("failed_activity"),
        F.when(failed, F.col("failure_message")).alias("failure_message"),
        "next_run_id",
        F.when(failed, F.coalesce(F.col("next_run_status") == SUCCEEDED, F.lit(False))).alias("recovered"),
    )


def compare_durations(log: DataFrame, pipeline: str, fast: str, slow: str) -> DataFrame:
    """Per run of ``pipeline``: durations of the fast and slow activities and whether slow took longer."""
    records = distinct_records(log).where(F.col("pipeline_name") == F.lit(pipeline))
    runs = records.select("run_id").distinct()
    outcome = activity_outcomes(records.where(F.col("activity_name").isin(fast, slow)))
    durations = outcome.groupBy("run_id").agg(
        F.max(F.when(F.col("activity_name") == fast, F.col("duration_seconds"))).alias("fast_seconds"),
        F.max(F.when(F.col("activity_name") == slow, F.col("duration_seconds"))).alias("slow_seconds"),
    )
    both = runs.join(durations, "run_id", "left")
    return both.select(
        "run_id",
        "fast_seconds",
        "slow_seconds",
        (F.col("slow_seconds") - F.col("fast_seconds")).alias("difference_seconds"),
        F.coalesce(
            (F.col("fast_seconds") > 0) & (F.col("fast_seconds") < F.col("slow_seconds")), F.lit(False)
        ).alias("slow_longer"),
    )


def activity_order_issues(log: DataFrame, edges: DataFrame) -> DataFrame:
    """Attempts that started although a predecessor had not finished successfully in the same run."""
    records = distinct_records(log)
    deps = (
        edges.where(F.col("depends_on").isNotNull()).select("pipeline_name", "activity_name", "depends_on").distinct()
    )
    success = (
        records.where(F.col("status") == SUCCEEDED)
        .groupBy("run_id", F.col("activity_name").alias("depends_on"))
        .agg(F.max("ended_at").alias("_pred_end"), F.lit(True).alias("_pred_ok"))
    )
    paired = records.join(deps, ["pipeline_name", "activity_name"]).join(success, ["run_id", "depends_on"], "left")
    issue = (
        F.when(F.col("_pred_ok").isNull(), F.lit("predecessor_not_succeeded"))
        .when(F.col("started_at") < F.col("_pred_end"), F.lit("started_before_predecessor_end"))
    )
    return paired.select(
        "record_id",
        "run_id",
        "pipeline_name",
        "activity_name",
        "attempt",
        "started_at",
        F.col("depends_on").alias("predecessor"),
        issue.alias("issue"),
    ).where(F.col("issue").isNotNull())


def exact_median(df: DataFrame, group: str, value: str, row_id: str, out: str) -> DataFrame:
    """Exact median of ``value`` per group (mean of the two middle values for an even count).

    Values are placed in one global order, so every group's middle positions
    are found by arithmetic on counts rather than by sorting a group in one
    task.  ``row_id`` orders equal values, so that many of them are spread over the tasks as well.
    """
    values = df.where(F.col(value).isNotNull()).select(group, value, row_id)
    indexed = with_global_index(values, [F.col(group), F.col(value), F.col(row_id)], "_pos")
    bounds = indexed.groupBy(group).agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    ranked = indexed.join(bounds, group).withColumn("_r", F.col("_pos") - F.col("_first"))
    middle = (F.col("_r") == F.floor((F.col("_n") - 1) / 2)) | (F.col("_r") == F.floor(F.col("_n") / 2))
    return ranked.where(middle).groupBy(group).agg(F.avg(value).alias(out))


def reliability_summary(summary: DataFrame, reruns: DataFrame) -> DataFrame:
    """Per pipeline: runs, failures, failure rate, recoveries and median successful duration."""
    counts = summary.groupBy("pipeline_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(F.col("run_status") == FAILED, 1)).alias("failed_runs"),
    )
    recovered = reruns.where(F.col("recovered")).groupBy("pipeline_name").agg(F.count(F.lit(1)).alias("recovered_runs"))
    median = exact_median(
        summary.where(F.col("run_status") == SUCCEEDED), "pipeline_name", "duration_seconds", "run_id",
        "median_succeeded_seconds",
    )
    return (
        counts.join(recovered, "pipeline_name", "left")
        .join(median, "pipeline_name", "left")
        .select(
            "pipeline_name",
            F.col("runs").cast("bigint"),
            F.col("failed_runs").cast("bigint"),
            (F.col("failed_runs") / F.col("runs")).cast("double").alias("failure_rate"),
            F.coalesce(F.col("recovered_runs"), F.lit(0)).cast("bigint").alias("recovered_runs"),
            "median_succeeded_seconds",
        )
    )


def blocked_activities(log: DataFrame, edges: DataFrame, summary: DataFrame | None = None) -> DataFrame:
    """Per failed run: every activity downstream of a failed activity, its distance and whether it ran."""
    records = distinct_records(log)
    summary = run_summary(log) if summary is None else summary
    failed_runs = summary.where(F.col("run_status") == FAILED).select("run_id", "pipeline_name")
    failed_acts = activity_outcomes(records).where(F.col("status") == FAILED).select("run_id", "activity_name")
    starts = failed_runs.join(failed_acts, "run_id")
    failed_nodes = starts.select(F.col("pipeline_name").alias("graph"), F.col("activity_name").alias("src")).distinct()
    closure = reachability(edges, "pipeline_name", "activity_name", "depends_on", failed_nodes)
    reached = starts.join(
        closure, (starts["pipeline_name"] == closure["graph"]) & (starts["activity_name"] == closure["src"])
    ).groupBy("run_id", "pipeline_name", F.col("dst").alias("activity_name")).agg(F.min("depth").alias("depth"))
    ran = records.select("run_id", "activity_name").distinct().withColumn("ran", F.lit(True))
    return reached.join(ran, ["run_id", "activity_name"], "left").select(
        "run_id", "pipeline_name", "activity_name", F.col("depth").cast("int"),
        F.coalesce(F.col("ran"), F.lit(False)).alias("ran"),
    )


def critical_paths(log: DataFrame, edges: DataFrame, summary: DataFrame | None = None) -> DataFrame:
    """Per complete successful run: the heaviest source-to-sink chain by summed attempt durations.

    Weights are summed as exact decimals so equal chains tie exactly; among
    equal maxima the lexicographically smallest chain is reported.
    """
    records = distinct_records(log)
    summary = run_summary(log) if summary is None else summary
    ok_runs = summary.where(F.col("run_status") == SUCCEEDED).select("run_id", "pipeline_name")
    weights = records.groupBy("run_id", "activity_name").agg(
        F.sum(F.col("duration_seconds").cast("decimal(24,6)")).alias("w"),
        F.max(F.col("duration_seconds").isNull()).alias("_missing"),
    )
    order = dependency_order(edges, "pipeline_name", "activity_name", "depends_on").withColumnsRenamed(
        {"graph": "pipeline_name", "node": "activity_name"}
    )
    gaps = weights.where("_missing").select("run_id").distinct()
    planned = (
        ok_runs.join(gaps, "run_id", "left_anti")
        .join(order, "pipeline_name")
        .join(weights, ["run_id", "activity_name"], "left")
    )
    activity = F.struct("level", F.col("activity_name").alias("node"), F.col("w").alias("weight"), "parents", "is_last")
    runs = planned.groupBy("run_id", "pipeline_name").agg(
        F.sort_array(F.collect_list(activity)).alias("_activities"),
        F.max(F.col("w").isNull()).alias("_incomplete"),
    )
    return runs.where(~F.col("_incomplete")).withColumn("_best", heaviest_chain(F.col("_activities"))).select(
        "run_id",
        "pipeline_name",
        (-F.col("_best.minus_total")).cast("double").alias("critical_path_seconds"),
        F.col("_best.chain").alias("critical_path"),
    )


def duration_quantiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of successful durations per pipeline activity.

    ``percentile_approx`` keeps a bounded sketch per group, so a frequent
    activity costs no more memory than a rare one; its rank error is at most
    ``count / accuracy``.  Counts are exact.
    """
    rows = distinct_records(log).where((F.col("status") == SUCCEEDED) & F.col("duration_seconds").isNotNull())
    return rows.groupBy("pipeline_name", "activity_name").agg(
        F.count(F.lit(1)).alias("succeeded_count"),
        F.percentile_approx("duration_seconds", 0.5, accuracy).alias("p50"),
        F.percentile_approx("duration_seconds", 0.95, accuracy).alias("p95"),
    )


# ---------------------------------------------------------------------------
# Jobs over a folder of landed tables
# ---------------------------------------------------------------------------


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_log")


def _edges_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "activity_edges")


def run_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per scheduler run derived from its activity attempts."""
    return run_summary(_log(spark, data_dir))


def failure_pattern_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per failed run: the first failed activity, its message and what completed before it."""
    return failure_pattern(_log(spark, data_dir))


def compare_reruns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each failed run paired with the next run of its pipeline, and whether it recovered."""
    return compare_reruns(run_summary(_log(spark, data_dir)))


def run_history_review_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run with status, timing, failing activity and whether the next run recovered."""
    log = _log(spark, data_dir)
    summary = run_summary(log)
    return run_history_review(summary, failure_pattern(log, summary))


def compare_durations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fast and slow check durations per run of the performance-check pipeline."""
    return compare_durations(_log(spark, data_dir), "pl_perf_checks", "kpi_quick_check", "kpi_deep_check")


def check_activity_order_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts that started before a predecessor finished successfully in the same run."""
    return activity_order_issues(_log(spark, data_dir), _edges_table(spark, data_dir))


def run_reliability_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pipeline: runs, failures, recoveries and median successful duration."""
    summary = run_summary(_log(spark, data_dir))
    return reliability_summary(summary, compare_reruns(summary))


def downstream_blocked_activities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per failed run, every activity downstream of a failed one, with distance and whether it ran."""
    return blocked_activities(_log(spark, data_dir), _edges_table(spark, data_dir))


def critical_path_duration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per complete successful run, the heaviest chain of dependent activities."""
    return critical_paths(_log(spark, data_dir), _edges_table(spark, data_dir))


def approx_duration_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of successful durations per pipeline activity."""
    return duration_quantiles(_log(spark, data_dir))


# ---------------------------------------------------------------------------
# The same results stated in SQL (DuckDB dialect), used by the tests
# ---------------------------------------------------------------------------

RUN_SUMMARY_CTE = """
records AS (SELECT DISTINCT * FROM run_log),
outcomes AS (
  SELECT run_id, activity_name, status FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, activity_name ORDER BY attempt DESC, record_id DESC) AS rn
    FROM records) WHERE rn = 1
),
run_summary AS (
  SELECT r.run_id, min(r.pipeline_name) AS pipeline_name, min(r.started_at) AS started_at,
         CASE WHEN count(*) = count(r.ended_at) THEN max(r.ended_at) END AS ended_at,
         count(DISTINCT r.activity_name)::INTEGER AS activity_count,
         count(*)::INTEGER AS attempt_rows,
         CASE WHEN bool_or(o.status = 'Failed') THEN 'Failed'
              WHEN bool_or(o.status = 'InProgress') THEN 'InProgress'
              ELSE 'Succeeded' END AS run_status
  FROM records r JOIN outcomes o USING (run_id, activity_name)
  GROUP BY r.run_id
)"""

RUN_SUMMARY_SQL = (
    "WITH "
    + RUN_SUMMARY_CTE
    + """
SELECT run_id, pipeline_name, started_at, ended_at,
       date_diff('microsecond', started_at, ended_at) / 1000000.0 AS duration_seconds,
       activity_count, attempt_rows, run_status
FROM run_summary"""
)

COMPARE_RERUNS_SQL = (
    "WITH "
    + RUN_SUMMARY_CTE
    + """,
nexts AS (
  SELECT *, lead(run_id) OVER w AS next_run_id, lead(run_status) OVER w AS next_status,
         lead(started_at) OVER w AS next_started
  FROM run_summary WINDOW w AS (PARTITION BY pipeline_name ORDER BY started_at, run_id)
)
SELECT run_id, pipeline_name, next_run_id, next_status,
       date_diff('microsecond', ended_at, next_started) / 1000000.0 AS gap_seconds,
       coalesce(next_status = 'Succeeded', false) AS recovered
FROM nexts WHERE run_status = 'Failed'"""
)

COMPARE_DURATIONS_SQL = """
WITH records AS (SELECT DISTINCT * FROM run_log WHERE pipeline_name = 'pl_perf_checks'),
top AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, activity_name ORDER BY attempt DESC, record_id DESC) AS rn
    FROM records WHERE activity_name IN ('kpi_quick_check', 'kpi_deep_check')) WHERE rn = 1
),
d AS (
  SELECT r.run_id,
         max(CASE WHEN t.activity_name = 'kpi_quick_check' THEN t.duration_seconds END) AS fast_seconds,
         max(CASE WHEN t.activity_name = 'kpi_deep_check' THEN t.duration_seconds END) AS slow_seconds
  FROM (SELECT DISTINCT run_id FROM records) r LEFT JOIN top t USING (run_id)
  GROUP BY r.run_id
)
SELECT run_id, fast_seconds, slow_seconds, slow_seconds - fast_seconds AS difference_seconds,
       coalesce(fast_seconds > 0 AND fast_seconds < slow_seconds, false) AS slow_longer
FROM d"""

ACTIVITY_ORDER_SQL = """
WITH records AS (SELECT DISTINCT * FROM run_log),
ok AS (
  SELECT run_id, activity_name, max(ended_at) AS pred_end FROM records WHERE status = 'Succeeded'
  GROUP BY run_id, activity_name
)
SELECT r.record_id, r.run_id, r.pipeline_name, r.activity_name, r.attempt, r.started_at,
       e.depends_on AS predecessor,
       CASE WHEN ok.run_id IS NULL THEN 'predecessor_not_succeeded'
            ELSE 'started_before_predecessor_end' END AS issue
FROM records r
JOIN (SELECT DISTINCT * FROM activity_edges) e
  ON e.pipeline_name = r.pipeline_name AND e.activity_name = r.activity_name
LEFT JOIN ok ON ok.run_id = r.run_id AND ok.activity_name = e.depends_on
WHERE e.depends_on IS NOT NULL AND (ok.run_id IS NULL OR r.started_at < ok.pred_end)"""

RELIABILITY_SQL = (
    "WITH "
    + RUN_SUMMARY_CTE
    + """,
s AS (SELECT *, date_diff('microsecond', started_at, ended_at) / 1000000.0 AS duration_seconds FROM run_summary),
nexts AS (
  SELECT *, lead(run_status) OVER (PARTITION BY pipeline_name ORDER BY started_at, run_id) AS next_status FROM s
),
ok AS (
  SELECT pipeline_name, duration_seconds,
         row_number() OVER (PARTITION BY pipeline_name ORDER BY duration_seconds) - 1 AS r,
         count(*) OVER (PARTITION BY pipeline_name) AS n
  FROM s WHERE run_status = 'Succeeded' AND duration_seconds IS NOT NULL
),
medians AS (
  SELECT pipeline_name, avg(duration_seconds) AS median_succeeded_seconds FROM ok
  WHERE r = (n - 1) // 2 OR r = n // 2 GROUP BY pipeline_name
)
SELECT pipeline_name, count(*)::BIGINT AS runs,
       count(*) FILTER (WHERE run_status = 'Failed')::BIGINT AS failed_runs,
       (count(*) FILTER (WHERE run_status = 'Failed'))::DOUBLE / count(*) AS failure_rate,
       count(*) FILTER (WHERE run_status = 'Failed' AND next_status = 'Succeeded')::BIGINT AS recovered_runs,
       any_value(m.median_succeeded_seconds) AS median_succeeded_seconds
FROM nexts LEFT JOIN medians m USING (pipeline_name) GROUP BY pipeline_name"""
)

FAILURE_PATTERN_CTE = """
failing AS (
  SELECT r.run_id, r.pipeline_name, r.activity_name AS failed_activity, r.started_at AS failed_at, r.message,
         row_number() OVER (PARTITION BY r.run_id ORDER BY r.started_at, r.record_id) AS rn
  FROM records r
  JOIN (SELECT * FROM (
          SELECT *, row_number() OVER (PARTITION BY run_id, activity_name ORDER BY attempt DESC, record_id DESC) AS k
          FROM records) WHERE k = 1 AND status = 'Failed') top ON top.record_id = r.record_id
  WHERE r.run_id IN (SELECT run_id FROM run_summary WHERE run_status = 'Failed')
),
failure_pattern AS (
  SELECT f.run_id, f.pipeline_name, f.failed_activity, f.failed_at, f.message,
         coalesce(list_sort(list_distinct(list(s.activity_name) FILTER (WHERE s.activity_name IS NOT NULL))), [])
           AS completed_before
  FROM failing f
  LEFT JOIN records s ON s.run_id = f.run_id AND s.status = 'Succeeded' AND s.ended_at <= f.failed_at
  WHERE f.rn = 1
  GROUP BY f.run_id, f.pipeline_name, f.failed_activity, f.failed_at, f.message
)"""

FAILURE_PATTERN_SQL = (
    "WITH "
    + RUN_SUMMARY_CTE
    + ","
    + FAILURE_PATTERN_CTE
    + """
SELECT run_id, pipeline_name, failed_activity, failed_at, message, completed_before,
       len(completed_before)::INTEGER AS completed_count
FROM failure_pattern"""
)

RUN_HISTORY_REVIEW_SQL = (
    "WITH "
    + RUN_SUMMARY_CTE
    + ","
    + FAILURE_PATTERN_CTE
    + """,
nexts AS (
  SELECT *, lead(run_id) OVER w AS next_run_id, lead(run_status) OVER w AS next_status
  FROM run_summary WINDOW w AS (PARTITION BY pipeline_name ORDER BY started_at, run_id)
)
SELECT n.run_id, n.pipeline_name, n.run_status, n.started_at, n.ended_at,
       date_diff('microsecond', n.started_at, n.ended_at) / 1000000.0 AS duration_seconds,
       f.failed_activity, f.message AS failure_message, n.next_run_id,
       CASE WHEN n.run_status = 'Failed' THEN coalesce(n.next_status = 'Succeeded', false) END AS recovered
FROM nexts n LEFT JOIN failure_pattern f USING (run_id)"""
)

DOWNSTREAM_BLOCKED_SQL = (
    "WITH RECURSIVE "
    + RUN_SUMMARY_CTE
    + """,
edges AS (SELECT DISTINCT pipeline_name, depends_on AS src, activity_name AS dst
          FROM activity_edges WHERE depends_on IS NOT NULL),
reach(pipeline_name, src, dst, depth) AS (
  SELECT pipeline_name, src, dst, 1 FROM edges
  UNION
  SELECT r.pipeline_name, r.src, e.dst, r.depth + 1
  FROM reach r JOIN edges e ON e.pipeline_name = r.pipeline_name AND e.src = r.dst
),
failed_acts AS (
  SELECT o.run_id, s.pipeline_name, o.activity_name
  FROM outcomes o JOIN run_summary s USING (run_id)
  WHERE o.status = 'Failed' AND s.run_status = 'Failed'
)
SELECT f.run_id, f.pipeline_name, r.dst AS activity_name, min(r.depth)::INTEGER AS depth,
       EXISTS (SELECT 1 FROM records x WHERE x.run_id = f.run_id AND x.activity_name = r.dst) AS ran
FROM failed_acts f JOIN reach r ON r.pipeline_name = f.pipeline_name AND r.src = f.activity_name
GROUP BY f.run_id, f.pipeline_name, r.dst"""
)

CRITICAL_PATH_SQL = (
    "WITH RECURSIVE "
    + RUN_SUMMARY_CTE
    + """,
edges AS (SELECT DISTINCT pipeline_name, depends_on AS src, activity_name AS dst
          FROM activity_edges WHERE depends_on IS NOT NULL),
nodes AS (SELECT DISTINCT pipeline_name, activity_name AS n FROM activity_edges
          UNION SELECT pipeline_name, src FROM edges),
sources AS (SELECT * FROM nodes x WHERE NOT EXISTS (
              SELECT 1 FROM edges e WHERE e.pipeline_name = x.pipeline_name AND e.dst = x.n)),
sinks AS (SELECT * FROM nodes x WHERE NOT EXISTS (
            SELECT 1 FROM edges e WHERE e.pipeline_name = x.pipeline_name AND e.src = x.n)),
paths(pipeline_name, path, last) AS (
  SELECT pipeline_name, [n], n FROM sources
  UNION ALL
  SELECT p.pipeline_name, list_append(p.path, e.dst), e.dst
  FROM paths p JOIN edges e ON e.pipeline_name = p.pipeline_name AND e.src = p.last
),
full_paths AS (SELECT p.pipeline_name, p.path FROM paths p
               JOIN sinks s ON s.pipeline_name = p.pipeline_name AND s.n = p.last),
weights AS (SELECT run_id, activity_name, sum(duration_seconds::DECIMAL(24,6)) AS w,
                   bool_or(duration_seconds IS NULL) AS missing
            FROM records GROUP BY run_id, activity_name),
complete_runs AS (
  SELECT s.run_id, s.pipeline_name FROM run_summary s
  WHERE s.run_status = 'Succeeded'
    AND NOT EXISTS (SELECT 1 FROM records r WHERE r.run_id = s.run_id AND r.duration_seconds IS NULL)
    AND NOT EXISTS (SELECT 1 FROM nodes x WHERE x.pipeline_name = s.pipeline_name AND NOT EXISTS (
                      SELECT 1 FROM weights w WHERE w.run_id = s.run_id AND w.activity_name = x.n))
),
path_weights AS (
  SELECT c.run_id, c.pipeline_name, fp.path,
         (SELECT sum(w.w) FROM unnest(fp.path) AS u(a) JOIN weights w ON w.run_id = c.run_id AND w.activity_name = u.a)
           AS total
  FROM complete_runs c JOIN full_paths fp ON fp.pipeline_name = c.pipeline_name
)
SELECT run_id, pipeline_name, max(total)::DOUBLE AS critical_path_seconds,
       min(path) FILTER (WHERE total = best) AS critical_path
FROM (SELECT *, max(total) OVER (PARTITION BY run_id) AS best FROM path_weights)
GROUP BY run_id, pipeline_name"""
)
