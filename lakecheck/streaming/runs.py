"""Run statuses kept current while run-log records stream in.

A streaming aggregation keeps one row per run and activity: its earliest
start, latest end, record ids and latest attempt.  A late record revises its
activity, and a record delivered twice changes nothing.  Every micro-batch
writes the activities it touched to ``activities/epoch=N`` (overwritten if the
epoch is retried); the current runs are added up from the latest row of each
activity.  The checkpoint makes stops and restarts safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakecheck.plans.run_history import summarize_activities
from lakecheck.session import job_folder
from lakecheck.sources.feeds import stream_path

RUN_LOG_DDL = (
    "record_id bigint, run_id bigint, pipeline_name string, activity_name string, attempt int, status string, "
    "started_at timestamp_ntz, ended_at timestamp_ntz, duration_seconds double, message string, "
    "logged_at timestamp_ntz"
)


def activity_stream(source: DataFrame) -> DataFrame:
    """A streaming DataFrame of activity rows, one per run and activity touched by each micro-batch."""
    rows = source.groupBy("run_id", "activity_name").agg(
        F.min("pipeline_name").alias("pipeline_name"),
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.max(F.col("ended_at").isNull()).alias("open_end"),
        F.size(F.collect_set("record_id")).alias("records"),
        F.max(F.struct("attempt", "record_id", "status")).alias("_last"),
    )
    return rows.withColumn("outcome", F.col("_last.status")).drop("_last")


def run_run_stream(spark: SparkSession, source: DataFrame, root: str, available_now: bool = True) -> None:
    """Write the touched activities of every micro-batch until the source is drained (or forever)."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/activities/epoch={epoch_id}")

    w = activity_stream(source).writeStream.outputMode("update").foreachBatch(write).option(
        "checkpointLocation", f"{root}/checkpoint"
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    w.start().awaitTermination()


def current_runs(spark: SparkSession, root: str) -> DataFrame:
    """One row per run, from the latest row of each of its activities."""
    rows = spark.read.parquet(f"{root}/activities")
    values = [c for c in rows.columns if c not in ("run_id", "activity_name", "epoch")]
    latest = rows.groupBy("run_id", "activity_name").agg(F.max(F.struct("epoch", *values)).alias("_l"))
    return summarize_activities(latest.select("run_id", "activity_name", "_l.*"))


def read_run_log_stream(spark: SparkSession, path: str, files_per_trigger: int = 1000) -> DataFrame:
    """Stream the Parquet files of the run log under ``path``."""
    return (
        spark.readStream.schema(StructType.fromDDL(RUN_LOG_DDL))
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(path)
    )


def stream_run_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the run log and return the run rows after the whole stream."""
    root = job_folder(spark, "stream_run_status")
    run_run_stream(spark, read_run_log_stream(spark, stream_path(data_dir, "run_log")), root)
    return current_runs(spark, root)
