"""Session settings and the shared folder that jobs write their tables to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for.  Adaptive execution re-plans joins from
# measured sizes (turning a small side into a broadcast only when it really is
# small), coalesces small shuffle partitions and splits skewed join partitions,
# which matters because one customer can hold a large share of all orders.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


# Sizing for a large cluster reading tens of terabytes, to pass with ``--conf`` at submit time.
# Shuffle partitions start high (about the largest shuffle in bytes divided by 128 MB) and adaptive
# execution coalesces them to the advisory size, so every reduce task fits in executor memory;
# scans are split into 256 MB pieces; a partition counts as skewed from 512 MB and is split.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
}


def build_session(master: str = "local[*]", app_name: str = "lakecheck", conf: dict | None = None) -> SparkSession:
    """Create a session with :data:`RECOMMENDED_CONF`, for local runs and tests.

    On a cluster, pass the same settings to ``spark-submit`` instead; the
    library never changes the settings of a session it is given.
    """
    builder = SparkSession.builder.master(master).appName(app_name).config("spark.ui.enabled", "false")
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The setting is read from the session.  When it is unset and Spark runs in
    local mode (tests, a laptop), a private folder is created and set; on a
    cluster an unset folder is an error, because a machine-local folder would
    not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running lakecheck jobs")
        current = tempfile.mkdtemp(prefix="lakecheck-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return sc.getCheckpointDir() or current


def job_folder(spark: SparkSession, job_name: str) -> str:
    """A new folder for one run of a job, inside the shared checkpoint folder."""
    root = checkpoint_dir(spark).rstrip("/")
    return f"{root}/lakecheck/{job_name}-{uuid.uuid4().hex[:12]}"
