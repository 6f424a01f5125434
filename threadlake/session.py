"""Session settings the jobs rely on, and the shared folder for job outputs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job assumes.  Times are epoch seconds and all calendar maths is
# done in UTC; repeated JSON keys keep their last value when parsed.  Rows go to Python in
# batches of a few MB, since a task holds several copies of a batch, here and in its worker.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings the jobs need (safe to call repeatedly)."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "threadlake") -> SparkSession:
    """Create or reuse a session with the settings the jobs need.

    On a cluster leave ``master`` unset so spark-submit decides; size
    ``shuffle_partitions`` to roughly 2-3x the total executor cores, or leave it to
    AQE's partition coalescing.
    """
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in REQUIRED_CONF.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables and side outputs below it, so the folder must be
    shared storage (HDFS, S3, ...) that every executor can reach.  Where the setting is
    missing, a folder below the warehouse is used, which executors share as well.
    """
    directory = spark.sparkContext.getCheckpointDir()
    if not directory:
        directory = (spark.conf.get("spark.checkpoint.dir", None)
                     or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_shared")
        spark.sparkContext.setCheckpointDir(directory)
        directory = spark.sparkContext.getCheckpointDir()
    return directory.rstrip("/")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/threadlake/{job}-{uuid.uuid4().hex[:12]}"
