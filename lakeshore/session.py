"""Session settings every job relies on, and where jobs keep the tables they write."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

# Settings that keep results and plans stable at any scale:
# - UTC session time zone, so timestamp <-> instant conversions never depend on the host;
# - adaptive execution, so shuffle partitions are coalesced or split from runtime sizes
#   and skewed join partitions (one hot org holds a tenth of all events) are split;
# - shuffle partitions of 32 MB: rows take several times that in memory while a task sorts them;
# - ZSTD Parquet and concurrent writers for partitioned writes.
RUNTIME_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32MB",
    "spark.sql.parquet.compression.codec": "zstd",
    # Partitioned writes with few values per task (passed/quarantined, batch numbers)
    # keep one open writer per value instead of sorting every task's rows first.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}

# Settings for sessions that keep Spark's own default. Tables that are written sorted are sorted
# as they were read, one file part per task: four times smaller parts fit in memory.
SPARK_DEFAULTS = {"spark.sql.files.maxPartitionBytes": ("134217728b", "32MB")}

WAREHOUSE_CONF = "spark.lakeshore.warehouse"

# Version of the on-disk layout of written tables, state and checkpoints. A change to
# any layout bumps it, so a new release never resumes from state it cannot read.
LAYOUT_VERSION = "layout=2"


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings above to a session (idempotent) and return it."""
    for key, value in RUNTIME_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    for key, (default, value) in SPARK_DEFAULTS.items():
        if spark.conf.get(key) == default:
            spark.conf.set(key, value)
    return spark


def warehouse_root(spark: SparkSession) -> str:
    """The shared folder that holds every table a job writes.

    `spark.lakeshore.warehouse` when set; otherwise a folder inside the cluster's
    checkpoint directory (`spark.checkpoint.dir`, or one set with setCheckpointDir),
    otherwise inside `spark.sql.warehouse.dir`. On a cluster that last one must have been set:
    its default is a folder of the driver's machine, which executors can't see.
    """
    explicit = spark.conf.get(WAREHOUSE_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    checkpoint = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if checkpoint:
        return checkpoint.rstrip("/") + "/lakeshore"
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    unset = warehouse.rstrip("/").endswith(os.path.abspath("spark-warehouse"))
    if unset and not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"set {WAREHOUSE_CONF} or spark.checkpoint.dir to a folder that all machines share")
    return warehouse.rstrip("/") + "/lakeshore"


def checkpoint_root(spark: SparkSession) -> str:
    """Folder for streaming checkpoints; lives beside the written tables."""
    return warehouse_root(spark) + "/_checkpoints"


def job_folder(spark: SparkSession, source_dir: str, job: str) -> str:
    """A job's own output folder for one source folder.

    Jobs on different source folders, or different jobs on the same one, never write
    into each other's tables.
    """
    where = source_dir if "://" in source_dir else os.path.abspath(source_dir)
    tag = hashlib.sha1(where.rstrip("/").encode()).hexdigest()[:12]
    return f"{warehouse_root(spark)}/{LAYOUT_VERSION}/{tag}/{job}"
