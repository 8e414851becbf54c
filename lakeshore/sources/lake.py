"""Writing and reading lake tables (Parquet, ZSTD).

Every write replaces the previous version of a table in full, and every job reads back
what it wrote: the read-back cuts the lineage of long plans and gives the caller the
stored rows. A plan never writes a path it reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite") -> None:
    """Write ZSTD Parquet, replacing the previous version by default."""
    writer = df.write.mode(mode).option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a lake table, with a declared schema when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def materialize(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write `df` to `path`, replacing what was there, and return the stored rows."""
    write_table(df, path, partition_by)
    stored = read_table(df.sparkSession, path)
    return stored.select(*df.columns)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the cluster's file system."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder on the cluster's file system."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under `path` (empty when it does not exist)."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]


def total_bytes(spark: SparkSession, path: str) -> int:
    """Size on storage of a file or folder, from file-system metadata only."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hpath).getLength())
