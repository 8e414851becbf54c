"""Folders for tables that one run of an operator writes and reads back.

Stored tables cut long lineages and survive lost executors. They lie in the cluster's
shared folder, and each run has a folder of its own.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lakeshore.session import warehouse_root

# Rows that one Arrow batch hands to Python: texts can be long, so batches stay small.
TEXT_BATCH_ROWS = 1000


@contextmanager
def batch_rows(spark: SparkSession, rows: int):
    """Rows per Arrow batch for the jobs that run inside."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


class Workspace:
    """Tables of one run, named by the step that wrote them."""

    def __init__(self, spark: SparkSession, operator: str):
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXT_BATCH_ROWS))
        self.spark = spark
        self.folder = f"{warehouse_root(spark)}/llm/{operator}-{uuid.uuid4().hex}"
        self.written: set[str] = set()

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write a table once and return the stored rows."""
        path = f"{self.folder}/{name}"
        df.write.option("compression", "zstd").parquet(path)
        self.written.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Delete a table that this run wrote and no later step reads."""
        if name in self.written:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
            self.written.discard(name)


def read_documents(spark: SparkSession, source_dir: str, table: str = "documents") -> DataFrame:
    """One Parquet table (a file or a folder of files) of a source folder."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{table}.parquet")


def filter_by_id(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Rows of `docs` whose doc_id is (`left_semi`) or isn't (`left_anti`) in `ids`."""
    return docs.join(ids, docs["doc_id"] == ids["doc_id"], how)
