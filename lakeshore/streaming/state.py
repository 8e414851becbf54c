"""Versioned tables kept by streaming jobs between micro-batches.

Plain Parquet has no transactions, so a job never rewrites the folder it reads: the
state after micro-batch N goes to `version=N+1` (version 0 is the starting state), and a
replay of batch N rewrites `version=N+1` from `version=N`, which gives the same rows.
A version counts only once its write has committed, so a write cut short by a lost
driver or executor is never read as state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeshore.sources.lake import list_subfolders, path_exists, read_table, write_table


class VersionedTable:
    def __init__(self, path: str):
        self.path = path

    def versions(self, spark: SparkSession) -> list[int]:
        """Committed versions: folders whose write finished (Spark leaves `_SUCCESS`)."""
        return sorted(int(n.split("=", 1)[1]) for n in list_subfolders(spark, self.path)
                      if n.startswith("version=") and path_exists(spark, f"{self.path}/{n}/_SUCCESS"))

    def latest(self, spark: SparkSession, at_most: int | None = None) -> int | None:
        found = [v for v in self.versions(spark) if at_most is None or v <= at_most]
        return found[-1] if found else None

    def read(self, spark: SparkSession, version: int) -> DataFrame:
        return read_table(spark, f"{self.path}/version={version}")

    def write(self, df: DataFrame, version: int) -> None:
        write_table(df, f"{self.path}/version={version}")
