"""Source tables as Spark reads them: one Parquet table per source table.

A source folder holds `app_users`, `app_orgs`, `app_events`, `app_subscriptions` and
`cdc_messages` as Parquet (a file or a folder of files each). Schemas are declared, not
inferred, so a drifting file fails loudly instead of changing a job's output types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeshore import schemas

# Logical table name -> Parquet name inside a source folder.
SOURCE_NAMES = {
    "users": "app_users",
    "orgs": "app_orgs",
    "events": "app_events",
    "subscriptions": "app_subscriptions",
    "messages": "cdc_messages",
}

SOURCE_SCHEMAS = {
    "users": schemas.USERS,
    "orgs": schemas.ORGS,
    "events": schemas.EVENTS,
    "subscriptions": schemas.SUBSCRIPTIONS,
    "messages": schemas.MESSAGES,
}


def source_path(source_dir: str, table: str) -> str:
    """Path of one source table inside a source folder."""
    return f"{source_dir.rstrip('/')}/{SOURCE_NAMES[table]}.parquet"


def read_later(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """One table of the later full snapshot of the same source (`app_users_later`, ...)."""
    path = f"{source_dir.rstrip('/')}/{SOURCE_NAMES[table]}_later.parquet"
    return spark.read.schema(SOURCE_SCHEMAS[table]).parquet(path)


def read_source(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read one source table with its declared schema."""
    return spark.read.schema(SOURCE_SCHEMAS[table]).parquet(source_path(source_dir, table))


class Sources:
    """Lazy access to the five source tables of one folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def table(self, name: str) -> DataFrame:
        return read_source(self.spark, self.source_dir, name)

    @property
    def users(self) -> DataFrame:
        return self.table("users")

    @property
    def orgs(self) -> DataFrame:
        return self.table("orgs")

    @property
    def events(self) -> DataFrame:
        return self.table("events")

    @property
    def subscriptions(self) -> DataFrame:
        return self.table("subscriptions")

    @property
    def messages(self) -> DataFrame:
        return self.table("messages")
