"""Remove the personal data of deleted users from stored snapshots and change logs.

Stores are Parquet folders with one partition column. Only partitions that hold data of deleted
users are written again; the files of all others stay. Each partition's new rows are complete in a
staging folder before they replace the old ones, and a run that was cut off between the two is
finished by the next one.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore import schemas
from lakeshore.operators import cdc
from lakeshore.session import job_folder, prepare
from lakeshore.sources.lake import list_subfolders, path_exists, read_table, write_table
from lakeshore.sources.tables import Sources
from lakeshore.streaming.land import POSITION, land_changes
from lakeshore.streaming.source import messages_of, run_to_end

# Column of each table that names a user.
USER_COLUMNS = {"users": "id", "orgs": "owner_id", "events": "user_id"}
# Partitions of a bronze table, by user, and the tasks that write each.
BUCKETS, WRITERS = 32, 8
# Columns of a delete marker that say nothing about the user but the key.
MARKER_COLUMNS = ["id", "table_name", "_op", *POSITION, "_broker_ts", "_ingested_at"]


@dataclass(frozen=True)
class Store:
    """A stored table, or the change log of one, that names users."""

    name: str
    table: str
    path: str
    partition: str

    def read(self, spark: SparkSession) -> DataFrame:
        return read_table(spark, self.path)


def stores_in(folder: str) -> list[Store]:
    """The bronze tables and change logs of a lake folder that name users."""
    bronze = [Store(t, t, f"{folder}/bronze/{t}", "_bucket") for t in USER_COLUMNS]
    return bronze + [Store(f"{t}_changes", t, f"{folder}/landed/changes/{t}", "_batch_id")
                     for t in USER_COLUMNS]


def write_bronze_by_user(src: Sources, folder: str) -> None:
    """Copy the tables that name users whole, in partitions by user.

    A busy user's rows are written by several tasks.
    """
    for table, column in USER_COLUMNS.items():
        rows = src.table(table).withColumn("_bucket", F.pmod(F.xxhash64(column), F.lit(BUCKETS)).cast("int"))
        spread = rows.repartition("_bucket", F.pmod(F.xxhash64(schemas.KEY), F.lit(WRITERS)))
        write_table(spread, f"{folder}/bronze/{table}", partition_by=["_bucket"])


def deleted_users(spark: SparkSession, folder: str) -> DataFrame:
    """Ids whose newest version, in the snapshot and the log, is a delete."""
    log = cdc.snapshot_rows(read_table(spark, f"{folder}/bronze/users"), "users").drop("source_ts")
    changes = f"{folder}/landed/changes/users"
    if path_exists(spark, changes):
        log = log.unionByName(read_table(spark, changes).withColumn("_feed_rank", F.lit(1)).select(*log.columns))
    state = cdc.latest_state(log, cdc.value_columns("users"))
    return state.where(F.col("_op") == "d").select(F.col("id").alias("_deleted"))


def _is_marker(rows: DataFrame):
    return F.col("_op") == "d" if "_op" in rows.columns else F.lit(False)


def _personal(rows: DataFrame, store: Store):
    """Whether a row that names a deleted user still has something to erase."""
    if store.table != "users":
        return F.lit(True)
    values = [F.col(c).isNotNull() for c in rows.columns if c not in (*MARKER_COLUMNS, store.partition)]
    held = F.lit(False)
    for value in values:
        held = held | value
    return ~_is_marker(rows) | held


def erased(rows: DataFrame, store: Store, deleted: DataFrame) -> DataFrame:
    """The rows of a store without the data of deleted users."""
    column = USER_COLUMNS[store.table]
    joined = rows.join(deleted, rows[column] == deleted["_deleted"], "left")
    named = F.col("_deleted").isNotNull()
    if store.table == "users":
        joined = joined.where(~named | _is_marker(rows))
        blank = [c for c in rows.columns if c not in (*MARKER_COLUMNS, store.partition)]
    else:
        blank = [column, "props"] if store.table == "events" else [column]
    return joined.select(*[F.when(~named, F.col(c)).alias(c) if c in blank else F.col(c)
                           for c in rows.columns])


def _replace(spark: SparkSession, store: Store, staged: str) -> None:
    """Put the staged partitions in place of the stored ones."""
    rows = read_table(spark, f"{staged}/rows")
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("compression", "zstd").partitionBy(store.partition).parquet(store.path))
    left = {r[0] for r in rows.select(store.partition).distinct().collect()}
    # A partition without any row left is not part of that write.
    for part in {r[0] for r in read_table(spark, f"{staged}/parts").collect()} - left:
        write_table(rows.drop(store.partition).limit(0), f"{store.path}/{store.partition}={part}")
    write_table(spark.range(1), f"{staged}/done")


def _finish_earlier(spark: SparkSession, store: Store, staging: str) -> None:
    """Complete replacements that an earlier run had staged but not finished."""
    for name in list_subfolders(spark, f"{staging}/{store.name}"):
        staged = f"{staging}/{store.name}/{name}"
        if path_exists(spark, f"{staged}/rows/_SUCCESS") and not path_exists(spark, f"{staged}/done/_SUCCESS"):
            _replace(spark, store, staged)


def erase_users(spark: SparkSession, folder: str) -> DataFrame:
    """Erase deleted users from the bronze tables and change logs of a lake folder.

    Users and their log lose the rows of deleted users; delete markers stay with their key
    alone, so that a replay revives nobody. Orgs, events and their logs keep their rows without
    the user, and events also without their properties. Returns the rows removed or blanked per
    store and user; a second run returns none. Raises an error if anything is left.
    """
    staging = f"{folder}/erasure"
    stores = [s for s in stores_in(folder) if path_exists(spark, s.path)]
    for store in stores:
        _finish_earlier(spark, store, staging)
    run = uuid.uuid4().hex
    write_table(deleted_users(spark, folder), f"{staging}/deleted/{run}")
    deleted = read_table(spark, f"{staging}/deleted/{run}")

    def found(store: Store) -> DataFrame:
        """Rows to erase, counted per partition and user."""
        rows = store.read(spark)
        named = rows.join(deleted, rows[USER_COLUMNS[store.table]] == deleted["_deleted"])
        return named.where(_personal(rows, store)).groupBy(
            F.lit(store.name).alias("store"), F.col("_deleted").alias("user_id"),
            F.col(store.partition).alias("part")).agg(F.count_if(~_is_marker(rows)).alias("rows_erased"))

    report = None
    for store in stores:
        staged = f"{staging}/{store.name}/{run}"
        write_table(found(store), f"{staged}/found")
        counts = read_table(spark, f"{staged}/found")
        # Bounded by the number of buckets, or of batches in the log.
        parts = [r[0] for r in counts.select("part").distinct().collect()]
        if parts:
            write_table(counts.select("part").distinct(), f"{staged}/parts")
            touched = store.read(spark).where(F.col(store.partition).isin(parts))
            write_table(erased(touched, store, deleted), f"{staged}/rows")
            _replace(spark, store, staged)
            if not found(store).isEmpty():
                raise RuntimeError(f"{store.path} still holds data of deleted users")
        report = counts if report is None else report.unionByName(counts)
    return (report.groupBy("store", "user_id").agg(F.sum("rows_erased").alias("rows_erased"))
            .where(F.col("rows_erased") > 0))


def erase_deleted_users(spark: SparkSession, source_dir: str, files_per_batch: int | None = None,
                        messages_dir: str | None = None, lake_dir: str | None = None) -> DataFrame:
    """Erase users that the source has deleted from stored tables and logs; report what went.

    Works on the lake folder `lake_dir`, or, without one, on a new copy of the source's tables
    and its landed change messages.
    """
    prepare(spark)
    if lake_dir is None:
        lake_dir = f"{job_folder(spark, source_dir, 'erase_deleted_users')}/{uuid.uuid4().hex}"
    if not path_exists(spark, f"{lake_dir}/bronze"):
        write_bronze_by_user(Sources(spark, source_dir), lake_dir)
    run_to_end(land_changes(messages_of(spark, source_dir, messages_dir, files_per_batch),
                            f"{lake_dir}/landed", f"{lake_dir}/_checkpoint"))
    return erase_users(spark, lake_dir)
