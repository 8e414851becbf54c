"""Repair of a lake that drifted from its source, from a fresh full snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore import DEFAULT_AS_OF, schemas
from lakeshore.operators import cdc
from lakeshore.operators.changes import replay_differences
from lakeshore.operators.resync import log_positions, messages_after, repaired_table
from lakeshore.plans.cdc import DEFAULT_PURGED_BEFORE
from lakeshore.plans.pipelines import (GOLD_KEYS, build_models, metric_rows, store_current_tables,
                                       union_all)
from lakeshore.session import job_folder, prepare
from lakeshore.sources.lake import materialize, read_table
from lakeshore.sources.tables import Sources, read_later

DIFFERENCES = ("only_rebuilt", "only_later", "changed")


def difference_counts(current: DataFrame, snapshot: DataFrame, table: str, purged_before: str) -> DataFrame:
    """One row: how many keys only one side has, and how many rows differ. Purged events
    are left out on both sides."""
    if table == "events":
        kept = F.coalesce(F.col("occurred_at") >= F.lit(purged_before).cast("timestamp_ntz"), F.lit(True))
        current, snapshot = current.where(kept), snapshot.where(kept)
    return replay_differences(current, snapshot, table).agg(
        *[F.count_if(F.col("difference") == d).alias(d) for d in DIFFERENCES])


def lake_resync_from_snapshot(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF,
                              purged_before: str = DEFAULT_PURGED_BEFORE) -> DataFrame:
    """Repair the current tables from the later full snapshot, then rebuild silver and gold.

    Users, orgs and subscriptions become the snapshot's; events too, but those the source has
    purged stay. The log positions that the snapshot covers are stored beside the repaired
    tables: `current_since_repair` applies later messages only, so older ones that are
    delivered again don't undo the repair. Returns every gold value, and per table how many
    rows differed before.
    """
    prepare(spark)
    src = Sources(spark, source_dir)
    folder = job_folder(spark, source_dir, "lake_resync_from_snapshot")
    drifted = store_current_tables(spark, src, f"{folder}/before")
    materialize(log_positions(src.messages), f"{folder}/positions")
    repaired, metrics = {}, []
    for table in schemas.TABLE_NAMES:
        snapshot = read_later(spark, source_dir, table)
        counts = materialize(difference_counts(drifted[table], snapshot, table, purged_before),
                             f"{folder}/differences/{table}")
        metrics.append(metric_rows(counts, table, None, None))
        repaired[table] = materialize(repaired_table(drifted[table], snapshot, table, purged_before),
                                      f"{folder}/current/{table}")
    build_models(spark, folder, repaired["users"], repaired["orgs"], repaired["events"],
                 repaired["subscriptions"], as_of)
    for name, (period, plan) in GOLD_KEYS.items():
        metrics.append(metric_rows(read_table(spark, f"{folder}/gold/{name}"), name, period, plan))
    return union_all(metrics)


def current_since_repair(spark: SparkSession, folder: str, messages: DataFrame, table: str) -> DataFrame:
    """A repaired table with the messages applied that came after its snapshot.

    `folder` is where the repair stored its tables and the log positions they cover.
    """
    newer = messages_after(messages, read_table(spark, f"{folder}/positions"))
    repaired = read_table(spark, f"{folder}/current/{table}", schemas.ENTITIES[table])
    return cdc.current_table(repaired, newer, table)[1]
