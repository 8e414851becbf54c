"""Taking over a full snapshot of the source in place of tables that drifted from it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore import schemas
from lakeshore.operators import keys


def log_positions(messages: DataFrame) -> DataFrame:
    """The last offset of every topic partition (`last_offset`): one row each."""
    return messages.groupBy("topic", "partition").agg(F.max("offset").alias("last_offset"))


def messages_after(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Messages beyond the given positions; partitions without a position keep all of theirs.

    Positions have one row per topic partition, so broadcasting them is bounded by the log's
    partition count.
    """
    return (messages.join(F.broadcast(positions), ["topic", "partition"], "left")
            .where(F.col("last_offset").isNull() | (F.col("offset") > F.col("last_offset")))
            .select(*messages.columns))


def repaired_table(current: DataFrame, snapshot: DataFrame, table: str, purged_before: str) -> DataFrame:
    """The table as the snapshot has it.

    The source drops old events without telling, so events from before `purged_before` that
    the snapshot lacks are kept. Applying the same snapshot again changes nothing. Hashes tell
    which old events the snapshot may have too; only those are looked up in it.
    """
    columns = schemas.entity_columns(table)
    taken = snapshot.select(*columns)
    if table != "events":
        return taken
    old = current.where(F.col("occurred_at") < F.lit(purged_before).cast("timestamp_ntz")).select(*columns)
    shared = keys.repeated(keys.hashes(old).unionByName(keys.hashes(snapshot)))
    perhaps_held, purged = keys.split(old, shared)
    held = keys.split(snapshot.select(schemas.KEY), shared)[0]
    return taken.unionByName(purged).unionByName(
        perhaps_held.join(held, schemas.KEY, "left_anti").select(*columns))
