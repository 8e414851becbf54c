"""Tables kept by key in hash buckets, into which batches of changes are merged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore import schemas
from lakeshore.operators import cdc
from lakeshore.sources.layers import PART, LayeredTables

# Parts of a table that is kept by key.
BUCKETS = 256
ORDER_COLUMNS = ["_op", "_feed_rank", "_kafka_partition", "_kafka_offset"]


def bucket(key: str) -> Column:
    """The part of a row that is kept by key."""
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int").alias(PART)


def parts_of(rows: DataFrame) -> set[int]:
    """The distinct parts of rows: bounded by the calendar or by BUCKETS."""
    return {r[0] for r in rows.select(PART).distinct().collect()}


def keyed_changes(messages: DataFrame, table: str) -> DataFrame:
    """Accepted change rows of a table with their bucket."""
    rows = cdc.change_rows(messages, table).where(F.col(schemas.KEY).isNotNull())
    return rows.select(*schemas.entity_columns(table), *ORDER_COLUMNS, bucket(schemas.KEY))


def first_state(snapshot: DataFrame, table: str) -> DataFrame:
    """Stored state before any change: the snapshot's rows with their bucket."""
    return cdc.state_of_feed(snapshot, None, table).select("*", bucket(schemas.KEY))


def merge_changes(tables: LayeredTables, table: str, changes: DataFrame,
                  version: int) -> tuple[DataFrame, DataFrame]:
    """Merge change rows into a table's state; only their buckets are read and written.

    The newest version of a key wins, and delete markers stay, so merging a change twice or
    late has no effect. Returns the changed keys' rows before and after.
    """
    buckets = parts_of(changes)
    before = tables.read(table, buckets)
    merged = cdc.latest_state(before.drop(PART).unionByName(changes.drop(PART)), cdc.value_columns(table))
    tables.replace(table, merged.select("*", bucket(schemas.KEY)), buckets, version)
    ids = changes.select(schemas.KEY).distinct()
    after = tables.read(table, buckets)
    return before.join(ids, schemas.KEY, "left_semi"), after.join(ids, schemas.KEY, "left_semi")
