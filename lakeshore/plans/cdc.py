"""Jobs over the change messages: decoding, current tables, history and drift."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore import DEFAULT_AS_OF, schemas
from lakeshore.operators import cdc, changes
from lakeshore.session import job_folder, prepare
from lakeshore.sources.lake import materialize, read_table, write_table
from lakeshore.sources.layers import LayeredTables
from lakeshore.sources.tables import Sources, read_later
from lakeshore.streaming.keyed import ORDER_COLUMNS, bucket, first_state, merge_changes

# Broker time of the default log position for rebuilding users as they stood then.
DEFAULT_USERS_CUTOFF = "2026-06-24 12:00:00"
# The source drops events older than this as whole partitions, without change messages.
DEFAULT_PURGED_BEFORE = "2026-05-02 00:00:00"


def cdc_decode_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted change messages of the four tables, one per broker position, decoded."""
    prepare(spark)
    return cdc.decode_messages(Sources(spark, source_dir).messages)


def cdc_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change messages on the table topics that cannot be decoded, with the first broken rule."""
    prepare(spark)
    return cdc.rejects(Sources(spark, source_dir).messages)


def store_current(spark: SparkSession, folder: str, table: str, state: DataFrame,
                  current: DataFrame) -> DataFrame:
    """Write the state (delete markers kept) and the current rows; return the stored current."""
    write_table(state, f"{folder}/state/{table}")
    stored_state = read_table(spark, f"{folder}/state/{table}")
    kept = cdc.current_rows(stored_state).select(*current.columns)
    return materialize(kept, f"{folder}/current/{table}")


def _current_job(spark: SparkSession, source_dir: str, table: str, job: str) -> DataFrame:
    prepare(spark)
    src = Sources(spark, source_dir)
    state, current = cdc.current_table(src.table(table), src.messages, table)
    return store_current(spark, job_folder(spark, source_dir, job), table, state, current)


def cdc_current_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users with the change log applied: newest version per key, deletes removed."""
    return _current_job(spark, source_dir, "users", "cdc_current_users")


def cdc_current_orgs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orgs with the change log applied: newest version per key, deletes removed."""
    return _current_job(spark, source_dir, "orgs", "cdc_current_orgs")


def cdc_current_subscriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscriptions with the change log applied: newest version per key, deletes removed."""
    return _current_job(spark, source_dir, "subscriptions", "cdc_current_subscriptions")


def cdc_current_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """The landed event feed with the event change log applied: one row per surviving id."""
    return _current_job(spark, source_dir, "events", "cdc_current_events")


def cdc_users_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """The users snapshot and its decoded change rows in one typed log with order columns."""
    prepare(spark)
    src = Sources(spark, source_dir)
    return cdc.change_log(src.users, src.messages, "users").select(
        *schemas.entity_columns("users"), "_op", "_feed_rank", "_kafka_partition", "_kafka_offset")


def cdc_users_as_of_offsets(spark: SparkSession, source_dir: str,
                            cutoffs: dict[int, int] | None = None,
                            cutoff_time: str = DEFAULT_USERS_CUTOFF) -> DataFrame:
    """Users as they stood at a log position: one cutoff offset per users-topic partition.

    Messages at or below their partition's cutoff are applied; partitions without a
    cutoff contribute none. By default each partition's cutoff is its largest offset
    appended at or before `cutoff_time` (UTC). The cutoff table has one row per topic
    partition, so broadcasting it is bounded by the partition count.
    """
    prepare(spark)
    src = Sources(spark, source_dir)
    msgs = src.messages
    users_topic = msgs.where(cdc.topic_table("topic") == "users")
    if cutoffs is None:
        cut = (users_topic.where(changes.broker_wall_time() <= F.lit(cutoff_time).cast("timestamp_ntz"))
               .groupBy("partition").agg(F.max("offset").alias("_cutoff")))
    else:
        cut = spark.createDataFrame(sorted(cutoffs.items()), "partition int, _cutoff bigint")
    included = (users_topic.join(F.broadcast(cut), "partition")
                .where(F.col("offset") <= F.col("_cutoff")).drop("_cutoff"))
    _, current = cdc.current_table(src.users, included, "users")
    return current


def cdc_schema_evolution_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current users with the `locale` column that change images gained over time."""
    prepare(spark)
    src = Sources(spark, source_dir)
    _, current = cdc.current_table(src.users, src.messages, "users", extra_text=("locale",))
    return current


def bronze_events_union(spark: SparkSession, source_dir: str) -> DataFrame:
    """The landed event feed plus every accepted event change row, repeats kept."""
    prepare(spark)
    src = Sources(spark, source_dir)
    return changes.events_union(src.events, src.messages)


def cdc_initial_snapshot_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every source row as an initial-read change message with wire types."""
    prepare(spark)
    src = Sources(spark, source_dir)
    out = None
    for table in schemas.TABLE_NAMES:
        m = changes.initial_snapshot_messages(src.table(table), table)
        out = m if out is None else out.unionByName(m)
    return out


def cdc_ingest_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per table: accepted messages with a commit time, mean and largest commit-to-broker lag."""
    prepare(spark)
    return changes.ingest_lag(Sources(spark, source_dir).messages)


def approx_cdc_lag_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per table: median, 90th and 99th percentile commit-to-broker lag (rank error 1e-4)."""
    prepare(spark)
    return changes.lag_quantiles(Sources(spark, source_dir).messages)


def late_event_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per event day: inserts, inserts committed over an hour late, and the largest delay."""
    prepare(spark)
    return changes.late_event_arrivals(Sources(spark, source_dir).messages)


def user_plan_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every change of a user's plan, with the plan before it and the commit time."""
    prepare(spark)
    src = Sources(spark, source_dir)
    return changes.user_plan_changes(src.users, src.messages)


def subscriptions_history_scd2(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Slowly changing history of subscriptions: each distinct version and its validity."""
    prepare(spark)
    src = Sources(spark, source_dir)
    return changes.subscriptions_history(src.subscriptions, src.messages, as_of)


def wau_by_plan_at_event_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly active users by the plan each user held when acting."""
    prepare(spark)
    src = Sources(spark, source_dir)
    events = changes.events_union(src.events, src.messages)
    return changes.wau_by_plan_at_event_time(events, changes.plan_history(src.users, src.messages))


def check_schema_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per table, field and issue: messages whose images add, lack or mistype fields."""
    prepare(spark)
    return changes.schema_drift(Sources(spark, source_dir).messages)


def cdc_replay_consistency(spark: SparkSession, source_dir: str,
                           purged_before: str = DEFAULT_PURGED_BEFORE) -> DataFrame:
    """Audit the change stream: keys whose current row differs from a later full snapshot.

    A change that never reached the stream shows up as a key that only one side has
    (`only_rebuilt`, `only_later`) or as `changed`, with the differing columns. Events from
    before `purged_before` are left out on both sides; events without a time stay.
    """
    prepare(spark)
    src = Sources(spark, source_dir)
    kept = F.coalesce(F.col("occurred_at") >= F.lit(purged_before).cast("timestamp_ntz"), F.lit(True))
    out = None
    for table in schemas.TABLE_NAMES:
        _, rebuilt = cdc.current_table(src.table(table), src.messages, table)
        later = read_later(spark, source_dir, table)
        if table == "events":
            rebuilt, later = rebuilt.where(kept), later.where(kept)
        found = changes.replay_differences(rebuilt, later, table)
        out = found if out is None else out.unionByName(found)
    return out


def cdc_upsert_orgs_batches(spark: SparkSession, source_dir: str, batches: int = 4) -> DataFrame:
    """Apply the orgs change stream to stored orgs batch by batch.

    Batches follow broker time: the change rows are split into `batches` equal time
    ranges and staged once, partitioned by batch. Each batch is merged into the buckets of
    its keys, which are written to a new folder, so no plan writes a path it reads and the
    lineage stays one batch long.
    """
    prepare(spark)
    src = Sources(spark, source_dir)
    folder = job_folder(spark, source_dir, "cdc_upsert_orgs_batches")
    rows = cdc.change_rows(src.messages, "orgs")
    msgs = src.messages.where(cdc.topic_table("topic") == "orgs")
    lo = msgs.agg(F.min(F.unix_micros("timestamp"))).scalar()
    hi = msgs.agg(F.max(F.unix_micros("timestamp"))).scalar()
    positions = msgs.select(F.col("partition").alias("_kafka_partition"), F.col("offset").alias("_kafka_offset"),
                            F.unix_micros("timestamp").alias("_t")).dropDuplicates(["_kafka_partition", "_kafka_offset"])
    index = F.least(F.lit(batches - 1),
                    F.floor((F.col("_t") - lo) * F.lit(batches) / (hi - lo + F.lit(1))).cast("int"))
    staged = (rows.join(positions, ["_kafka_partition", "_kafka_offset"])
              .withColumn("_batch", index).drop("_t"))
    write_table(staged, f"{folder}/staged", partition_by=["_batch"])
    tables = LayeredTables(spark, f"{folder}/run-{uuid.uuid4().hex}")
    tables.create("orgs", first_state(src.orgs, "orgs"))
    tables.commit(0)
    for b in range(batches):
        batch = read_table(spark, f"{folder}/staged", staged.schema).where(F.col("_batch") == b)
        changes = batch.select(*schemas.entity_columns("orgs"), *ORDER_COLUMNS, bucket(schemas.KEY))
        merge_changes(tables, "orgs", changes, b + 1)
        tables.commit(b + 1)
    final = cdc.current_rows(tables.read("orgs")).select(*schemas.entity_columns("orgs"))
    return materialize(final, f"{folder}/current/orgs")
