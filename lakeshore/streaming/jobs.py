"""Streaming jobs: landing, daily active users, and subscription upserts with MRR."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore import schemas
from lakeshore.functions.metrics import round_half_away
from lakeshore.operators import cdc
from lakeshore.session import job_folder, prepare
from lakeshore.sources.lake import materialize, path_exists, read_table, write_table
from lakeshore.sources.layers import PART, LayeredTables
from lakeshore.sources.tables import Sources
from lakeshore.streaming.keyed import ORDER_COLUMNS, first_state, keyed_changes, merge_changes
from lakeshore.streaming.land import LANDED_KEY_COLUMNS, land_changes, read_landed
from lakeshore.streaming.source import messages_of, run_to_end


def cdc_land_changes(spark: SparkSession, source_dir: str, files_per_batch: int | None = None,
                     messages_dir: str | None = None) -> DataFrame:
    """Stream the change messages into per-table change logs and read them back.

    Starts from the earliest message when the checkpoint holds no position; a rerun
    resumes from the checkpoint and lands nothing twice.
    """
    prepare(spark)
    folder = job_folder(spark, messages_dir or source_dir, "cdc_land_changes")
    query = land_changes(messages_of(spark, source_dir, messages_dir, files_per_batch),
                         f"{folder}/landed", f"{folder}/_checkpoint")
    run_to_end(query)
    return read_landed(spark, f"{folder}/landed").select(*LANDED_KEY_COLUMNS)


# Order in which the rebuilt tables contribute their columns.
REBUILT_TABLES = ("users", "orgs", "subscriptions", "events")


def cdc_rebuild_from_landed(spark: SparkSession, source_dir: str, files_per_batch: int | None = None,
                            messages_dir: str | None = None) -> DataFrame:
    """Rebuild the four current tables from the landed change logs alone.

    Lands what the stream still holds, then reads only the landed logs and, as first
    versions, the snapshot tables; so the tables can be rebuilt after the broker has expired
    its messages. Returns the written tables together, one row per (table_name, id).
    """
    prepare(spark)
    folder = job_folder(spark, messages_dir or source_dir, "cdc_rebuild_from_landed")
    run_to_end(land_changes(messages_of(spark, source_dir, messages_dir, files_per_batch),
                            f"{folder}/landed", f"{folder}/_checkpoint"))
    src = Sources(spark, source_dir)
    out = None
    for table in REBUILT_TABLES:
        changes = None
        if path_exists(spark, f"{folder}/landed/changes/{table}"):
            landed = read_landed(spark, f"{folder}/landed", table).withColumn("_feed_rank", F.lit(1))
            changes = landed.select(*schemas.entity_columns(table), *ORDER_COLUMNS)
        state = cdc.state_of_feed(src.table(table), changes, table)
        current = cdc.current_rows(state).select(*schemas.entity_columns(table))
        rows = materialize(current, f"{folder}/current/{table}").select(
            F.lit(table).alias("table_name"), "*")
        out = rows if out is None else out.unionByName(rows, allowMissingColumns=True)
    return out


# ------------------------------------------------------------------ daily active users

def new_event_rows(stream: DataFrame) -> DataFrame:
    """Inserted or re-read events with a user, a name and a time, from a message stream."""
    c = cdc.classify(stream.where(cdc.topic_table("topic") == "events"))
    values = cdc.image_values(F.col("_image"), "events")
    rows = c.where(F.col("_reason").isNull() & F.col("_op").isin("c", "r")).select(
        "topic", "partition", "offset",
        values["user_id"].alias("user_id"), values["event_name"].alias("event_name"),
        values["occurred_at"].cast("timestamp").alias("occurred"))
    return rows.where(F.col("user_id").isNotNull() & F.col("event_name").isNotNull()
                      & F.col("occurred").isNotNull())


class UserDayStore:
    """foreachBatch sink of running (day, user) event counts, one folder per batch.

    In update mode each batch emits the new running count of every (day, user) it
    touched; the newest batch's count is the total, so a replayed batch (same id, same
    rows) changes nothing and nothing is counted twice. After storing a batch, every
    day that the watermark has passed (its end at or before the newest event time seen
    minus the delay) and that the previous watermark had not passed is written once to
    `daily_closed/_batch_id=N`: Spark drops any later event of such a day.
    """

    def __init__(self, path: str, delay: str):
        self.path = path
        self.delay = delay

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select(F.to_date(F.col("window.start")).alias("day"), "user_id", "events", "last_seen")
        write_table(rows, f"{self.path}/user_days/_batch_id={batch_id}")
        store = read_table(spark, f"{self.path}/user_days").where(F.col("_batch_id") <= batch_id)
        # The newest event time before and after this batch, minus the delay, bound the
        # days this batch closes: those ending after the first and at or before the second.
        marks = store.agg(F.max(F.when(F.col("_batch_id") < batch_id, F.col("last_seen"))).alias("before"),
                          F.max("last_seen").alias("after")).first()
        if marks["after"] is None:
            return
        delay = F.expr(f"INTERVAL {self.delay}")
        end = F.date_add("day", 1).cast("timestamp")
        closes = end <= F.lit(marks["after"]).cast("timestamp") - delay
        if marks["before"] is not None:
            closes = closes & (end > F.lit(marks["before"]).cast("timestamp") - delay)
        days = daily_counts(store.where(closes))
        write_table(days, f"{self.path}/daily_closed/_batch_id={batch_id}")


def daily_counts(store: DataFrame) -> DataFrame:
    """Daily users and events from stored (day, user) running counts; newest batch wins."""
    latest = (store.groupBy("day", "user_id")
              .agg(F.max_by("events", "_batch_id").alias("events")))
    return latest.groupBy("day").agg(F.count(F.lit(1)).alias("dau"), F.sum("events").cast("bigint").alias("events"))


def daily_from_store(spark: SparkSession, path: str) -> DataFrame:
    """The daily table from a folder of stored (day, user) running counts."""
    return daily_counts(read_table(spark, f"{path}/user_days"))


def streaming_dau(spark: SparkSession, source_dir: str, delay: str = "4 days",
                  files_per_batch: int | None = None, messages_dir: str | None = None) -> DataFrame:
    """Daily active users over the stream of new events, with an event-time watermark.

    Copies of a message are dropped while within the watermark; (day, user) counts are
    kept in the state store until the watermark passes the day, after which the day is
    closed, emitted once, and its state dropped; events behind the watermark are
    ignored. When the stream ends every day is final, open ones included.
    """
    prepare(spark)
    folder = job_folder(spark, messages_dir or source_dir, "streaming_dau")
    rows = (new_event_rows(messages_of(spark, source_dir, messages_dir, files_per_batch))
            .withWatermark("occurred", delay)
            .dropDuplicatesWithinWatermark(["topic", "partition", "offset"]))
    per_user_day = (rows.groupBy(F.window("occurred", "1 day"), "user_id")
                    .agg(F.count(F.lit(1)).alias("events"), F.max("occurred").alias("last_seen")))
    query = (per_user_day.writeStream.outputMode("update")
             .foreachBatch(UserDayStore(folder, delay))
             .option("checkpointLocation", f"{folder}/_checkpoint")
             .trigger(availableNow=True).start())
    run_to_end(query)
    daily = daily_from_store(spark, folder)
    write_table(daily, f"{folder}/daily")
    return read_table(spark, f"{folder}/daily")


# ------------------------------------------------------------------ subscription upserts

def _contributions(rows: DataFrame, sign: int) -> DataFrame:
    live = cdc.current_rows(rows).where(F.col("ended_at").isNull())
    return live.select("plan", F.lit(sign).alias("n"), (F.col("mrr_usd") * F.lit(sign)).alias("mrr"))


def _totals(contributions: DataFrame) -> DataFrame:
    """Count and sum per plan: a few rows, kept as one part."""
    return (contributions.groupBy("plan").agg(F.sum("n").alias("n"), F.sum("mrr").alias("mrr"))
            .withColumn(PART, F.lit(0)))


class SubscriptionMerger:
    """foreachBatch merge of subscription changes into a stored state (delete markers
    kept) and, optionally, into per-plan MRR totals updated by retraction.

    A batch reads and writes only the buckets of its keys. Their previous versions are
    retracted from the plan totals and their merged versions added, so the totals never need
    a rescan of all subscriptions. State and totals are committed together, once per batch.
    """

    def __init__(self, spark: SparkSession, src: Sources, folder: str, with_totals: bool = False):
        self.with_totals = with_totals
        self.tables = LayeredTables(spark, f"{folder}/tables")
        if self.tables.version is None:
            self.tables.create("subscriptions", first_state(src.subscriptions, "subscriptions"))
            if with_totals:
                self.tables.create("totals", _totals(_contributions(self.tables.read("subscriptions"), 1)))
            self.tables.commit(0)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        version, tables = batch_id + 1, self.tables
        if version <= tables.version:
            return
        changes = keyed_changes(batch, "subscriptions").persist()
        try:
            before, after = merge_changes(tables, "subscriptions", changes, version)
            if self.with_totals:
                moved = _contributions(before, -1).unionByName(_contributions(after, 1))
                totals = tables.read("totals").select("plan", "n", "mrr").unionByName(moved)
                tables.replace("totals", _totals(totals), {0}, version)
            tables.commit(version)
        finally:
            changes.unpersist()


def _merge_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None,
                  messages_dir: str | None, job: str, with_totals: bool) -> tuple[LayeredTables, str]:
    """Merge all available subscription changes; the stored tables and the job's folder."""
    prepare(spark)
    folder = job_folder(spark, messages_dir or source_dir, job)
    merger = SubscriptionMerger(spark, Sources(spark, source_dir), folder, with_totals)
    run_to_end(messages_of(spark, source_dir, messages_dir, files_per_batch).writeStream
               .foreachBatch(merger).option("checkpointLocation", f"{folder}/_checkpoint")
               .trigger(availableNow=True).start())
    return merger.tables, folder


def streaming_upsert_subscriptions(spark: SparkSession, source_dir: str,
                                   files_per_batch: int | None = None,
                                   messages_dir: str | None = None) -> DataFrame:
    """Keep a current subscriptions table up to date by merging each micro-batch."""
    tables, folder = _merge_stream(spark, source_dir, files_per_batch, messages_dir,
                                   "streaming_upsert_subscriptions", with_totals=False)
    current = cdc.current_rows(tables.read("subscriptions"))
    return materialize(current.select(*schemas.entity_columns("subscriptions")), f"{folder}/current")


def streaming_mrr_by_plan(spark: SparkSession, source_dir: str, files_per_batch: int | None = None,
                          messages_dir: str | None = None) -> DataFrame:
    """Keep MRR by plan current from the subscriptions change stream (retractions)."""
    tables, _ = _merge_stream(spark, source_dir, files_per_batch, messages_dir,
                              "streaming_mrr_by_plan", with_totals=True)
    t = tables.read("totals").where(F.col("n") > 0)
    mrr = t.select("plan", F.col("n").cast("bigint").alias("active_subscriptions"),
                   F.col("mrr").cast("double").alias("mrr_usd"))
    return mrr.withColumn("avg_mrr_usd", round_half_away(F.col("mrr_usd") / F.col("active_subscriptions"), 2))
