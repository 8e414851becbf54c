"""Keep the current, silver and gold tables up to date as change messages arrive.

Each batch of messages changes some keys. They are followed to what depends on them: an event to
the day it is in now and the one it was in before, a user's new plan and an org's new name to the
days of all their events, and days to their weeks. Only those parts are computed and written again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore import DEFAULT_AS_OF, schemas
from lakeshore.operators import cdc, gold, keys, silver
from lakeshore.plans.pipelines import GOLD_KEYS, metric_rows, union_all
from lakeshore.session import job_folder, prepare
from lakeshore.sources.lake import read_table, write_table
from lakeshore.sources.layers import PART, LayeredTables
from lakeshore.sources.tables import Sources
from lakeshore.streaming.keyed import bucket, first_state, keyed_changes, merge_changes, parts_of
from lakeshore.streaming.source import messages_of, run_to_end

# The part of rows without a date.
UNDATED = -(1 << 31)


def dated(day: Column) -> Column:
    """The part of a row that is kept by day, week or month: days since 1970."""
    return F.coalesce(F.unix_date(day), F.lit(UNDATED)).alias(PART)


def by_day(events: DataFrame) -> DataFrame:
    """Events in the part of their day."""
    return events.withColumn(PART, dated(F.to_date("occurred_at")))


def week_part(day: int) -> int:
    """The part of the Monday-based week of a day's part."""
    return day if day == UNDATED else day - (day + 3) % 7


class LakeRefresh:
    """foreachBatch sink that applies change messages to stored tables.

    After each batch every table equals a full rebuild from the snapshot and all messages so far.
    Tables are committed together, and a batch that is already committed changes nothing. So a
    run that stops anywhere is continued by the next one. State keeps delete markers; an older
    change that arrives again revives no row.
    """

    def __init__(self, spark: SparkSession, src: Sources, folder: str, as_of: str = DEFAULT_AS_OF):
        self.folder, self.as_of = folder, as_of
        self.tables = LayeredTables(spark, f"{folder}/tables")
        if self.tables.version is None:
            self._start(src)

    def current(self, table: str, parts: set[int] | None = None) -> DataFrame:
        """Current rows of a source table, without deleted keys."""
        return cdc.current_rows(self.tables.read(table, parts))

    def _start(self, src: Sources) -> None:
        tables = self.tables
        for table in schemas.TABLE_NAMES:
            state = first_state(src.table(table), table)
            tables.create(table, by_day(state) if table == "events" else state)
        tables.create("silver_user_events", self._silver_events(None))
        tables.create("silver_subscriptions", self._silver_subscriptions(None))
        for name, rows in (self._gold_by_day(None, None) | self._gold_of_subscriptions()).items():
            tables.create(name, rows)
        tables.commit(0)

    # ------------------------------------------------------------------ models of some parts

    def _silver_events(self, days: set[int] | None) -> DataFrame:
        rows = silver.silver_user_events(self.current("events", days), self.current("users"),
                                         self.current("orgs"))
        return rows.select("*", dated(F.col("event_day")))

    def _silver_subscriptions(self, buckets: set[int] | None) -> DataFrame:
        rows = silver.silver_subscriptions(self.current("subscriptions", buckets),
                                           self.current("orgs"), self.as_of)
        return rows.select("*", bucket("subscription_id"))

    def _gold_by_day(self, days: set[int] | None, weeks: set[int] | None) -> dict[str, DataFrame]:
        week_days = None if weeks is None else {w + k if w != UNDATED else w for w in weeks for k in range(7)}
        events = self.tables.read
        return {
            "gold_dau": gold.gold_dau(events("silver_user_events", days)).select("*", dated(F.col("day"))),
            "gold_weekly_active_users": gold.gold_weekly_active_users(
                events("silver_user_events", week_days)).select("*", dated(F.col("week"))),
        }

    def _gold_of_subscriptions(self) -> dict[str, DataFrame]:
        subscriptions = self.tables.read("silver_subscriptions")
        return {
            "gold_mrr_by_plan": gold.gold_mrr_by_plan(subscriptions).select("*", bucket("plan")),
            "gold_monthly_churn": gold.gold_monthly_churn(subscriptions).select("*", dated(F.col("month"))),
        }

    # ------------------------------------------------------------------ one batch

    def _stored(self, rows: DataFrame, name: str) -> DataFrame:
        """Rows of this batch, written and read back for several uses."""
        write_table(rows, f"{self.folder}/batch/{name}")
        return read_table(self.tables.spark, f"{self.folder}/batch/{name}")

    def _merge_lookup(self, table: str, changes: DataFrame, column: str, version: int) -> DataFrame:
        """Merge changes of a table that others look up; the ids whose `column` is another now."""
        before, after = merge_changes(self.tables, table, changes, version)
        old = cdc.current_rows(before).select(schemas.KEY, column)
        new = cdc.current_rows(after).select(schemas.KEY, F.col(column).alias("_new"))
        moved = old.join(new, schemas.KEY, "full").where(~F.col(column).eqNullSafe(F.col("_new")))
        return self._stored(moved.select(schemas.KEY), f"moved_{table}")

    def _merge_events(self, changes: DataFrame, version: int) -> set[int]:
        """Merge event changes into the days they belong to and those that held them before.

        A delete marker stays in the day of the event that it removes. Returns both kinds of days.
        """
        ids = changes.select(schemas.KEY).distinct()
        days = self.tables.read("events").select(schemas.KEY, F.col(PART).alias("_held"))
        held = keys.split(days, keys.hashes(ids))[0].join(ids, schemas.KEY, "left_semi")
        own = F.when(F.col("_op") == "d", F.coalesce("_held", F.lit(UNDATED))).otherwise(F.col(PART))
        placed = self._stored(changes.join(held, schemas.KEY, "left").withColumn(PART, own), "placed")
        days = parts_of(placed.select(F.explode(F.array(PART, F.coalesce("_held", PART))).alias(PART)))
        state = cdc.merged_state(self.tables.read("events", days), placed.drop("_held"), keys.hashes(placed),
                                 [*cdc.value_columns("events"), PART], cdc.tie_columns("events"))
        self.tables.replace("events", state, days, version)
        return days

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        version, tables = batch_id + 1, self.tables
        if version <= tables.version:
            return
        changes = {}
        for table in schemas.TABLE_NAMES:
            rows = keyed_changes(batch, table)
            changes[table] = self._stored(by_day(rows) if table == "events" else rows, table)

        replanned = self._merge_lookup("users", changes["users"], "plan", version)
        renamed = self._merge_lookup("orgs", changes["orgs"], "name", version)
        merge_changes(tables, "subscriptions", changes["subscriptions"], version)
        days = self._merge_events(changes["events"], version)

        def days_of(ids: DataFrame, column: str) -> set[int]:
            if ids.isEmpty():
                return set()
            rows = tables.read("silver_user_events").select(column, PART)
            return parts_of(rows.join(ids, rows[column] == ids[schemas.KEY], "left_semi"))

        replanned_days, renamed_days = days_of(replanned, "user_id"), days_of(renamed, "org_id")
        enriched = days | replanned_days | renamed_days
        tables.replace("silver_user_events", self._silver_events(enriched), enriched, version)
        weeks = {week_part(day) for day in days | replanned_days}
        for (name, rows), parts in zip(self._gold_by_day(days, weeks).items(), (days, weeks)):
            tables.replace(name, rows, parts, version)

        subscriptions = tables.read("subscriptions")
        buckets = parts_of(changes["subscriptions"]) | parts_of(
            subscriptions.join(renamed, subscriptions["org_id"] == renamed[schemas.KEY], "left_semi"))
        tables.replace("silver_subscriptions", self._silver_subscriptions(buckets), buckets, version)
        if not changes["subscriptions"].isEmpty():
            # A start or an end moves the counts of many months, so the rows that differ decide.
            for name, rows in self._gold_of_subscriptions().items():
                new, old = self._stored(rows, name), tables.read(name)
                parts = parts_of(new.exceptAll(old).union(old.exceptAll(new)))
                tables.replace(name, new.where(F.col(PART).isin(list(parts))), parts, version)
        tables.commit(version)


def lake_incremental_refresh(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF,
                             files_per_batch: int | None = None, messages_dir: str | None = None) -> DataFrame:
    """Keep all silver and gold tables current from the stream of change messages.

    The first run builds the tables from the snapshot; every run applies the messages that
    arrived since the last one. Returns every value of the gold tables as (table_name, period,
    plan, metric, value).
    """
    prepare(spark)
    folder = job_folder(spark, messages_dir or source_dir, "lake_incremental_refresh")
    refresh = LakeRefresh(spark, Sources(spark, source_dir), folder, as_of)
    run_to_end(messages_of(spark, source_dir, messages_dir, files_per_batch).writeStream
               .foreachBatch(refresh).option("checkpointLocation", f"{folder}/_checkpoint")
               .trigger(availableNow=True).start())
    return union_all([metric_rows(refresh.tables.read(name).drop(PART), name, period, plan)
                      for name, (period, plan) in GOLD_KEYS.items()])
