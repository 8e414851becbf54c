"""Incremental refresh of daily active users from batches of event changes.

Stored state is a stack of layers, each sorted by event day. Layer 0 holds every event;
the layer of a batch holds the days that the batch touched, rewritten whole, and replaces
them. An event id is stored in one day only, so a batch reads the ids and days of the state
to find where its events stood, and full rows of the touched days alone. Of these, only the
changed events are brought together with their changes; all others are copied without a shuffle.
The daily table is kept the same way: days that no batch touches are never written again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore import schemas
from lakeshore.operators import cdc, gold, keys
from lakeshore.operators.silver import valid_events
from lakeshore.session import job_folder, prepare
from lakeshore.sources.lake import materialize, read_table, write_table
from lakeshore.sources.tables import Sources

EVENT_COLUMNS = schemas.entity_columns("events")
STATE_COLUMNS = EVENT_COLUMNS + ["_op", "_feed_rank", "_kafka_partition", "_kafka_offset"]


def daily_counts(current_events: DataFrame) -> DataFrame:
    """gold_dau over the valid rows of current events. The user and org lookups of the
    silver model add columns only (one dimension row per key), so they cannot change
    these counts and are skipped."""
    rows = valid_events(current_events).withColumn("event_day", F.to_date("occurred_at"))
    return gold.gold_dau(rows)


def _split_days(days: set) -> tuple[list, bool]:
    """The dates in order, and whether rows without a date belong to the set."""
    return sorted(d for d in days if d is not None), None in days


def _among(column: str, days: set) -> Column:
    """Rows whose day is one of `days`; plain comparisons, so Parquet statistics can skip files."""
    dates, undated = _split_days(days)
    cond = F.col(column).isin(dates) if dates else F.lit(False)
    return cond | F.col(column).isNull() if undated else cond


def _outside(column: str, days: set) -> Column:
    """Rows whose day is none of `days`."""
    dates, undated = _split_days(days)
    if undated:
        return F.col(column).isNotNull() & (~F.col(column).isin(dates) if dates else F.lit(True))
    return F.col(column).isNull() | ~F.col(column).isin(dates) if dates else F.lit(True)


class DayLayers:
    """Layers of a table in which each day is valid in the newest layer that rewrote it.

    Layer 0 holds every day. The record has one entry per rewritten calendar day.
    """

    def __init__(self, spark: SparkSession, path: str, day: str):
        self.spark, self.path, self.day = spark, path, day
        self.rewritten: dict[int, set] = {}

    def write(self, layer: int, rows: DataFrame, days: set | None = None) -> None:
        """Write a layer; `days` are the days it replaces (layer 0 replaces all)."""
        write_table(rows, f"{self.path}/layer={layer}")
        if days is not None:
            for older in self.rewritten.values():
                older -= days
            self.rewritten[layer] = set(days)

    def read(self) -> DataFrame:
        """The valid rows. Layers are named one by one, so those of an earlier run are not read."""
        paths = [f"{self.path}/layer={k}" for k in (0, *self.rewritten)]
        valid = (F.col("layer") == 0) & _outside(self.day, set().union(*self.rewritten.values()))
        for layer, days in self.rewritten.items():
            valid = valid | ((F.col("layer") == layer) & _among(self.day, days))
        return self.spark.read.option("basePath", self.path).parquet(*paths).where(valid).drop("layer")


def _placed(changes: DataFrame, state: DataFrame) -> DataFrame:
    """Changes with the day they belong to (`_day`) and the day that holds their id now.

    Only ids and days of the state are read for this. A delete marker stays in the day of
    the event that it removes.
    """
    ids = changes.select(schemas.KEY).distinct()
    days = state.select(schemas.KEY, F.col("_day").alias("_old_day"), F.lit(True).alias("_held"))
    held = keys.split(days, keys.hashes(ids))[0].join(ids, schemas.KEY, "left_semi")
    day = F.when(F.col("_op") == "d", F.col("_old_day")).otherwise(F.to_date("occurred_at"))
    return changes.join(held, schemas.KEY, "left").withColumn("_day", day)


def stage_batches(messages: DataFrame, batches: int) -> DataFrame:
    """Event change rows with a batch number: equal ranges of broker time, in order."""
    rows = cdc.change_rows(messages, "events")
    positions = (messages.where(cdc.topic_table("topic") == "events")
                 .select(F.col("partition").alias("_kafka_partition"), F.col("offset").alias("_kafka_offset"),
                         F.unix_micros("timestamp").alias("_t"))
                 .dropDuplicates(["_kafka_partition", "_kafka_offset"]))
    lo = positions.agg(F.min("_t")).scalar()
    hi = positions.agg(F.max("_t")).scalar()
    index = F.least(F.lit(batches - 1), F.floor((F.col("_t") - lo) * F.lit(batches) / (hi - lo + F.lit(1))))
    return rows.join(positions, ["_kafka_partition", "_kafka_offset"]).withColumn("_batch", index.cast("int"))


def incremental_dau_refresh(spark: SparkSession, source_dir: str, batches: int = 4) -> DataFrame:
    """Keep daily active users current by recomputing only the days each batch touches."""
    prepare(spark)
    src = Sources(spark, source_dir)
    folder = job_folder(spark, source_dir, "incremental_dau_refresh")
    staged = stage_batches(src.messages, batches)
    write_table(staged, f"{folder}/staged", partition_by=["_batch"])

    values, ties = cdc.value_columns("events"), cdc.tie_columns("events")
    base = cdc.state_of_feed(src.events, None, "events")
    events = DayLayers(spark, f"{folder}/state", "_day")
    events.write(0, base.withColumn("_day", F.to_date("occurred_at")).sortWithinPartitions("_day"))
    daily = DayLayers(spark, f"{folder}/daily", "day")
    daily.write(0, daily_counts(cdc.current_rows(events.read())))

    for batch in range(batches):
        changes = read_table(spark, f"{folder}/staged", staged.schema).where(F.col("_batch") == batch)
        if changes.isEmpty():
            continue
        state = events.read()
        placed = materialize(_placed(changes.select(*STATE_COLUMNS), state), f"{folder}/placed/batch={batch}")
        # The touched days are a set of calendar dates: bounded by the calendar, not the data.
        touched = {r[0] for r in placed.select("_day").union(
            placed.where("_held").select("_old_day")).distinct().collect()}
        rows = state.where(_among("_day", touched)).select(*STATE_COLUMNS, "_day")
        newest = cdc.merged_state(rows, placed.select(*rows.columns), keys.hashes(placed), [*values, "_day"], ties)
        layer = batch + 1
        events.write(layer, newest.sortWithinPartitions("_day"), touched)
        merged = read_table(spark, f"{folder}/state/layer={layer}")
        daily.write(layer, daily_counts(cdc.current_rows(merged)), touched)
    return daily.read()
