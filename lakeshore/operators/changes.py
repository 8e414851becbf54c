"""Analyses of the change stream: timing, history and schema drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore import schemas
from lakeshore.functions import json as J
from lakeshore.functions.time import as_of_ts, instant_to_wall, iso_text_to_ts, millis_to_ts, week_of
from lakeshore.operators import cdc, keys


def ingest_lag(messages: DataFrame) -> DataFrame:
    """Per table: accepted messages with a commit time, and their commit-to-broker lag (ms)."""
    a = cdc.accepted(messages).where(F.col("_source_ms").isNotNull())
    lag = F.unix_millis("timestamp") - F.col("_source_ms")
    return (a.select("table_name", lag.alias("lag"))
            .groupBy("table_name")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.avg("lag").cast("double").alias("avg_lag_ms"),
                 F.max("lag").cast("bigint").alias("max_lag_ms")))


def lag_quantiles(messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile lag per table; rank error at most 1/accuracy."""
    a = cdc.accepted(messages).where(F.col("_source_ms").isNotNull())
    lag = (F.unix_millis("timestamp") - F.col("_source_ms")).cast("double")
    q = F.percentile_approx(lag, [0.5, 0.9, 0.99], accuracy)
    return (a.groupBy("table_name").agg(q.alias("q"))
            .select("table_name", F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p90_ms"),
                    F.col("q")[2].alias("p99_ms")))


def late_event_arrivals(messages: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per event day: inserts, inserts committed over an hour after they occurred, and the
    largest delay in whole seconds (rounded down; negative for events dated after commit)."""
    a = cdc.accepted(messages, ("events",)).where(F.col("_op") == "c")
    occurred = cdc.time_member(F.col("_image"), "occurred_at")
    committed = millis_to_ts(F.col("_source_ms"))
    rows = a.select(occurred.alias("occurred"), committed.alias("committed")).where(
        F.col("occurred").isNotNull() & F.col("committed").isNotNull())
    delay_us = F.timestamp_diff("MICROSECOND", F.col("occurred"), F.col("committed"))
    return (rows.select(F.to_date("occurred").alias("event_day"), delay_us.alias("d"))
            .groupBy("event_day")
            .agg(F.count(F.lit(1)).alias("inserts"),
                 F.count(F.when(F.col("d") > late_after_seconds * 1_000_000, 1)).alias("late"),
                 F.floor(F.max("d") / F.lit(1_000_000)).cast("bigint").alias("max_delay_seconds")))


def _version_window() -> Window:
    return Window.partitionBy(schemas.KEY).orderBy("_feed_rank", "_kafka_offset")


def user_plan_changes(users: DataFrame, messages: DataFrame) -> DataFrame:
    """Change versions whose plan differs from the version just before (NULL after a
    delete or with no earlier version). Windows run per user over that user's versions."""
    log = cdc.change_log(users, messages, "users").where(F.col(schemas.KEY).isNotNull())
    w = _version_window()
    prev_op = F.lag("_op").over(w)
    prev_plan = F.lag("plan").over(w)
    with_prev = log.select("*", F.when(prev_op == "d", F.lit(None)).otherwise(prev_plan).alias("old_plan"))
    return (with_prev.where((F.col("_feed_rank") == 1) & (F.col("_op") != "d")
                            & ~F.col("plan").eqNullSafe(F.col("old_plan")))
            .select(schemas.KEY, "_kafka_offset", F.col("source_ts").alias("changed_at"),
                    "old_plan", F.col("plan").alias("new_plan")))


SUBSCRIPTION_VALUES = ("org_id", "plan", "started_at", "ended_at", "mrr_usd")


def subscriptions_history(subscriptions: DataFrame, messages: DataFrame, as_of: str) -> DataFrame:
    """Slowly changing (type 2) history: one row per distinct version with its validity.

    The snapshot version is valid from as_of; a change from its commit time. A version
    equal in all five columns to the one just before merges into it; a delete ends the
    version before it and gives no row.
    """
    log = cdc.change_log(subscriptions, messages, "subscriptions").where(F.col(schemas.KEY).isNotNull())
    w = _version_window()
    log = log.withColumn("valid_from", F.when(F.col("_feed_rank") == 0, as_of_ts(as_of))
                         .otherwise(F.col("source_ts")))
    same = F.lit(True)
    for c in SUBSCRIPTION_VALUES:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(w))
    prev_exists = F.lag("_feed_rank").over(w).isNotNull()
    prev_is_delete = F.coalesce(F.lag("_op").over(w) == "d", F.lit(False))
    is_delete = F.coalesce(F.col("_op") == "d", F.lit(False))
    merged = prev_exists & ~prev_is_delete & ~is_delete & same
    kept = log.withColumn("_merged", merged).where(~F.col("_merged"))
    w2 = _version_window()
    with_to = kept.withColumn("valid_to", F.lead("valid_from").over(w2))
    return (with_to.where(~F.coalesce(F.col("_op") == "d", F.lit(False)))
            .select(schemas.KEY, *SUBSCRIPTION_VALUES, "valid_from", "valid_to",
                    F.col("valid_to").isNull().alias("is_current")))


def plan_history(users: DataFrame, messages: DataFrame) -> DataFrame:
    """Per user, the plan in force over [valid_from, valid_to) (NULL bounds are open).

    The snapshot plan holds from the beginning of time; each change from its commit
    time; a delete leaves no plan. A user first seen in the change log has no plan
    before that change, so the intervals of every known user cover all of time.
    """
    log = cdc.change_log(users, messages, "users").where(F.col(schemas.KEY).isNotNull())
    w = _version_window()
    valid_from = F.when(F.col("_feed_rank") == 0, F.lit(None)).otherwise(F.col("source_ts"))
    h = log.select(schemas.KEY, "_feed_rank", "_kafka_offset",
                   F.when(F.col("_op") == "d", F.lit(None)).otherwise(F.col("plan")).alias("plan"),
                   valid_from.cast("timestamp_ntz").alias("valid_from"))
    h = h.withColumn("valid_to", F.lead("valid_from").over(w)).withColumn("_first", F.row_number().over(w) == 1)
    before_first = h.where(F.col("_first") & (F.col("_feed_rank") == 1)).select(
        schemas.KEY, F.lit(None).cast("string").alias("plan"),
        F.lit(None).cast("timestamp_ntz").alias("valid_from"), F.col("valid_from").alias("valid_to"))
    versions = h.select(schemas.KEY, "plan", "valid_from", "valid_to").unionByName(before_first)
    return versions.withColumnRenamed(schemas.KEY, "_history_user")


def _overlaps(lo: Column, hi: Column, history: DataFrame) -> Column:
    """The version's interval shares an instant with [lo, hi]."""
    return ((history["valid_from"].isNull() | (history["valid_from"] <= hi))
            & (history["valid_to"].isNull() | (lo < history["valid_to"])))


def wau_by_plan_at_event_time(events: DataFrame, history: DataFrame) -> DataFrame:
    """Weekly distinct users by the plan each user held when acting.

    An as-of join done on summaries first: events are reduced to each user's (week,
    first time, last time) spans, and a span that a single plan version covers takes
    that plan without looking at its events. Only user-weeks that contain a plan
    change go back to the events for a per-event lookup. The busiest user is one row
    per week in the main join, and a user has only a handful of versions.
    """
    e = (events.where(F.col("user_id").isNotNull() & F.col("event_name").isNotNull()
                      & F.col("occurred_at").isNotNull())
         .select("user_id", "occurred_at", week_of("occurred_at").alias("week")))
    spans = e.groupBy("user_id", "week").agg(F.min("occurred_at").alias("lo"), F.max("occurred_at").alias("hi"))
    matched = spans.join(history, (spans["user_id"] == history["_history_user"])
                         & _overlaps(spans["lo"], spans["hi"], history), "left")
    per_span = matched.groupBy("user_id", "week").agg(
        F.count("_history_user").alias("_versions"), F.first("plan", ignorenulls=True).alias("plan"))
    simple = per_span.where(F.col("_versions") <= 1).select(
        "week", F.when(F.col("_versions") == 1, F.col("plan")).alias("plan_at_event"), "user_id")
    split = per_span.where(F.col("_versions") > 1).select("user_id", "week")
    detail = e.join(split, ["user_id", "week"], "left_semi")
    per_event = detail.join(history, (detail["user_id"] == history["_history_user"])
                            & _overlaps(detail["occurred_at"], detail["occurred_at"], history), "left")
    detailed = per_event.select("week", F.col("plan").alias("plan_at_event"), "user_id")
    return (simple.unionByName(detailed).groupBy("week", "plan_at_event")
            .agg(F.countDistinct("user_id").alias("wau")))


def _kind_ok(v: Column, table: str, field: str) -> Column:
    """True when a present, non-null member has an acceptable kind for its field."""
    text = F.try_variant_get(v, "$", "string")
    if field in schemas.TIME_FIELDS[table]:
        return J.is_integer(v) | (J.is_string(v) & iso_text_to_ts(text).isNotNull())
    dtype = schemas.ENTITIES[table][field].dataType
    if isinstance(dtype, T.DecimalType):
        return J.is_number(v) | (J.is_string(v) & text.try_cast("decimal(38,10)").isNotNull())
    return J.is_string(v)


def _issue(field: str, kind: str) -> Column:
    return F.struct(F.lit(field).alias("field"), F.lit(kind).alias("issue"))


def schema_drift(messages: DataFrame) -> DataFrame:
    """Per table, field and issue ('added', 'missing', 'uncastable'): messages affected."""
    a = cdc.accepted(messages)
    keys = F.map_keys(F.try_variant_get(F.col("_image"), "$", "map<string,variant>"))
    a = a.select("table_name", "_image", keys.alias("_keys"))
    per_table = None
    for table in schemas.TABLE_NAMES:
        declared = schemas.entity_columns(table)
        added = F.transform(F.array_except(F.col("_keys"), F.array(*[F.lit(c) for c in declared])),
                            lambda k: F.struct(k.alias("field"), F.lit("added").alias("issue")))
        checks = []
        for field in declared:
            m = J.member(F.col("_image"), field)
            checks.append(F.when(~F.array_contains(F.col("_keys"), field), _issue(field, "missing")))
            checks.append(F.when(m.isNotNull() & (J.kind(m) != "VOID") & ~_kind_ok(m, table, field),
                                 _issue(field, "uncastable")))
        issues = F.concat(added, F.array_compact(F.array(*checks)))
        per_table = (F.when(F.col("table_name") == table, issues) if per_table is None
                     else per_table.when(F.col("table_name") == table, issues))
    exploded = a.select("table_name", F.explode(per_table).alias("i")).select("table_name", "i.*")
    return exploded.groupBy("table_name", "field", "issue").agg(F.count(F.lit(1)).alias("n"))


def initial_snapshot_messages(table_df: DataFrame, table: str) -> DataFrame:
    """Every row of a source table as an initial-read ('r') change message with wire types:
    times as epoch milliseconds, amounts as JSON numbers, other values as strings."""
    after = []
    for field in schemas.ENTITIES[table].fields:
        c = F.col(field.name)
        if field.name in schemas.TIME_FIELDS[table]:
            c = F.timestamp_diff("MILLISECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), c)
        after.append(c.alias(field.name))
    envelope = F.struct(F.lit("r").alias("op"), F.lit(None).cast("string").alias("before"),
                        F.struct(*after).alias("after"))
    return table_df.select(
        F.lit(schemas.TOPIC_PREFIX + table).alias("topic"),
        F.to_json(F.struct(F.col(schemas.KEY).alias("id")), {"ignoreNullFields": "false"}).alias("key"),
        F.to_json(envelope, {"ignoreNullFields": "false"}).alias("value"),
    )


def events_union(events: DataFrame, messages: DataFrame) -> DataFrame:
    """The landed event feed plus every distinct accepted event change row, repeats kept."""
    changes = cdc.change_rows(messages, "events").select(*schemas.entity_columns("events"))
    return events.select(*schemas.entity_columns("events")).unionByName(changes)


def _comparable(table: str) -> list[Column]:
    """The columns of a table with times in whole milliseconds, the precision of change messages."""
    return [F.date_trunc("millisecond", c).alias(c) if c in schemas.TIME_FIELDS[table] else F.col(c)
            for c in schemas.entity_columns(table)]


def _differing(rebuilt: DataFrame, later: DataFrame, table: str) -> DataFrame:
    """Hashes of the keys that don't have one row on either side with the same content hash."""
    values = _comparable(table)
    # A hash skips NULLs, so it also takes in which columns are NULL.
    content = F.xxhash64(*values, *[v.isNull() for v in values]).alias("_content")
    own = F.xxhash64(schemas.KEY).alias("_hash")
    sides = rebuilt.select(own, content, F.lit(1).alias("_side")).unionByName(
        later.select(own, content, F.lit(-1).alias("_side")))
    same = (F.count(F.lit(1)) == 2) & (F.sum("_side") == 0) & (F.min("_content") == F.max("_content"))
    return sides.groupBy("_hash").agg(same.alias("_same")).where("not _same").select("_hash")


def replay_differences(rebuilt: DataFrame, later: DataFrame, table: str) -> DataFrame:
    """Keys whose rebuilt row and later snapshot row differ, or that only one side has.

    Both sides hold one row per key, so the full join is on unique keys. Times are compared
    in whole milliseconds, the precision of change messages. Most events are the same on both
    sides; hashes find them, so that only the others are joined.
    """
    columns = schemas.entity_columns(table)
    if table == "events":
        differing = _differing(rebuilt, later, table)
        rebuilt, later = keys.split(rebuilt, differing)[0], keys.split(later, differing)[0]

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(F.col(schemas.KEY).alias(f"{name}_id"),
                           F.struct(*_comparable(table)).alias(name))

    both = side(rebuilt, "rebuilt").join(side(later, "later"),
                                         F.col("rebuilt_id") == F.col("later_id"), "full")
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"rebuilt.{c}").eqNullSafe(F.col(f"later.{c}")), F.lit(c))
        for c in columns if c != schemas.KEY]))
    difference = (F.when(F.col("later").isNull(), "only_rebuilt")
                  .when(F.col("rebuilt").isNull(), "only_later").otherwise("changed"))
    nothing = F.array().cast("array<string>")
    return (both.select(F.lit(table).alias("table_name"),
                        F.coalesce("rebuilt_id", "later_id").alias("id"),
                        difference.alias("difference"), changed.alias("changed_columns"))
            .where((F.col("difference") != "changed") | (F.size("changed_columns") > 0))
            .withColumn("changed_columns", F.when(F.col("difference") == "changed",
                                                  F.col("changed_columns")).otherwise(nothing)))


def broker_wall_time(col: str = "timestamp") -> Column:
    """The broker's append time (an instant) as UTC wall-clock time."""
    return instant_to_wall(col)
