"""Silver models: cleaned and enriched events and subscriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.functions.time import as_of_ts, day_of, month_of, week_of

SILVER_USER_EVENTS_COLUMNS = [
    "event_id", "user_id", "org_id", "event_name", "occurred_at", "props",
    "user_plan", "org_name", "event_day", "event_week",
]

SILVER_SUBSCRIPTIONS_COLUMNS = [
    "subscription_id", "org_id", "org_name", "plan", "mrr_usd", "started_at", "ended_at",
    "is_active", "lifetime", "started_month", "ended_month",
]


def valid_events(events: DataFrame) -> DataFrame:
    """Events with a user and a name. Unknown names, repeats and odd times are kept."""
    return events.where(F.col("user_id").isNotNull() & F.col("event_name").isNotNull())


def bucketed_events(events: DataFrame) -> DataFrame:
    """Silver user events without the plan and org-name lookups.

    The lookups are left joins on keys that are unique in the user and org tables, so
    they add columns and never add or remove rows. Metrics that use neither column
    read this instead and skip two joins (two shuffles of the event feed when the
    dimensions are too large to broadcast).
    """
    return valid_events(events).select(
        F.col("id").alias("event_id"),
        "user_id", "org_id", "event_name", "occurred_at", "props",
        day_of("occurred_at").alias("event_day"),
        week_of("occurred_at").alias("event_week"),
    )


def user_plans(users: DataFrame) -> DataFrame:
    """The user lookup: key and current plan."""
    return users.select(F.col("id").alias("_user_key"), F.col("plan").alias("user_plan"))


def org_names(orgs: DataFrame) -> DataFrame:
    """The org lookup: key and name."""
    return orgs.select(F.col("id").alias("_org_key"), F.col("name").alias("org_name"))


def silver_user_events(events: DataFrame, users: DataFrame, orgs: DataFrame) -> DataFrame:
    """Valid events with the user's current plan, the org's name and day/week buckets.

    Both lookups are left joins on exact text, so unknown users and orgs keep their events
    with a NULL plan or name. Spark broadcasts a lookup below its size threshold, which
    shuffles no event; beyond it, adaptive execution splits the partitions of hot keys.
    """
    e = valid_events(events)
    joined = (e.join(user_plans(users), e["user_id"] == F.col("_user_key"), "left")
               .join(org_names(orgs), e["org_id"] == F.col("_org_key"), "left"))
    return joined.select(
        F.col("id").alias("event_id"),
        "user_id", "org_id", "event_name", "occurred_at", "props",
        "user_plan", "org_name",
        day_of("occurred_at").alias("event_day"),
        week_of("occurred_at").alias("event_week"),
    )


def for_storage(silver_events: DataFrame) -> DataFrame:
    """Silver events as stored: sorted by day within each file (no extra shuffle), so a
    later filter on days skips row groups by their Parquet min/max statistics."""
    return silver_events.sortWithinPartitions("event_day", "user_id")


def silver_subscriptions(subscriptions: DataFrame, orgs: DataFrame, as_of: str) -> DataFrame:
    """Subscriptions with org name, active flag, lifetime and start/end months.

    Active means no end date: a future end is inactive, an open future start is active.
    Lifetime runs to the end, or to `as_of` while open, and can be negative.
    """
    s = subscriptions
    joined = s.join(org_names(orgs), s["org_id"] == F.col("_org_key"), "left")
    return joined.select(
        F.col("id").alias("subscription_id"),
        "org_id", "org_name", "plan", "mrr_usd", "started_at", "ended_at",
        F.col("ended_at").isNull().alias("is_active"),
        (F.coalesce(F.col("ended_at"), as_of_ts(as_of)) - F.col("started_at")).alias("lifetime"),
        month_of("started_at").alias("started_month"),
        month_of("ended_at").alias("ended_month"),
    )
