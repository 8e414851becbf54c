"""Declared schemas of the source tables, the change messages and the lake layers."""

from __future__ import annotations

from pyspark.sql import types as T

USERS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("signup_at", T.TimestampNTZType()),
    T.StructField("plan", T.StringType()),
])

ORGS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("owner_id", T.StringType()),
])

EVENTS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("org_id", T.StringType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("occurred_at", T.TimestampNTZType()),
    T.StructField("props", T.StringType()),
])

SUBSCRIPTIONS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("org_id", T.StringType()),
    T.StructField("plan", T.StringType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("ended_at", T.TimestampNTZType()),
    T.StructField("mrr_usd", T.DecimalType(18, 2)),
])

# Raw change messages as a message broker hands them over.
MESSAGES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("timestamp", T.TimestampType()),
])

# Entity schema per source table name (the text after the last dot of a topic).
ENTITIES: dict[str, T.StructType] = {
    "users": USERS,
    "orgs": ORGS,
    "events": EVENTS,
    "subscriptions": SUBSCRIPTIONS,
}

TABLE_NAMES = ("users", "orgs", "events", "subscriptions")

# Key column of every source table.
KEY = "id"

# Text columns that hold a time on the source and epoch milliseconds on the wire.
TIME_FIELDS = {
    "users": ("signup_at",),
    "orgs": (),
    "events": ("occurred_at",),
    "subscriptions": ("started_at", "ended_at"),
}

# Columns the source declares NOT NULL (subscriptions.ended_at is the only optional one).
REQUIRED = {
    "users": ("id", "email", "signup_at", "plan"),
    "orgs": ("id", "name", "owner_id"),
    "events": ("id", "user_id", "org_id", "event_name", "occurred_at", "props"),
    "subscriptions": ("id", "org_id", "plan", "started_at", "mrr_usd"),
}

# Topic prefix of the change stream: "<prefix>.<table>".
TOPIC_PREFIX = "srcdb.public."


def entity_columns(table: str) -> list[str]:
    """Column names of a source table, in declared order."""
    return [f.name for f in ENTITIES[table].fields]
