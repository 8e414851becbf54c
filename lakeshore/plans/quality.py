"""Quality jobs: constraint checks, JSON validity, freshness and quality gates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore import DEFAULT_AS_OF, schemas
from lakeshore.operators import quality
from lakeshore.session import job_folder, prepare
from lakeshore.sources.lake import read_table, write_table
from lakeshore.sources.tables import Sources


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def check_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated or NULL ids in the four source tables, with their row counts."""
    prepare(spark)
    src = Sources(spark, source_dir)
    return _union([quality.repeated_or_null_keys(src.table(t), t) for t in schemas.TABLE_NAMES])


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts of every column the source declares required (zeros included)."""
    prepare(spark)
    src = Sources(spark, source_dir)
    return _union([quality.null_counts(src.table(t), t, schemas.REQUIRED[t]) for t in schemas.TABLE_NAMES])


def check_org_owner_fk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orgs whose non-NULL owner is no known user."""
    prepare(spark)
    src = Sources(spark, source_dir)
    return quality.orphan_owners(src.orgs, src.users)


def events_props_validity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each event's props (missing ones defaulted to {}) and whether it is valid JSON."""
    prepare(spark)
    return quality.props_validity(Sources(spark, source_dir).events)


def events_orphan_refs(spark: SparkSession, source_dir: str) -> DataFrame:
    """User and org ids used by events that match no user or org, with event counts."""
    prepare(spark)
    src = Sources(spark, source_dir)
    return quality.orphan_refs(src.events, src.users, src.orgs)


def check_freshness(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF,
                    limit_hours: float = 24) -> DataFrame:
    """Per table: the newest time, its lag behind as_of and whether it is within the limit."""
    prepare(spark)
    src = Sources(spark, source_dir)
    newest = _union([
        quality.newest_value(src.users, "users", "signup_at"),
        quality.newest_value(src.events, "events", "occurred_at"),
        quality.newest_value(src.subscriptions, "subscriptions", "started_at"),
        quality.newest_value(src.messages, "messages", "timestamp", is_instant=True),
    ])
    return quality.freshness(newest, as_of, limit_hours)


def store_gate(spark: SparkSession, rows: DataFrame, rules, folder: str) -> DataFrame:
    """Check every row once and write passing rows (the input to silver) and quarantined
    rows apart and whole, as `passed=true` and `passed=false` of one partitioned write; return both."""
    checked = quality.gate(rows, rules).select(*rows.columns, "failed_rules", "passed")
    write_table(checked, f"{folder}/gate", partition_by=["passed"])
    return read_table(spark, f"{folder}/gate", checked.schema)


def gate_passed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The rows that passed a gate written by `store_gate`."""
    return read_table(spark, f"{folder}/gate/passed=true")


def quality_gate_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every event with its failed quality rules; passing and quarantined rows stored apart."""
    prepare(spark)
    return store_gate(spark, Sources(spark, source_dir).events, quality.event_rules(),
                      job_folder(spark, source_dir, "quality_gate_events"))


def quality_gate_subscriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every subscription with its failed quality rules; both sides stored apart."""
    prepare(spark)
    stored = store_gate(spark, Sources(spark, source_dir).subscriptions, quality.subscription_rules(),
                        job_folder(spark, source_dir, "quality_gate_subscriptions"))
    return stored.select("id", "failed_rules", "passed")


# Reference SQL (DuckDB) for the checks above, over views named after the source tables.

CHECK_PRIMARY_KEYS_SQL = """
SELECT * FROM (
  SELECT 'users' AS table_name, id, count(*) AS n FROM app_users GROUP BY id
  UNION ALL SELECT 'orgs', id, count(*) FROM app_orgs GROUP BY id
  UNION ALL SELECT 'events', id, count(*) FROM app_events GROUP BY id
  UNION ALL SELECT 'subscriptions', id, count(*) FROM app_subscriptions GROUP BY id
) WHERE id IS NULL OR n > 1
"""

CHECK_NOT_NULL_SQL = """
SELECT 'users' AS table_name, 'id' AS column_name, count(*) - count(id) AS nulls FROM app_users
UNION ALL SELECT 'users', 'email', count(*) - count(email) FROM app_users
UNION ALL SELECT 'users', 'signup_at', count(*) - count(signup_at) FROM app_users
UNION ALL SELECT 'users', 'plan', count(*) - count(plan) FROM app_users
UNION ALL SELECT 'orgs', 'id', count(*) - count(id) FROM app_orgs
UNION ALL SELECT 'orgs', 'name', count(*) - count(name) FROM app_orgs
UNION ALL SELECT 'orgs', 'owner_id', count(*) - count(owner_id) FROM app_orgs
UNION ALL SELECT 'events', 'id', count(*) - count(id) FROM app_events
UNION ALL SELECT 'events', 'user_id', count(*) - count(user_id) FROM app_events
UNION ALL SELECT 'events', 'org_id', count(*) - count(org_id) FROM app_events
UNION ALL SELECT 'events', 'event_name', count(*) - count(event_name) FROM app_events
UNION ALL SELECT 'events', 'occurred_at', count(*) - count(occurred_at) FROM app_events
UNION ALL SELECT 'events', 'props', count(*) - count(props) FROM app_events
UNION ALL SELECT 'subscriptions', 'id', count(*) - count(id) FROM app_subscriptions
UNION ALL SELECT 'subscriptions', 'org_id', count(*) - count(org_id) FROM app_subscriptions
UNION ALL SELECT 'subscriptions', 'plan', count(*) - count(plan) FROM app_subscriptions
UNION ALL SELECT 'subscriptions', 'started_at', count(*) - count(started_at) FROM app_subscriptions
UNION ALL SELECT 'subscriptions', 'mrr_usd', count(*) - count(mrr_usd) FROM app_subscriptions
"""

CHECK_ORG_OWNER_FK_SQL = """
SELECT o.id, o.owner_id FROM app_orgs o
WHERE o.owner_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM app_users u WHERE u.id = o.owner_id)
"""

EVENTS_ORPHAN_REFS_SQL = """
SELECT 'user' AS kind, user_id AS ref_id, count(*) AS n FROM app_events e
WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM app_users u WHERE u.id = e.user_id)
GROUP BY user_id
UNION ALL
SELECT 'org', org_id, count(*) FROM app_events e
WHERE org_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM app_orgs o WHERE o.id = e.org_id)
GROUP BY org_id
"""

CHECK_FRESHNESS_SQL = """
WITH newest AS (
  SELECT 'users' AS table_name, max(signup_at) AS newest FROM app_users
  UNION ALL SELECT 'events', max(occurred_at) FROM app_events
  UNION ALL SELECT 'subscriptions', max(started_at) FROM app_subscriptions
  UNION ALL SELECT 'messages', max(timezone('UTC', "timestamp")) FROM cdc_messages)
SELECT table_name, newest,
       CAST(floor(epoch_us(TIMESTAMP '2026-06-17 12:00:00' - newest) / 1000000) AS BIGINT) AS lag_seconds,
       coalesce(floor(epoch_us(TIMESTAMP '2026-06-17 12:00:00' - newest) / 1000000) <= 24 * 3600, false)
         AS is_fresh
FROM newest
"""

QUALITY_GATE_SUBSCRIPTIONS_SQL = """
SELECT id, list_filter([
    CASE WHEN org_id IS NULL THEN 'org_id_null' END,
    CASE WHEN plan IS NULL THEN 'plan_null' END,
    CASE WHEN started_at IS NULL THEN 'started_at_null' END,
    CASE WHEN mrr_usd IS NULL THEN 'mrr_usd_null' END,
    CASE WHEN mrr_usd < 0 THEN 'mrr_usd_negative' END,
    CASE WHEN ended_at < started_at THEN 'ended_before_started' END], lambda x: x IS NOT NULL) AS failed_rules,
  org_id IS NOT NULL AND plan IS NOT NULL AND started_at IS NOT NULL AND mrr_usd IS NOT NULL
    AND coalesce(mrr_usd >= 0, true) AND coalesce(ended_at >= started_at, true) AS passed
FROM app_subscriptions
"""
