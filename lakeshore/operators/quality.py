"""Data quality: the source constraints checked as Spark jobs, and quality gates.

Postgres enforces keys and NOT NULL on write; Parquet does not, so these jobs return
the offending rows or counts instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore import schemas
from lakeshore.functions import json as J
from lakeshore.functions.time import as_of_ts, instant_to_wall, seconds_between


def repeated_or_null_keys(rows: DataFrame, table: str, key: str = schemas.KEY) -> DataFrame:
    """(table_name, id, n) for every NULL or repeated key; all NULL keys form one row.

    A partial count per key is combined map-side before the shuffle.
    """
    counts = rows.groupBy(F.col(key).alias("id")).agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("id").isNull() | (F.col("n") > 1)).select(
        F.lit(table).alias("table_name"), "id", "n")


def null_counts(rows: DataFrame, table: str, columns) -> DataFrame:
    """(table_name, column_name, nulls) for each column, zeros included: one pass, then
    an unpivot of a single row."""
    agg = rows.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return agg.unpivot([], list(columns), "column_name", "nulls").select(
        F.lit(table).alias("table_name"), "column_name", F.col("nulls").cast("bigint"))


def orphan_owners(orgs: DataFrame, users: DataFrame) -> DataFrame:
    """Orgs whose non-NULL owner is no user id (exact text)."""
    known = users.select(F.col("id").alias("owner_id")).where(F.col("owner_id").isNotNull())
    return (orgs.where(F.col("owner_id").isNotNull())
            .join(known, "owner_id", "left_anti").select("id", "owner_id"))


def props_validity(events: DataFrame) -> DataFrame:
    """Props with a missing value defaulted to '{}' and whether the text is valid JSON."""
    props = F.coalesce(F.col("props"), F.lit("{}"))
    return events.select("id", props.alias("props"), J.is_valid_json(props).alias("is_valid"))


def failed_rules(rules: list[tuple[str, Column]]) -> Column:
    """Names of the failed rules, in the given order (empty when none fail)."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))


def event_rules() -> list[tuple[str, Column]]:
    """Quality rules of the event feed, in reporting order."""
    return [
        ("user_id_null", F.col("user_id").isNull()),
        ("org_id_null", F.col("org_id").isNull()),
        ("event_name_null", F.col("event_name").isNull()),
        ("occurred_at_null", F.col("occurred_at").isNull()),
        ("props_invalid_json", F.col("props").isNotNull() & ~J.is_valid_json(F.col("props"))),
    ]


def subscription_rules() -> list[tuple[str, Column]]:
    """Quality rules of subscriptions, in reporting order; unknown orgs and odd prices pass."""
    return [
        ("org_id_null", F.col("org_id").isNull()),
        ("plan_null", F.col("plan").isNull()),
        ("started_at_null", F.col("started_at").isNull()),
        ("mrr_usd_null", F.col("mrr_usd").isNull()),
        ("mrr_usd_negative", F.col("mrr_usd") < 0),
        ("ended_before_started", F.col("ended_at") < F.col("started_at")),
    ]


def required_rules(table: str) -> list[tuple[str, Column]]:
    """One rule per column that the source declares required."""
    return [(f"{c}_null", F.col(c).isNull()) for c in schemas.REQUIRED[table]]


def gate(rows: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame:
    """Every row with failed_rules and passed (no rule failed)."""
    rules = [(name, F.coalesce(cond, F.lit(False))) for name, cond in rules]
    checked = rows.withColumn("failed_rules", failed_rules(rules))
    return checked.withColumn("passed", F.size("failed_rules") == 0)


def freshness(newest: DataFrame, as_of: str, limit_hours: float) -> DataFrame:
    """From (table_name, newest): lag in whole seconds to as_of and whether it is fresh."""
    lag = seconds_between(F.col("newest"), as_of_ts(as_of))
    return newest.select(
        "table_name", "newest", lag.alias("lag_seconds"),
        F.coalesce(lag <= F.lit(int(limit_hours * 3600)), F.lit(False)).alias("is_fresh"))


def newest_value(rows: DataFrame, table: str, column: str, is_instant: bool = False) -> DataFrame:
    """(table_name, newest) for one column; NULL when the column is empty."""
    value = instant_to_wall(column) if is_instant else F.col(column)
    return rows.agg(F.max(value).alias("newest")).select(F.lit(table).alias("table_name"), "newest")


def orphan_refs(events: DataFrame, users: DataFrame, orgs: DataFrame) -> DataFrame:
    """Distinct user and org ids used by events that match no user or org row.

    Events are counted per id first (combined map-side), so the anti-joins see one row
    per distinct id rather than the hot org's tenth of the feed.
    """
    def refs(column: str, kind: str, dim: DataFrame) -> DataFrame:
        counts = (events.where(F.col(column).isNotNull())
                  .groupBy(F.col(column).alias("ref_id")).agg(F.count(F.lit(1)).alias("n")))
        known = dim.select(F.col("id").alias("ref_id")).where(F.col("ref_id").isNotNull())
        return counts.join(known, "ref_id", "left_anti").select(F.lit(kind).alias("kind"), "ref_id", "n")
    return refs("user_id", "user", users).unionByName(refs("org_id", "org", orgs))
