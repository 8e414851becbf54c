"""Jobs for the silver and gold models and the reports built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeshore import DEFAULT_AS_OF
from lakeshore.operators import gold, reports, silver
from lakeshore.session import job_folder, prepare
from lakeshore.sources.lake import materialize
from lakeshore.sources.tables import Sources


def silver_events_of(src: Sources) -> DataFrame:
    """Silver user events (with plan and org name) of a source folder, not written."""
    return silver.silver_user_events(src.events, src.users, src.orgs)


def events_of(src: Sources) -> DataFrame:
    """Silver rows for metrics that need neither the user's plan nor the org's name."""
    return silver.bucketed_events(src.events)


def silver_user_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return the silver user events table."""
    prepare(spark)
    src = Sources(spark, source_dir)
    out = job_folder(spark, source_dir, "silver_user_events")
    return materialize(silver.for_storage(silver_events_of(src)), f"{out}/silver_user_events")


def silver_subscriptions(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Write and return the silver subscriptions table."""
    prepare(spark)
    src = Sources(spark, source_dir)
    out = job_folder(spark, source_dir, "silver_subscriptions")
    return materialize(silver.silver_subscriptions(src.subscriptions, src.orgs, as_of),
                       f"{out}/silver_subscriptions")


def gold_dau(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return daily active users and event counts."""
    prepare(spark)
    src = Sources(spark, source_dir)
    out = job_folder(spark, source_dir, "gold_dau")
    return materialize(gold.gold_dau(events_of(src)), f"{out}/gold_dau")


def gold_weekly_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return weekly active users per week and current plan."""
    prepare(spark)
    src = Sources(spark, source_dir)
    out = job_folder(spark, source_dir, "gold_weekly_active_users")
    return materialize(gold.weekly_active_users(events_of(src), src.users),
                       f"{out}/gold_weekly_active_users")


def gold_mrr_by_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return active subscription count, total and mean MRR per plan."""
    prepare(spark)
    src = Sources(spark, source_dir)
    out = job_folder(spark, source_dir, "gold_mrr_by_plan")
    return materialize(gold.gold_mrr_by_plan(src.subscriptions), f"{out}/gold_mrr_by_plan")


def gold_monthly_churn(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return monthly churn with an opening count floored at one."""
    prepare(spark)
    src = Sources(spark, source_dir)
    out = job_folder(spark, source_dir, "gold_monthly_churn")
    return materialize(gold.gold_monthly_churn(src.subscriptions), f"{out}/gold_monthly_churn")


def gold_monthly_churn_true_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly churn with the true opening count (which may be 0)."""
    prepare(spark)
    return gold.gold_monthly_churn(Sources(spark, source_dir).subscriptions, floor_at_one=False)


def gold_churn_cohort(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Write and return churn by start-month cohort and age in months."""
    prepare(spark)
    src = Sources(spark, source_dir)
    out = job_folder(spark, source_dir, "gold_churn_cohort")
    return materialize(gold.gold_churn_cohort(src.subscriptions, as_of), f"{out}/gold_churn_cohort")


def month_spine(spark: SparkSession, source_dir: str) -> DataFrame:
    """The distinct months in which a subscription starts or ends."""
    prepare(spark)
    return gold.month_spine(Sources(spark, source_dir).subscriptions)


def subscription_month_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each spine month with every subscription open at its first instant."""
    prepare(spark)
    return gold.subscription_month_pairs(Sources(spark, source_dir).subscriptions)


def report_dau_recent(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Daily active users from the date of as_of minus 30 days on, newest first."""
    prepare(spark)
    return reports.report_dau_recent(gold.gold_dau(events_of(Sources(spark, source_dir))), as_of)


def report_dau_top30(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The 30 newest rows of the recent daily active users report (day and DAU)."""
    prepare(spark)
    return reports.report_dau_top30(gold.gold_dau(events_of(Sources(spark, source_dir))), as_of)


def report_mrr(spark: SparkSession, source_dir: str) -> DataFrame:
    """MRR by plan, largest recurring revenue first."""
    prepare(spark)
    return reports.report_mrr(gold.gold_mrr_by_plan(Sources(spark, source_dir).subscriptions))


def report_mrr_ranked(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plans ranked by recurring revenue, with their active subscription counts."""
    prepare(spark)
    return reports.report_mrr_ranked(gold.gold_mrr_by_plan(Sources(spark, source_dir).subscriptions))


def report_churn_last6(spark: SparkSession, source_dir: str) -> DataFrame:
    """The six latest monthly churn rows, newest first."""
    prepare(spark)
    return reports.report_churn_last6(gold.gold_monthly_churn(Sources(spark, source_dir).subscriptions))


def report_wau_top20(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first 20 week-and-plan rows of weekly active users, newest week first."""
    prepare(spark)
    src = Sources(spark, source_dir)
    return reports.report_wau_top20(gold.weekly_active_users(events_of(src), src.users))


# Reference SQL (DuckDB dialect) stating what each job above returns, over views named
# after the source tables. Tests compare the jobs with these.

SILVER_USER_EVENTS_SQL = """
SELECT e.id AS event_id, e.user_id, e.org_id, e.event_name, e.occurred_at, e.props,
       u.plan AS user_plan, o.name AS org_name,
       CAST(e.occurred_at AS DATE) AS event_day,
       CAST(date_trunc('week', e.occurred_at) AS DATE) AS event_week
FROM app_events e
LEFT JOIN app_users u ON e.user_id = u.id
LEFT JOIN app_orgs o ON e.org_id = o.id
WHERE e.user_id IS NOT NULL AND e.event_name IS NOT NULL
"""

SILVER_SUBSCRIPTIONS_SQL = """
SELECT s.id AS subscription_id, s.org_id, o.name AS org_name, s.plan, s.mrr_usd,
       s.started_at, s.ended_at, s.ended_at IS NULL AS is_active,
       coalesce(s.ended_at, TIMESTAMP '2026-06-17 12:00:00') - s.started_at AS lifetime,
       CAST(date_trunc('month', s.started_at) AS DATE) AS started_month,
       CAST(date_trunc('month', s.ended_at) AS DATE) AS ended_month
FROM app_subscriptions s LEFT JOIN app_orgs o ON s.org_id = o.id
"""

GOLD_DAU_SQL = f"""
WITH s AS ({SILVER_USER_EVENTS_SQL})
SELECT event_day AS day, count(DISTINCT user_id) AS dau, count(*) AS events FROM s GROUP BY 1
"""

GOLD_WEEKLY_ACTIVE_USERS_SQL = f"""
WITH s AS ({SILVER_USER_EVENTS_SQL})
SELECT event_week AS week, user_plan, count(DISTINCT user_id) AS wau FROM s GROUP BY 1, 2
"""

GOLD_MRR_BY_PLAN_SQL = """
SELECT plan, count(*) AS active_subscriptions, CAST(sum(mrr_usd) AS DOUBLE) AS mrr_usd,
       round(CAST(sum(mrr_usd) AS DOUBLE) / count(*) * 100) / 100 AS avg_mrr_usd
FROM app_subscriptions WHERE ended_at IS NULL GROUP BY plan
"""

MONTH_SPINE_SQL = """
SELECT CAST(date_trunc('month', started_at) AS DATE) AS month FROM app_subscriptions
UNION
SELECT CAST(date_trunc('month', ended_at) AS DATE) FROM app_subscriptions WHERE ended_at IS NOT NULL
"""

SUBSCRIPTION_MONTH_PAIRS_SQL = f"""
WITH months AS ({MONTH_SPINE_SQL})
SELECT m.month, s.id AS subscription_id
FROM months m LEFT JOIN app_subscriptions s
  ON s.started_at < CAST(m.month AS TIMESTAMP)
 AND (s.ended_at IS NULL OR s.ended_at >= CAST(m.month AS TIMESTAMP))
"""

# Counted month by month, straight from the definition of both numbers.
_CHURN_COUNTS_SQL = f"""
SELECT month,
       (SELECT count(*) FROM app_subscriptions
         WHERE ended_at >= month AND ended_at < month + INTERVAL 1 MONTH) AS ended,
       (SELECT count(*) FROM app_subscriptions
         WHERE started_at < month AND coalesce(ended_at, TIMESTAMP '9999-01-01') >= month) AS live
FROM ({MONTH_SPINE_SQL})
"""

GOLD_MONTHLY_CHURN_SQL = f"""
SELECT month, ended AS churned_subs, greatest(live, 1) AS total_subs_at_start,
       round(10000.0 * ended / greatest(live, 1)) / 10000 AS churn_rate
FROM ({_CHURN_COUNTS_SQL})
"""

GOLD_MONTHLY_CHURN_TRUE_COUNT_SQL = f"""
SELECT month, ended AS churned_subs, live AS total_subs_at_start,
       coalesce(round(10000.0 * ended / nullif(live, 0)) / 10000, 0) AS churn_rate
FROM ({_CHURN_COUNTS_SQL})
"""

GOLD_CHURN_COHORT_SQL = """
WITH subs AS (
  SELECT CAST(date_trunc('month', started_at) AS DATE) AS c,
         CAST(date_trunc('month', ended_at) AS DATE) AS em
  FROM app_subscriptions),
cutoff AS (SELECT DATE '2026-06-01' AS am),
cohorts AS (
  SELECT c, count(*) AS cohort_size FROM subs, cutoff WHERE c <= am GROUP BY c),
ages AS (
  SELECT c, cohort_size, CAST(a AS INTEGER) AS age_months
  FROM cohorts, cutoff, range(0, datediff('month', c, am) + 1) t(a))
SELECT a.c AS cohort_month, a.age_months, a.cohort_size,
       (SELECT count(*) FROM subs s, cutoff
         WHERE s.c = a.c AND s.em IS NOT NULL AND s.em <= am
           AND s.em <= a.c + to_months(a.age_months)) AS churned,
       a.cohort_size - (SELECT count(*) FROM subs s, cutoff
         WHERE s.c = a.c AND s.em IS NOT NULL AND s.em <= am
           AND s.em <= a.c + to_months(a.age_months)) AS retained
FROM ages a
"""

REPORT_DAU_RECENT_SQL = f"""
WITH d AS ({GOLD_DAU_SQL})
SELECT * FROM d WHERE day >= DATE '2026-06-17' - INTERVAL 30 DAY ORDER BY day DESC
"""

REPORT_DAU_TOP30_SQL = f"""
WITH d AS ({GOLD_DAU_SQL})
SELECT day, dau FROM d WHERE day >= DATE '2026-06-17' - INTERVAL 30 DAY ORDER BY day DESC LIMIT 30
"""

REPORT_MRR_SQL = f"SELECT * FROM ({GOLD_MRR_BY_PLAN_SQL}) ORDER BY mrr_usd DESC"

REPORT_MRR_RANKED_SQL = (f"SELECT plan, active_subscriptions, mrr_usd FROM ({GOLD_MRR_BY_PLAN_SQL}) "
                         "ORDER BY mrr_usd DESC")

REPORT_CHURN_LAST6_SQL = f"SELECT * FROM ({GOLD_MONTHLY_CHURN_SQL}) ORDER BY month DESC LIMIT 6"

REPORT_WAU_TOP20_SQL = (f"SELECT * FROM ({GOLD_WEEKLY_ACTIVE_USERS_SQL}) "
                        "ORDER BY week DESC, user_plan ASC NULLS LAST LIMIT 20")
