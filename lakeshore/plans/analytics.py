"""Jobs for activity and revenue analytics built on the silver models.

Metrics that need neither the user's plan nor the org's name read silver rows without
those lookups; the ones that need them aggregate first and look up afterwards."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lakeshore import DEFAULT_AS_OF
from lakeshore.operators import activity, gold, revenue, scoring
from lakeshore.plans.models import MONTH_SPINE_SQL, SILVER_USER_EVENTS_SQL, events_of
from lakeshore.session import job_folder, prepare
from lakeshore.sources.lake import materialize
from lakeshore.sources.tables import Sources


def _events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver rows without the lookups, for metrics that use neither looked-up column."""
    prepare(spark)
    return events_of(Sources(spark, source_dir))


def dau_by_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct users and events per day and current plan (NULL plan for unknown users)."""
    return activity.dau_by_plan(_events(spark, source_dir), Sources(spark, source_dir).users)


def daily_event_name_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events and distinct users per day and event name, names exactly as stored."""
    return activity.daily_event_name_counts(_events(spark, source_dir))


def daily_source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events per day and client source (the string `source` of valid JSON props, else NULL)."""
    return activity.daily_source_mix(_events(spark, source_dir))


def weekly_active_orgs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct orgs with activity, and events, per Monday-based week."""
    return activity.weekly_active_orgs(_events(spark, source_dir))


def user_day_event_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events and distinct event names per user and day."""
    return activity.user_day_event_counts(_events(spark, source_dir))


def user_activity_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user: first and last event time, events and active days."""
    return activity.user_activity_summary(_events(spark, source_dir))


def org_daily_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct users and events per org and day, with the org's name."""
    return activity.org_daily_active_users(_events(spark, source_dir), Sources(spark, source_dir).orgs)


def rolling_mau(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each active day, distinct users active in the 30 days ending that day."""
    return activity.rolling_active_users(_events(spark, source_dir))


def stickiness_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per active day: DAU, trailing-30-day MAU and their ratio (4 decimals)."""
    events = _events(spark, source_dir)
    return activity.stickiness(gold.gold_dau(events), activity.rolling_active_users(events))


def user_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions per user: activity split at gaps of more than 30 minutes."""
    return activity.user_sessions(_events(spark, source_dir))


def session_event_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """What users do next: transitions between events within a session; NULL where it ends."""
    return activity.session_event_transitions(_events(spark, source_dir))


def user_retention_weekly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each signup week's users active N weeks later."""
    return activity.weekly_retention(_events(spark, source_dir), Sources(spark, source_dir).users)


def top_orgs_recent(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The ten orgs with the most events in the 30 days up to as_of, ranked."""
    return activity.top_orgs_recent(_events(spark, source_dir), Sources(spark, source_dir).orgs, as_of)


def feature_adoption_weekly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per week and event name, the share of the week's active users who used it."""
    return activity.feature_adoption_weekly(_events(spark, source_dir))


def activation_funnel_weekly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per signup week, users who logged in, ran a report or invited someone within a week."""
    return activity.activation_funnel_weekly(_events(spark, source_dir), Sources(spark, source_dir).users)


def growth_accounting_weekly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Why active users changed each week: how many are new, stayed, came back or were lost."""
    return activity.growth_accounting(_events(spark, source_dir))


def approx_dau(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact events and HyperLogLog distinct users per day (within 5%)."""
    return activity.approx_dau(_events(spark, source_dir))


def approx_weekly_active_by_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """HyperLogLog weekly active users per week and current plan (within 5%)."""
    return activity.approx_weekly_active_by_plan(_events(spark, source_dir), Sources(spark, source_dir).users)


def approx_rolling_mau(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trailing-30-day active users per active day from unioned daily HLL sketches."""
    return activity.approx_rolling_active_users(_events(spark, source_dir))


def approx_top_orgs(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten orgs with the most event rows, from per-partition heavy-hitter counts."""
    prepare(spark)
    return activity.approx_top_orgs(Sources(spark, source_dir).events)


def mrr_by_org(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active subscriptions and their MRR per org, with the org's name when known."""
    prepare(spark)
    src = Sources(spark, source_dir)
    return revenue.mrr_by_org(src.subscriptions, src.orgs)


def mrr_monthly_series(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Subscriptions and MRR in force at the start of each month, per plan."""
    prepare(spark)
    return revenue.mrr_monthly_series(Sources(spark, source_dir).subscriptions, as_of)


def recognized_revenue_monthly(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Revenue earned per month and plan, with each price spread over the time in force."""
    prepare(spark)
    return revenue.recognized_revenue(Sources(spark, source_dir).subscriptions, as_of)


def subscription_survival_by_plan(spark: SparkSession, source_dir: str,
                                  as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Share of each plan's subscriptions that survive each age, open ones taken into account."""
    prepare(spark)
    return revenue.subscription_survival(Sources(spark, source_dir).subscriptions, as_of)


def net_revenue_retention_quarterly(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF,
                                    months_back: int = 3) -> DataFrame:
    """Per month: MRR now of the orgs that paid three months earlier, over their MRR then
    (expansion and contraction of existing customers, new customers left out)."""
    prepare(spark)
    return revenue.net_revenue_retention(Sources(spark, source_dir).subscriptions, as_of, months_back)


def mrr_movements_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per spine month: MRR of starts, MRR of ends, and the net change."""
    prepare(spark)
    return revenue.mrr_movements_monthly(Sources(spark, source_dir).subscriptions)


def org_activity_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per org: lifetime activity beside active subscriptions and MRR."""
    src = Sources(spark, source_dir)
    return revenue.org_activity_summary(src.orgs, _events(spark, source_dir), src.subscriptions)


def org_features_monthly(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Features of every subscribing org at every month start, from earlier data only."""
    return revenue.org_features_monthly(Sources(spark, source_dir).subscriptions, _events(spark, source_dir), as_of)


def idle_paying_orgs(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Orgs with an active subscription but no activity in the 30 days up to as_of."""
    src = Sources(spark, source_dir)
    return revenue.idle_paying_orgs(src.subscriptions, _events(spark, source_dir), src.orgs, as_of)


def subscription_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of subscriptions of one org whose active periods overlap."""
    prepare(spark)
    return revenue.subscription_overlaps(Sources(spark, source_dir).subscriptions)


# Reference SQL (DuckDB) for the exact jobs above, in brute-force form, over views named
# after the source tables.

_SILVER = f"WITH s AS ({SILVER_USER_EVENTS_SQL})"

DAU_BY_PLAN_SQL = _SILVER + """
SELECT event_day AS day, user_plan, count(DISTINCT user_id) AS dau, count(*) AS events FROM s GROUP BY 1, 2
"""

DAILY_EVENT_NAME_COUNTS_SQL = _SILVER + """
SELECT event_day AS day, event_name, count(*) AS events, count(DISTINCT user_id) AS users FROM s GROUP BY 1, 2
"""

WEEKLY_ACTIVE_ORGS_SQL = _SILVER + """
SELECT event_week AS week, count(DISTINCT org_id) AS active_orgs, count(*) AS events FROM s GROUP BY 1
"""

USER_DAY_EVENT_COUNTS_SQL = _SILVER + """
SELECT user_id, event_day AS day, count(*) AS events, count(DISTINCT event_name) AS distinct_names
FROM s GROUP BY 1, 2
"""

USER_ACTIVITY_SUMMARY_SQL = _SILVER + """
SELECT user_id, min(occurred_at) AS first_seen, max(occurred_at) AS last_seen, count(*) AS events,
       count(DISTINCT event_day) AS active_days
FROM s GROUP BY 1
"""

ORG_DAILY_ACTIVE_USERS_SQL = _SILVER + """
SELECT org_id, event_day AS day, org_name, count(DISTINCT user_id) AS dau, count(*) AS events
FROM s GROUP BY 1, 2, 3
"""

ROLLING_MAU_SQL = _SILVER + """
, d AS (SELECT DISTINCT event_day AS day FROM s WHERE event_day IS NOT NULL)
SELECT d.day, count(DISTINCT s.user_id) AS mau
FROM d JOIN s ON s.event_day BETWEEN CAST(d.day - INTERVAL 29 DAY AS DATE) AND d.day
GROUP BY d.day
"""

STICKINESS_DAILY_SQL = _SILVER + """
, d AS (SELECT event_day AS day, count(DISTINCT user_id) AS dau FROM s WHERE event_day IS NOT NULL GROUP BY 1),
m AS (SELECT d.day, count(DISTINCT s.user_id) AS mau
      FROM d JOIN s ON s.event_day BETWEEN CAST(d.day - INTERVAL 29 DAY AS DATE) AND d.day GROUP BY d.day)
SELECT d.day, d.dau, m.mau, round(CAST(d.dau AS DOUBLE) / m.mau * 10000) / 10000 AS stickiness
FROM d JOIN m USING (day)
"""

USER_SESSIONS_SQL = _SILVER + """
, t AS (SELECT user_id, occurred_at, count(*) AS n FROM s WHERE occurred_at IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, lag(occurred_at) OVER (PARTITION BY user_id ORDER BY occurred_at) AS prev FROM t),
f AS (SELECT *, sum(CASE WHEN prev IS NULL OR occurred_at - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                 OVER (PARTITION BY user_id ORDER BY occurred_at ROWS UNBOUNDED PRECEDING) AS sid
      FROM r)
SELECT user_id, min(occurred_at) AS session_start, max(occurred_at) AS session_end, CAST(sum(n) AS BIGINT) AS events
FROM f GROUP BY user_id, sid
"""

SESSION_EVENT_TRANSITIONS_SQL = _SILVER + """
, d AS (SELECT DISTINCT * FROM s WHERE occurred_at IS NOT NULL),
n AS (SELECT user_id, event_name, occurred_at,
             lead(event_name) OVER w AS following, lead(occurred_at) OVER w AS following_at
      FROM d WINDOW w AS (PARTITION BY user_id ORDER BY occurred_at, event_name)),
m AS (SELECT user_id, event_name,
             CASE WHEN following_at - occurred_at <= INTERVAL 30 MINUTE THEN following END AS next_event_name
      FROM n)
SELECT event_name, next_event_name, count(*) AS transitions, count(DISTINCT user_id) AS users,
       round(count(*) / sum(count(*)) OVER (PARTITION BY event_name) * 10000) / 10000 AS share
FROM m GROUP BY event_name, next_event_name
"""

USER_RETENTION_WEEKLY_SQL = _SILVER + """
, c AS (SELECT id AS user_id, CAST(date_trunc('week', signup_at) AS DATE) AS cohort_week, signup_at
        FROM app_users),
z AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY 1),
a AS (SELECT c.cohort_week, CAST(datediff('day', c.cohort_week, s.event_week) / 7 AS INTEGER) AS week_number,
             s.user_id
      FROM s JOIN c USING (user_id)
      WHERE s.occurred_at >= c.signup_at AND s.event_week IS NOT NULL)
SELECT a.cohort_week, a.week_number, z.cohort_size, count(DISTINCT a.user_id) AS active_users,
       round(CAST(count(DISTINCT a.user_id) AS DOUBLE) / z.cohort_size * 10000) / 10000 AS retention
FROM a JOIN z USING (cohort_week) WHERE a.week_number >= 0 GROUP BY 1, 2, 3
"""

TOP_ORGS_RECENT_SQL = _SILVER + """
, c AS (SELECT org_id, org_name, count(*) AS events FROM s
        WHERE org_id IS NOT NULL AND event_day BETWEEN DATE '2026-05-19' AND DATE '2026-06-17'
        GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY events DESC, org_id) AS INTEGER) AS rank, org_id, org_name, events
FROM c ORDER BY events DESC, org_id LIMIT 10
"""

FEATURE_ADOPTION_WEEKLY_SQL = _SILVER + """
, n AS (SELECT event_week AS week, event_name, count(DISTINCT user_id) AS users FROM s GROUP BY 1, 2),
a AS (SELECT event_week AS week, count(DISTINCT user_id) AS active_users FROM s GROUP BY 1)
SELECT n.week, n.event_name, n.users, a.active_users,
       round(CAST(n.users AS DOUBLE) / a.active_users * 10000) / 10000 AS adoption
FROM n JOIN a ON n.week IS NOT DISTINCT FROM a.week
"""

ACTIVATION_FUNNEL_WEEKLY_SQL = _SILVER + """
, u AS (SELECT id AS user_id, signup_at, CAST(date_trunc('week', signup_at) AS DATE) AS cohort_week
        FROM app_users),
d AS (SELECT DISTINCT s.user_id, s.event_name FROM s JOIN u USING (user_id)
      WHERE s.event_name IN ('login', 'report_run', 'invite_sent')
        AND s.occurred_at >= u.signup_at AND s.occurred_at < u.signup_at + INTERVAL 7 DAY)
SELECT u.cohort_week, count(*) AS cohort_size,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM d WHERE d.user_id = u.user_id AND d.event_name = 'login'))
         AS logged_in,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM d WHERE d.user_id = u.user_id AND d.event_name = 'report_run'))
         AS ran_report,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM d WHERE d.user_id = u.user_id AND d.event_name = 'invite_sent'))
         AS invited
FROM u GROUP BY u.cohort_week
"""

MRR_BY_ORG_SQL = """
SELECT s.org_id, o.name AS org_name, count(*) AS active_subscriptions, CAST(sum(s.mrr_usd) AS DOUBLE) AS mrr_usd
FROM app_subscriptions s LEFT JOIN app_orgs o ON o.id = s.org_id
WHERE s.ended_at IS NULL GROUP BY 1, 2
"""

MRR_MONTHLY_SERIES_SQL = """
WITH m AS (
  SELECT CAST(unnest(generate_series(
           CAST(date_trunc('month', (SELECT min(started_at) FROM app_subscriptions)) AS TIMESTAMP),
           TIMESTAMP '2026-06-01 00:00:00', INTERVAL 1 MONTH)) AS DATE) AS month)
SELECT m.month, s.plan, count(*) AS subscriptions, CAST(sum(s.mrr_usd) AS DOUBLE) AS mrr_usd
FROM m JOIN app_subscriptions s
  ON s.started_at < CAST(m.month AS TIMESTAMP)
 AND (s.ended_at IS NULL OR s.ended_at >= CAST(m.month AS TIMESTAMP))
GROUP BY 1, 2
"""

NET_REVENUE_RETENTION_QUARTERLY_SQL = """
WITH m AS (
  SELECT CAST(unnest(generate_series(
           CAST(date_trunc('month', (SELECT min(started_at) FROM app_subscriptions)) AS TIMESTAMP),
           TIMESTAMP '2026-06-01 00:00:00', INTERVAL 1 MONTH)) AS DATE) AS month),
o AS (
  SELECT m.month, s.org_id, sum(s.mrr_usd) AS mrr
  FROM m JOIN app_subscriptions s
    ON s.org_id IS NOT NULL AND s.started_at < CAST(m.month AS TIMESTAMP)
   AND (s.ended_at IS NULL OR s.ended_at >= CAST(m.month AS TIMESTAMP))
  GROUP BY 1, 2 HAVING sum(s.mrr_usd) > 0)
SELECT CAST(b.month + INTERVAL 3 MONTH AS DATE) AS month, count(*) AS base_orgs,
       CAST(sum(b.mrr) AS DOUBLE) AS starting_mrr_usd,
       CAST(coalesce(sum(n.mrr), 0) AS DOUBLE) AS current_mrr_usd,
       round(CAST(coalesce(sum(n.mrr), 0) AS DOUBLE) / CAST(sum(b.mrr) AS DOUBLE) * 10000) / 10000 AS nrr
FROM o b LEFT JOIN o n ON n.org_id = b.org_id AND n.month = CAST(b.month + INTERVAL 3 MONTH AS DATE)
WHERE b.month + INTERVAL 3 MONTH <= DATE '2026-06-01'
GROUP BY 1
"""

MRR_MOVEMENTS_MONTHLY_SQL = f"""
WITH months AS ({MONTH_SPINE_SQL}),
n AS (SELECT CAST(date_trunc('month', started_at) AS DATE) AS month, sum(mrr_usd) AS v
      FROM app_subscriptions GROUP BY 1),
g AS (SELECT CAST(date_trunc('month', ended_at) AS DATE) AS month, sum(mrr_usd) AS v
      FROM app_subscriptions WHERE ended_at IS NOT NULL GROUP BY 1)
SELECT months.month, CAST(coalesce(n.v, 0) AS DOUBLE) AS new_mrr_usd,
       CAST(coalesce(g.v, 0) AS DOUBLE) AS churned_mrr_usd,
       CAST(coalesce(n.v, 0) - coalesce(g.v, 0) AS DOUBLE) AS net_mrr_usd
FROM months LEFT JOIN n USING (month) LEFT JOIN g USING (month)
"""

ORG_ACTIVITY_SUMMARY_SQL = _SILVER + """
, act AS (SELECT org_id, count(*) AS events, count(DISTINCT user_id) AS active_users,
                 max(occurred_at) AS last_event_at FROM s WHERE org_id IS NOT NULL GROUP BY 1),
rev AS (SELECT org_id, count(*) AS n, CAST(sum(mrr_usd) AS DOUBLE) AS m FROM app_subscriptions
        WHERE ended_at IS NULL AND org_id IS NOT NULL GROUP BY 1)
SELECT o.id AS org_id, o.name AS org_name, coalesce(act.events, 0) AS events,
       coalesce(act.active_users, 0) AS active_users, act.last_event_at,
       coalesce(rev.n, 0) AS active_subscriptions, coalesce(rev.m, 0.0) AS active_mrr_usd
FROM app_orgs o LEFT JOIN act ON act.org_id = o.id LEFT JOIN rev ON rev.org_id = o.id
"""

ORG_FEATURES_MONTHLY_SQL = _SILVER + """,
months AS (SELECT unnest(generate_series((SELECT date_trunc('month', min(started_at)) FROM app_subscriptions),
                                         TIMESTAMP '2026-06-01', INTERVAL 1 MONTH)) AS m),
f AS (SELECT m, org_id, count(*) AS subscriptions, CAST(sum(mrr_usd) AS DOUBLE) AS mrr_usd
      FROM months JOIN app_subscriptions ON started_at < m AND (ended_at IS NULL OR ended_at >= m)
      WHERE org_id IS NOT NULL GROUP BY m, org_id)
SELECT CAST(f.m AS DATE) AS month, f.org_id, f.subscriptions, f.mrr_usd,
       (SELECT (epoch_us(f.m) - epoch_us(min(a.started_at))) // 86400000000
        FROM app_subscriptions a WHERE a.org_id = f.org_id) AS tenure_days,
       count(*) FILTER (WHERE s.occurred_at >= f.m - INTERVAL 30 DAY) AS events_30d,
       count(DISTINCT s.user_id) FILTER (WHERE s.occurred_at >= f.m - INTERVAL 30 DAY) AS active_users_30d,
       count(*) FILTER (WHERE s.occurred_at >= f.m - INTERVAL 60 DAY
                          AND s.occurred_at < f.m - INTERVAL 30 DAY) AS events_prior_30d,
       max(s.occurred_at) AS last_event_at
FROM f LEFT JOIN s ON s.org_id = f.org_id AND s.occurred_at < f.m
GROUP BY f.m, f.org_id, f.subscriptions, f.mrr_usd
"""

IDLE_PAYING_ORGS_SQL = _SILVER + """
, p AS (SELECT org_id, CAST(sum(mrr_usd) AS DOUBLE) AS active_mrr_usd FROM app_subscriptions
        WHERE ended_at IS NULL AND org_id IS NOT NULL GROUP BY 1)
SELECT p.org_id, o.name AS org_name, p.active_mrr_usd,
       (SELECT max(occurred_at) FROM s WHERE s.org_id = p.org_id
          AND s.occurred_at <= TIMESTAMP '2026-06-17 12:00:00') AS last_event_at
FROM p LEFT JOIN app_orgs o ON o.id = p.org_id
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.org_id = p.org_id
                    AND s.occurred_at BETWEEN TIMESTAMP '2026-05-18 12:00:00' AND TIMESTAMP '2026-06-17 12:00:00')
"""

GROWTH_ACCOUNTING_WEEKLY_SQL = _SILVER + """,
a AS (SELECT DISTINCT user_id, event_week AS week FROM s WHERE event_week IS NOT NULL),
f AS (SELECT user_id, min(week) AS first_week FROM a GROUP BY user_id),
lost AS (
  SELECT CAST(a.week + INTERVAL 7 DAY AS DATE) AS week, count(*) AS n
  FROM a LEFT JOIN a AS b ON b.user_id = a.user_id AND b.week = a.week + INTERVAL 7 DAY
  WHERE b.user_id IS NULL GROUP BY 1)
SELECT a.week, count(*) AS active_users,
       count(*) FILTER (WHERE f.first_week = a.week) AS new_users,
       count(*) FILTER (WHERE p.user_id IS NOT NULL) AS retained_users,
       count(*) FILTER (WHERE f.first_week < a.week AND p.user_id IS NULL) AS returned_users,
       coalesce(any_value(lost.n), 0) AS lost_users
FROM a JOIN f USING (user_id)
LEFT JOIN a AS p ON p.user_id = a.user_id AND p.week = a.week - INTERVAL 7 DAY
LEFT JOIN lost ON lost.week = a.week
GROUP BY a.week"""

RECOGNIZED_REVENUE_MONTHLY_SQL = """
WITH t AS (
  SELECT plan, CAST(mrr_usd AS DOUBLE) AS mrr, started_at,
         least(coalesce(ended_at, TIMESTAMP '2026-06-17 12:00:00'), TIMESTAMP '2026-06-17 12:00:00') AS until
  FROM app_subscriptions),
m AS (
  SELECT *, unnest(generate_series(date_trunc('month', started_at), until, INTERVAL 1 MONTH)) AS first
  FROM t WHERE until > started_at)
SELECT CAST(first AS DATE) AS month, plan, count(*) AS subscriptions,
       sum(mrr * (epoch_us(least(until, first + INTERVAL 1 MONTH)) - epoch_us(greatest(started_at, first)))
           / (epoch_us(first + INTERVAL 1 MONTH) - epoch_us(first))) AS revenue_usd
FROM m WHERE until > first GROUP BY 1, 2"""

SUBSCRIPTION_SURVIVAL_BY_PLAN_SQL = """
WITH t AS (
  SELECT plan, coalesce(ended_at <= TIMESTAMP '2026-06-17 12:00:00', false) AS over,
         (epoch_us(CASE WHEN ended_at <= TIMESTAMP '2026-06-17 12:00:00' THEN ended_at
                        ELSE TIMESTAMP '2026-06-17 12:00:00' END) - epoch_us(started_at)) // 86400000000 AS age
  FROM app_subscriptions
  WHERE started_at <= TIMESTAMP '2026-06-17 12:00:00' AND (ended_at IS NULL OR ended_at >= started_at)),
e AS (SELECT plan, age, count(*) AS ended FROM t WHERE over GROUP BY plan, age),
r AS (SELECT e.plan, e.age, e.ended, count(*) AS at_risk
      FROM e JOIN t ON t.plan = e.plan AND t.age >= e.age GROUP BY e.plan, e.age, e.ended)
SELECT a.plan, a.age AS age_days, a.at_risk, a.ended, product(1 - b.ended / b.at_risk) AS survival
FROM r AS a JOIN r AS b ON b.plan = a.plan AND b.age <= a.age GROUP BY a.plan, a.age, a.at_risk, a.ended"""

SUBSCRIPTION_OVERLAPS_SQL = """
SELECT a.org_id, a.id AS first_id, b.id AS second_id, greatest(a.started_at, b.started_at) AS overlap_start
FROM app_subscriptions a JOIN app_subscriptions b ON a.org_id = b.org_id AND a.id < b.id
WHERE (a.ended_at IS NULL OR a.ended_at > a.started_at)
  AND (b.ended_at IS NULL OR b.ended_at > b.started_at)
  AND (a.ended_at IS NULL OR b.started_at < a.ended_at)
  AND (b.ended_at IS NULL OR a.started_at < b.ended_at)
"""


def churn_risk_scores(spark: SparkSession, source_dir: str, cutoff: str = "2026-03-17 00:00:00") -> DataFrame:
    """Score subscriptions open at the cutoff by their risk of ending within 90 days."""
    prepare(spark)
    src = Sources(spark, source_dir)
    folder = job_folder(spark, source_dir, "churn_risk_scores")
    return scoring.churn_risk_scores(src.subscriptions, src.events, dt.datetime.fromisoformat(cutoff),
                                     lambda rows, name: materialize(rows, f"{folder}/{name}"))
