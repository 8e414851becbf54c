"""Analytics and quality jobs against brute-force reference SQL on the sample tables."""

import pytest

from lakeshore.plans import analytics as A
from lakeshore.plans import quality as Q
from tests.compare import assert_same_rows, duck_rows, rows_of
from tests.conftest import sf_dir

CASES = [
    (A.dau_by_plan, A.DAU_BY_PLAN_SQL),
    (A.daily_event_name_counts, A.DAILY_EVENT_NAME_COUNTS_SQL),
    (A.weekly_active_orgs, A.WEEKLY_ACTIVE_ORGS_SQL),
    (A.user_day_event_counts, A.USER_DAY_EVENT_COUNTS_SQL),
    (A.user_activity_summary, A.USER_ACTIVITY_SUMMARY_SQL),
    (A.org_daily_active_users, A.ORG_DAILY_ACTIVE_USERS_SQL),
    (A.rolling_mau, A.ROLLING_MAU_SQL),
    (A.stickiness_daily, A.STICKINESS_DAILY_SQL),
    (A.user_sessions, A.USER_SESSIONS_SQL),
    (A.session_event_transitions, A.SESSION_EVENT_TRANSITIONS_SQL),
    (A.user_retention_weekly, A.USER_RETENTION_WEEKLY_SQL),
    (A.top_orgs_recent, A.TOP_ORGS_RECENT_SQL),
    (A.mrr_by_org, A.MRR_BY_ORG_SQL),
    (A.feature_adoption_weekly, A.FEATURE_ADOPTION_WEEKLY_SQL),
    (A.activation_funnel_weekly, A.ACTIVATION_FUNNEL_WEEKLY_SQL),
    (A.growth_accounting_weekly, A.GROWTH_ACCOUNTING_WEEKLY_SQL),
    (A.recognized_revenue_monthly, A.RECOGNIZED_REVENUE_MONTHLY_SQL),
    (A.subscription_survival_by_plan, A.SUBSCRIPTION_SURVIVAL_BY_PLAN_SQL),
    (A.mrr_monthly_series, A.MRR_MONTHLY_SERIES_SQL),
    (A.mrr_movements_monthly, A.MRR_MOVEMENTS_MONTHLY_SQL),
    (A.net_revenue_retention_quarterly, A.NET_REVENUE_RETENTION_QUARTERLY_SQL),
    (A.org_activity_summary, A.ORG_ACTIVITY_SUMMARY_SQL),
    (A.org_features_monthly, A.ORG_FEATURES_MONTHLY_SQL),
    (A.idle_paying_orgs, A.IDLE_PAYING_ORGS_SQL),
    (A.subscription_overlaps, A.SUBSCRIPTION_OVERLAPS_SQL),
    (Q.check_primary_keys, Q.CHECK_PRIMARY_KEYS_SQL),
    (Q.check_not_null, Q.CHECK_NOT_NULL_SQL),
    (Q.check_org_owner_fk, Q.CHECK_ORG_OWNER_FK_SQL),
    (Q.events_orphan_refs, Q.EVENTS_ORPHAN_REFS_SQL),
    (Q.check_freshness, Q.CHECK_FRESHNESS_SQL),
    (Q.quality_gate_subscriptions, Q.QUALITY_GATE_SUBSCRIPTIONS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, folder, job, sql):
    source = sf_dir(folder)
    assert_same_rows(rows_of(job(spark, source)), duck_rows(sql, source))
