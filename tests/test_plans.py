"""Physical plans: no nested-loop or cartesian joins, no row-at-a-time Python, and the
event scan of a gold model reads only what it needs."""

import pytest

from lakeshore.plans import analytics, cdc, models, quality
from lakeshore.session import prepare
from tests.conftest import sf_dir

JOBS = [
    models.gold_dau, models.gold_weekly_active_users, models.gold_mrr_by_plan,
    models.gold_monthly_churn, models.gold_churn_cohort, models.subscription_month_pairs,
    models.silver_user_events, cdc.cdc_current_events, cdc.cdc_decode_messages,
    cdc.wau_by_plan_at_event_time, cdc.subscriptions_history_scd2, cdc.check_schema_drift,
    quality.check_primary_keys, quality.events_orphan_refs,
    analytics.dau_by_plan, analytics.rolling_mau, analytics.user_sessions,
    analytics.user_retention_weekly, analytics.mrr_monthly_series, analytics.subscription_overlaps,
    analytics.org_activity_summary, analytics.idle_paying_orgs, analytics.activation_funnel_weekly,
]
BANNED = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_nested_loops_or_python_rows(spark, job):
    plan = _plan(job(spark, sf_dir("sf0.001")))
    for name in BANNED:
        assert name not in plan, f"{job.__name__} plans a {name}"


def test_event_scan_is_pruned_and_filtered(spark):
    prepare(spark)
    from lakeshore.operators import gold
    from lakeshore.plans.models import events_of
    from lakeshore.sources.tables import Sources
    df = gold.gold_dau(events_of(Sources(spark, sf_dir("sf0.001"))))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(event_name)]" in plan
    assert "props" not in plan and "BroadcastHashJoin" not in plan and "SortMergeJoin" not in plan
