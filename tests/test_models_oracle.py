"""Silver, gold and report jobs against their reference SQL on the sample tables."""

import pytest

from lakeshore.plans import models
from tests.compare import assert_same_rows, duck_rows, rows_of
from tests.conftest import sf_dir

CASES = [
    (models.silver_user_events, models.SILVER_USER_EVENTS_SQL, False),
    (models.silver_subscriptions, models.SILVER_SUBSCRIPTIONS_SQL, False),
    (models.gold_dau, models.GOLD_DAU_SQL, False),
    (models.gold_weekly_active_users, models.GOLD_WEEKLY_ACTIVE_USERS_SQL, False),
    (models.gold_mrr_by_plan, models.GOLD_MRR_BY_PLAN_SQL, False),
    (models.gold_monthly_churn, models.GOLD_MONTHLY_CHURN_SQL, False),
    (models.gold_monthly_churn_true_count, models.GOLD_MONTHLY_CHURN_TRUE_COUNT_SQL, False),
    (models.gold_churn_cohort, models.GOLD_CHURN_COHORT_SQL, False),
    (models.month_spine, models.MONTH_SPINE_SQL, False),
    (models.subscription_month_pairs, models.SUBSCRIPTION_MONTH_PAIRS_SQL, False),
    (models.report_dau_recent, models.REPORT_DAU_RECENT_SQL, True),
    (models.report_dau_top30, models.REPORT_DAU_TOP30_SQL, True),
    (models.report_churn_last6, models.REPORT_CHURN_LAST6_SQL, True),
    (models.report_wau_top20, models.REPORT_WAU_TOP20_SQL, True),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, folder, job, sql, ordered):
    source = sf_dir(folder)
    assert_same_rows(rows_of(job(spark, source)), duck_rows(sql, source), ordered=ordered)


@pytest.mark.parametrize("job,sql", [(models.report_mrr, models.REPORT_MRR_SQL),
                                     (models.report_mrr_ranked, models.REPORT_MRR_RANKED_SQL)])
def test_mrr_reports_sorted_by_revenue(spark, job, sql):
    source = sf_dir("sf0.01")
    got = rows_of(job(spark, source))
    assert_same_rows(got, duck_rows(sql, source))
    revenue = [r[2] for r in got]
    assert revenue == sorted(revenue, reverse=True)
