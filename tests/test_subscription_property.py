"""Month pairs, the MRR series and churn cohorts against brute-force versions on
random made-up subscriptions (boundary times, ends before starts, open ends)."""

import datetime as dt
import decimal
import random

import pytest

from lakeshore.operators import gold, revenue
from tests.compare import normalize, rows_of

AS_OF = "2026-06-17 12:00:00"
AS_OF_MONTH = dt.date(2026, 6, 1)


def _random_subscriptions(seed: int):
    rng = random.Random(seed)
    rows = []
    for i in range(35):
        start = dt.datetime(2025, 3, 1) + dt.timedelta(days=rng.randrange(0, 500), hours=rng.choice([0, 12]))
        if rng.random() < 0.3:
            start = start.replace(day=1, hour=0)
        end = None
        if rng.random() < 0.5:
            end = start + dt.timedelta(days=rng.randrange(-30, 260))
            if rng.random() < 0.3:
                end = end.replace(day=1, hour=0)
        plan = rng.choice(["starter", "growth"])
        rows.append((f"s{i}", f"o{i % 5}", plan, start, end, decimal.Decimal(rng.choice(["49.00", "199.00", "12.50"]))))
    return rows


def _df(spark, rows):
    return spark.createDataFrame(rows, "id string, org_id string, plan string, started_at timestamp_ntz, "
                                       "ended_at timestamp_ntz, mrr_usd decimal(18,2)")


def _month(t):
    return dt.date(t.year, t.month, 1)


def _add_months(d, k):
    y, m = divmod(d.month - 1 + k, 12)
    return dt.date(d.year + y, m + 1, 1)


def _in_force(row, month):
    at = dt.datetime(month.year, month.month, 1)
    return row[3] < at and (row[4] is None or row[4] >= at)


@pytest.mark.parametrize("seed", range(4))
def test_month_pairs(spark, seed):
    rows = _random_subscriptions(seed)
    spine = {_month(r[3]) for r in rows} | {_month(r[4]) for r in rows if r[4] is not None}
    expected = []
    for m in spine:
        ids = [r[0] for r in rows if _in_force(r, m)]
        expected += [(m, i) for i in ids] or [(m, None)]
    got = rows_of(gold.subscription_month_pairs(_df(spark, rows)))
    assert sorted(got, key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("seed", range(4))
def test_mrr_series(spark, seed):
    rows = _random_subscriptions(seed)
    month, expected = _month(min(r[3] for r in rows)), []
    while month <= AS_OF_MONTH:
        for plan in ("starter", "growth"):
            live = [r for r in rows if r[2] == plan and _in_force(r, month)]
            if live:
                expected.append((month, plan, len(live), normalize(sum(r[5] for r in live))))
        month = _add_months(month, 1)
    got = rows_of(revenue.mrr_monthly_series(_df(spark, rows), AS_OF))
    assert sorted(got, key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("seed", range(4))
def test_churn_cohorts(spark, seed):
    rows = _random_subscriptions(seed)
    expected = []
    for c in sorted({_month(r[3]) for r in rows if _month(r[3]) <= AS_OF_MONTH}):
        members = [r for r in rows if _month(r[3]) == c]
        age = 0
        while _add_months(c, age) <= AS_OF_MONTH:
            limit = _add_months(c, age)
            churned = sum(1 for r in members if r[4] is not None and _month(r[4]) <= AS_OF_MONTH
                          and _month(r[4]) <= limit)
            expected.append((c, age, len(members), churned, len(members) - churned))
            age += 1
    got = rows_of(gold.gold_churn_cohort(_df(spark, rows), AS_OF))
    assert sorted(got) == expected
