"""A hand-built case with boundary times and odd rows, checked against results derived
by hand. All ids, names and amounts are made up for the test."""

import datetime as dt
import decimal
import os

import pytest

from lakeshore import schemas
from lakeshore.plans import analytics, models
from tests.compare import rows_of

D = dt.datetime
AS_OF = "2026-06-17 12:00:00"

USERS = [("u1", "u1@example.com", D(2026, 1, 5), "starter"),
         ("u2", "u2@example.com", D(2026, 1, 10), "growth"),
         ("u3", "u3@example.com", D(2026, 3, 15), "enterprise")]
ORGS = [("o1", "Org A", "u1"), ("o2", "Org B", "u2")]
EVENTS = [
    ("e1", "u1", "o1", "login", D(2026, 6, 14, 23, 59, 59), '{"source": "web"}'),
    ("e2", "u1", "o1", "login", D(2026, 6, 15), '{"source": "web"}'),
    ("e3", "u1", "o1", "report_run", D(2026, 6, 15, 9), '{"source": "mobile"}'),
    ("e4", "u2", "o2", "unlisted_name", D(2026, 6, 15, 10), "{}"),
    ("e5", "u9", "o9", "login", D(2026, 6, 15, 11), "{}"),
    ("e6", None, "o1", "login", D(2026, 6, 15, 12), "{}"),
    ("e7", "u2", "o2", None, D(2026, 6, 16, 8), "{}"),
    ("e8", "u2", "o2", "login", D(2026, 5, 18), "{}"),
    ("e9", "u2", "o2", "login", D(2026, 5, 17, 23, 59, 59), "{}"),
]
SUBS = [
    ("s1", "o1", "starter", D(2026, 1, 10), D(2026, 3, 1), "49.00"),
    ("s2", "o2", "growth", D(2026, 1, 20), None, "199.00"),
    ("s3", "o1", "enterprise", D(2026, 5, 1), None, "999.00"),
    ("s4", "o9", "growth", D(2026, 1, 1), D(2026, 1, 31), "199.00"),
    ("s5", "o9", "growth", D(2026, 6, 5), None, "150.50"),
    ("s6", "o2", "starter", D(2026, 3, 15), D(2026, 7, 10), "49.00"),
]


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    subs = [(i, o, p, s, e, decimal.Decimal(m)) for i, o, p, s, e, m in SUBS]
    for name, rows, schema in [("app_users", USERS, schemas.USERS), ("app_orgs", ORGS, schemas.ORGS),
                               ("app_events", EVENTS, schemas.EVENTS),
                               ("app_subscriptions", subs, schemas.SUBSCRIPTIONS)]:
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, name + ".parquet"))
    return folder


def test_dau(spark, source):
    got = sorted(rows_of(models.gold_dau(spark, source)))
    assert got == [(dt.date(2026, 5, 17), 1, 1), (dt.date(2026, 5, 18), 1, 1),
                   (dt.date(2026, 6, 14), 1, 1), (dt.date(2026, 6, 15), 3, 4)]
    recent = rows_of(models.report_dau_recent(spark, source, AS_OF))
    assert [r[0] for r in recent] == [dt.date(2026, 6, 15), dt.date(2026, 6, 14), dt.date(2026, 5, 18)]


def test_wau(spark, source):
    got = set(rows_of(models.gold_weekly_active_users(spark, source)))
    assert got == {(dt.date(2026, 5, 11), "growth", 1), (dt.date(2026, 5, 18), "growth", 1),
                   (dt.date(2026, 6, 8), "starter", 1), (dt.date(2026, 6, 15), "growth", 1),
                   (dt.date(2026, 6, 15), "starter", 1), (dt.date(2026, 6, 15), None, 1)}
    top = rows_of(models.report_wau_top20(spark, source))
    assert [r[1] for r in top[:3]] == ["growth", "starter", None]


def test_mrr(spark, source):
    got = sorted(rows_of(models.gold_mrr_by_plan(spark, source)))
    assert got == [("enterprise", 1, 999.0, 999.0), ("growth", 2, 349.5, 174.75)]


def test_churn(spark, source):
    got = sorted(rows_of(models.gold_monthly_churn(spark, source)))
    assert got == [(dt.date(2026, 1, 1), 1, 1, 1.0), (dt.date(2026, 3, 1), 1, 2, 0.5),
                   (dt.date(2026, 5, 1), 0, 2, 0.0), (dt.date(2026, 6, 1), 0, 3, 0.0),
                   (dt.date(2026, 7, 1), 1, 4, 0.25)]
    true = sorted(rows_of(models.gold_monthly_churn_true_count(spark, source)))
    assert true[0] == (dt.date(2026, 1, 1), 1, 0, 0.0)
    assert true[1:] == got[1:]


def test_lifetime(spark, source):
    got = {r[0]: r[8] for r in rows_of(models.silver_subscriptions(spark, source, AS_OF))}
    assert got == {"s1": 4320000, "s2": 12830400, "s3": 4104000, "s4": 2592000,
                   "s5": 1080000, "s6": 10108800}


def test_silver_events_keep_unknown_and_drop_nulls(spark, source):
    got = {r[0]: (r[6], r[7]) for r in rows_of(models.silver_user_events(spark, source))}
    assert set(got) == {"e1", "e2", "e3", "e4", "e5", "e8", "e9"}
    assert got["e5"] == (None, None)
    assert got["e4"] == ("growth", "Org B")


def test_pairs_and_spine(spark, source):
    spine = sorted(r[0] for r in rows_of(models.month_spine(spark, source)))
    assert spine == [dt.date(2026, m, 1) for m in (1, 3, 5, 6, 7)]
    pairs = sorted(rows_of(models.subscription_month_pairs(spark, source)), key=str)
    assert (dt.date(2026, 1, 1), None) in pairs
    assert sorted(p[1] for p in pairs if p[0] == dt.date(2026, 7, 1)) == ["s2", "s3", "s5", "s6"]


def test_overlaps_and_mrr_series(spark, source):
    assert rows_of(analytics.subscription_overlaps(spark, source)) == [("o2", "s2", "s6", D(2026, 3, 15))]
    series = {(r[0], r[1]): (r[2], r[3]) for r in rows_of(analytics.mrr_monthly_series(spark, source, AS_OF))}
    assert series[(dt.date(2026, 6, 1), "growth")] == (1, 199.0)
    assert series[(dt.date(2026, 6, 1), "enterprise")] == (1, 999.0)
    assert series[(dt.date(2026, 6, 1), "starter")] == (1, 49.0)
    assert (dt.date(2026, 1, 1), "growth") not in series
