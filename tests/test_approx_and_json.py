"""Approximate jobs within their stated error bounds, and JSON checks against Python's
strict parser."""

import json

import pytest

from lakeshore.plans import analytics as A
from lakeshore.plans import cdc as C
from lakeshore.plans import quality as Q
from tests import reference_cdc as ref
from tests.compare import duck_rows, rows_of
from tests.conftest import sf_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_dau_within_5_percent(spark, folder):
    source = sf_dir(folder)
    exact = {r[0]: (r[1], r[2]) for r in duck_rows(A.DAU_BY_PLAN_SQL.replace(
        "SELECT event_day AS day, user_plan, count(DISTINCT user_id) AS dau, count(*) AS events FROM s GROUP BY 1, 2",
        "SELECT event_day, count(DISTINCT user_id), count(*) FROM s GROUP BY 1"), source)}
    got = rows_of(A.approx_dau(spark, source))
    assert {r[0] for r in got} == set(exact)
    for day, events, estimate in got:
        dau, n = exact[day]
        assert events == n
        assert abs(estimate - dau) <= 0.05 * dau


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_rolling_mau_within_5_percent(spark, folder):
    source = sf_dir(folder)
    exact = dict(duck_rows(A.ROLLING_MAU_SQL, source))
    got = rows_of(A.approx_rolling_mau(spark, source))
    assert {r[0] for r in got} == set(exact)
    for day, estimate in got:
        assert abs(estimate - exact[day]) <= 0.05 * exact[day]


def test_approx_weekly_active_by_plan_within_5_percent(spark):
    from lakeshore.plans.models import GOLD_WEEKLY_ACTIVE_USERS_SQL
    source = sf_dir("sf0.01")
    exact = {(r[0], r[1]): r[2] for r in duck_rows(GOLD_WEEKLY_ACTIVE_USERS_SQL, source)}
    got = rows_of(A.approx_weekly_active_by_plan(spark, source))
    assert {(r[0], r[1]) for r in got} == set(exact)
    for week, plan, estimate in got:
        assert abs(estimate - exact[(week, plan)]) <= 0.05 * exact[(week, plan)]


def test_approx_top_orgs_bounds(spark):
    source = sf_dir("sf0.01")
    counts = dict(duck_rows("SELECT org_id, count(*) FROM app_events WHERE org_id IS NOT NULL GROUP BY 1", source))
    n = sum(counts.values())
    c10 = sorted(counts.values(), reverse=True)[9]
    got = rows_of(A.approx_top_orgs(spark, source))
    assert len(got) == 10
    ids = {r[0] for r in got}
    for org, estimate in got:
        assert abs(estimate - counts[org]) <= 0.005 * n
        assert counts[org] >= c10 - 0.01 * n
    assert all(org in ids for org, c in counts.items() if c > c10 + 0.01 * n)


def test_lag_quantiles_within_rank_error(spark):
    source = sf_dir("sf0.01")
    lags = {}
    for m in ref.accepted(ref.read_rows(source, "cdc_messages")):
        if m["ts_ms"] is not None:
            broker_ms = int(m["timestamp"].timestamp() * 1000)
            lags.setdefault(m["table_name"], []).append(broker_ms - m["ts_ms"])
    got = rows_of(C.approx_cdc_lag_quantiles(spark, source))
    assert {r[0] for r in got} == set(lags)
    for table, *qs in got:
        values = sorted(lags[table])
        for q, v in zip((0.5, 0.9, 0.99), qs):
            lo = values[max(0, int((q - 0.01) * len(values)) - 1)]
            hi = values[min(len(values) - 1, int((q + 0.01) * len(values)))]
            assert lo <= v <= hi


def _strict_valid(text):
    try:
        ref.load(text)
        return text.strip() not in ("NaN", "Infinity", "-Infinity")
    except ValueError:
        return False


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_props_validity_matches_python(spark, folder):
    source = sf_dir(folder)
    expected = []
    for r in ref.read_rows(source, "app_events"):
        props = r["props"] if r["props"] is not None else "{}"
        expected.append((r["id"], props, _strict_valid(props)))
    got = rows_of(Q.events_props_validity(spark, source))
    assert sorted(got, key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quality_gate_events_matches_python(spark, folder):
    source = sf_dir(folder)
    expected = []
    for r in ref.read_rows(source, "app_events"):
        failed = [name for name, bad in [
            ("user_id_null", r["user_id"] is None), ("org_id_null", r["org_id"] is None),
            ("event_name_null", r["event_name"] is None), ("occurred_at_null", r["occurred_at"] is None),
            ("props_invalid_json", r["props"] is not None and not _strict_valid(r["props"]))] if bad]
        expected.append((r["id"], tuple(failed), not failed))
    got = [(r[0], r[6], r[7]) for r in rows_of(Q.quality_gate_events(spark, source))]
    assert sorted(got, key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_source_mix_matches_python(spark, folder):
    source = sf_dir(folder)
    silver = duck_rows("SELECT event_day, props FROM (" + __import__(
        "lakeshore.plans.models", fromlist=["x"]).SILVER_USER_EVENTS_SQL + ")", source)
    expected = {}
    for day, props in silver:
        src = None
        if props is not None and _strict_valid(props):
            obj = json.loads(props)
            if isinstance(obj, dict) and isinstance(obj.get("source"), str):
                src = obj["source"]
        expected[(day, src)] = expected.get((day, src), 0) + 1
    got = {(r[0], r[1]): r[2] for r in rows_of(A.daily_source_mix(spark, source))}
    assert got == expected
