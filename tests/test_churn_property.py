"""Monthly churn's change-point rewrite equals a brute-force interval count on random
made-up subscriptions with boundary times, ends before starts and open ends."""

import datetime as dt
import math
import random

import pytest

from lakeshore.operators import gold
from tests.compare import rows_of


def _random_subscriptions(seed: int, n: int = 40):
    rng = random.Random(seed)
    base = dt.datetime(2025, 1, 1)
    rows = []
    for i in range(n):
        start = base + dt.timedelta(days=rng.randrange(0, 400), seconds=rng.choice([0, 1, 43200, 86399]))
        if rng.random() < 0.3:
            start = start.replace(day=1, hour=0, minute=0, second=0)
        end = None
        if rng.random() < 0.6:
            end = start + dt.timedelta(days=rng.randrange(-40, 300))
            if rng.random() < 0.3:
                end = end.replace(day=1, hour=0, minute=0, second=0)
        rows.append((f"s{i}", "o", "p", start, end, None))
    return rows


def _month(t: dt.datetime) -> dt.date:
    return dt.date(t.year, t.month, 1)


def _brute_force(rows, floor_at_one: bool):
    months = {_month(s) for *_, s, e, _ in rows} | {_month(e) for *_, s, e, _ in rows if e is not None}
    out = []
    for m in months:
        at = dt.datetime(m.year, m.month, 1)
        opening = sum(1 for *_, s, e, _ in rows if s < at and (e is None or e >= at))
        churned = sum(1 for *_, s, e, _ in rows if e is not None and _month(e) == m)
        total = max(opening, 1) if floor_at_one else opening
        rate = 0.0 if total == 0 else math.floor(churned / total * 10000 + 0.5) / 10000
        out.append((m, churned, total, rate))
    return sorted(out)


@pytest.mark.parametrize("seed", range(6))
@pytest.mark.parametrize("floor_at_one", [True, False])
def test_churn_equals_interval_count(spark, seed, floor_at_one):
    rows = _random_subscriptions(seed)
    subs = spark.createDataFrame(rows, "id string, org_id string, plan string, started_at timestamp_ntz, "
                                       "ended_at timestamp_ntz, mrr_usd decimal(18,2)")
    got = sorted(rows_of(gold.gold_monthly_churn(subs, floor_at_one=floor_at_one)))
    assert got == _brute_force(rows, floor_at_one)
