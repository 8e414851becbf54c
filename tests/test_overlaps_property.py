"""The month-bucket overlap join equals an all-pairs check on random made-up
subscriptions with empty periods, open ends and month-boundary times."""

import datetime as dt
import random

import pytest

from lakeshore.operators import revenue
from tests.compare import rows_of


def _random_subscriptions(seed: int):
    rng = random.Random(seed)
    rows = []
    for i in range(30):
        start = dt.datetime(2025, 1, 1) + dt.timedelta(days=rng.randrange(0, 300))
        if rng.random() < 0.3:
            start = start.replace(day=1)
        end = None if rng.random() < 0.4 else start + dt.timedelta(days=rng.randrange(-20, 200))
        rows.append((f"s{i:02d}", f"o{rng.randrange(0, 4)}", "p", start, end, None))
    return rows


def _brute_force(rows):
    out = []
    for a in rows:
        for b in rows:
            ia, oa, _, sa, ea, _ = a
            ib, ob, _, sb, eb, _ = b
            if oa != ob or not ia < ib:
                continue
            if (ea is not None and ea <= sa) or (eb is not None and eb <= sb):
                continue
            if (ea is None or sb < ea) and (eb is None or sa < eb):
                out.append((oa, ia, ib, max(sa, sb)))
    return sorted(out)


@pytest.mark.parametrize("seed", range(5))
def test_overlaps_equal_all_pairs(spark, seed):
    rows = _random_subscriptions(seed)
    subs = spark.createDataFrame(rows, "id string, org_id string, plan string, started_at timestamp_ntz, "
                                       "ended_at timestamp_ntz, mrr_usd decimal(18,2)")
    assert sorted(rows_of(revenue.subscription_overlaps(subs))) == _brute_force(rows)
