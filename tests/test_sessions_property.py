"""Two-phase sessionization equals a single pass over each user's sorted times, on
random made-up activity around hour boundaries and the 30-minute gap."""

import datetime as dt
import random

import pytest

from lakeshore.operators import activity
from tests.compare import rows_of


def _random_times(seed: int):
    rng = random.Random(seed)
    rows = []
    for u in range(5):
        t = dt.datetime(2026, 3, 1, rng.randrange(0, 24), 59, 30)
        for _ in range(rng.randrange(5, 40)):
            rows.append((f"u{u}", t))
            step = rng.choice([0, 1, 60, 29 * 60, 30 * 60, 30 * 60 + 1, 31 * 60, 3 * 3600])
            t += dt.timedelta(seconds=step)
    return rows


def _brute_force(rows):
    out = []
    for user in sorted({u for u, _ in rows}):
        times = sorted(t for u, t in rows if u == user)
        start = prev = times[0]
        count = 0
        for t in times:
            if t - prev > dt.timedelta(minutes=30):
                out.append((user, start, prev, count))
                start, count = t, 0
            prev = t
            count += 1
        out.append((user, start, prev, count))
    return sorted(out)


@pytest.mark.parametrize("seed", range(5))
def test_sessions_equal_single_pass(spark, seed):
    rows = _random_times(seed)
    events = spark.createDataFrame(rows, "user_id string, occurred_at timestamp_ntz")
    assert sorted(rows_of(activity.user_sessions(events))) == _brute_force(rows)


def test_sessions_are_cut_from_sorted_rows_without_a_table_of_sessions(spark):
    events = spark.createDataFrame(_random_times(1), "user_id string, occurred_at timestamp_ntz")
    plan = activity.user_sessions(events)._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Window") < plan.index("HashAggregate")
