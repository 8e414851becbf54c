"""Rolling MAU's change-point method equals a brute-force count over trailing windows,
on random made-up activity with gaps around the window length."""

import datetime as dt
import random

import pytest

from lakeshore.operators import activity
from tests.compare import rows_of


def _random_activity(seed: int):
    rng = random.Random(seed)
    rows = []
    for u in range(12):
        day = dt.date(2026, 1, 1) + dt.timedelta(days=rng.randrange(0, 20))
        for _ in range(rng.randrange(1, 8)):
            rows.append((f"u{u}", day))
            day += dt.timedelta(days=rng.choice([0, 1, 29, 30, 31, 45]))
    return rows


@pytest.mark.parametrize("seed", range(5))
def test_rolling_mau_equals_trailing_window_count(spark, seed):
    rows = _random_activity(seed)
    events = spark.createDataFrame(rows, "user_id string, event_day date")
    got = sorted(rows_of(activity.rolling_active_users(events)))
    days = sorted({d for _, d in rows})
    expected = [(d, len({u for u, e in rows if d - dt.timedelta(days=29) <= e <= d})) for d in days]
    assert got == expected
