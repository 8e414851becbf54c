"""Restated figures against gold tables rebuilt in full for every report time."""

import pytest
from pyspark.sql import functions as F

from lakeshore import DEFAULT_AS_OF, schemas
from lakeshore.operators import cdc, gold, silver
from lakeshore.operators.restatements import restated, wau_reports
from lakeshore.plans.pipelines import GOLD_KEYS, metric_rows
from lakeshore.plans.restatements import gold_restatements
from lakeshore.sources.tables import Sources
from tests.conftest import sf_dir

TIMES = ["2026-06-17 12:00:00", "2026-06-20 12:00:00", "2026-06-26 03:30:00", "2026-07-02 00:00:00"]


def full_report(spark, source, time):
    """(table, period, plan, metric) -> value, from a full rebuild without later messages."""
    src = Sources(spark, source)
    messages = src.messages.where(F.col("timestamp") <= F.lit(time).cast("timestamp"))
    now = {t: cdc.current_table(src.table(t), messages, t)[1] for t in schemas.TABLE_NAMES}
    events = silver.silver_user_events(now["events"], now["users"], now["orgs"])
    subscriptions = silver.silver_subscriptions(now["subscriptions"], now["orgs"], DEFAULT_AS_OF)
    tables = {"gold_dau": gold.gold_dau(events),
              "gold_weekly_active_users": gold.gold_weekly_active_users(events),
              "gold_mrr_by_plan": gold.gold_mrr_by_plan(subscriptions),
              "gold_monthly_churn": gold.gold_monthly_churn(subscriptions)}
    return {tuple(row[:4]): row[4] for name, keys in GOLD_KEYS.items()
            for row in metric_rows(tables[name], name, *keys).collect() if row[4] is not None}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_restatements_equal_the_differences_of_full_rebuilds(spark, folder):
    source = sf_dir(folder)
    want, before = {}, {}
    for time in TIMES:
        report = full_report(spark, source, time)
        for key in before.keys() | report.keys():
            if before.get(key) != report.get(key):
                want[time, *key] = (before.get(key), report.get(key))
        before = report
    rows = gold_restatements(spark, source, ",".join(TIMES)).collect()
    got = {(str(r[0]), *r[1:5]): (r[5], r[6]) for r in rows}
    assert len(got) == len(rows)
    assert got == want
    assert {t for t, *_ in got} == set(TIMES)


def test_figures_that_vanish_and_return(spark):
    held = {0: 5.0, 1: 5.0, 3: 5.0, 4: None, 5: 7.0}
    rows = [(n, "gold_dau", None, None, "dau", value) for n, value in held.items()]
    values = spark.createDataFrame(
        rows, "report int, table_name string, period date, plan string, metric string, value double")
    got = {r["report"]: (r["old_value"], r["new_value"]) for r in restated(values, 7).collect()}
    assert got == {0: (None, 5.0), 2: (5.0, None), 3: (None, 5.0), 4: (5.0, None), 5: (None, 7.0), 6: (7.0, None)}


def test_users_without_a_plan_in_some_reports(spark):
    days = spark.sql("SELECT DATE'2026-06-16' AS day, 'a' AS user_id, 1 AS events, 0 AS first, 4 AS until")
    users = spark.sql("SELECT 'a' AS id, 'pro' AS plan, 1 AS first, 3 AS until")
    got = {(r["report"], r["user_plan"], r["wau"]) for r in wau_reports(days, users, 4).collect()}
    assert got == {(0, None, 1), (1, "pro", 1), (2, "pro", 1), (3, None, 1)}
