"""Tables rebuilt from landed logs, the audit against a later snapshot, and the gated build."""

import datetime as dt
import os

import duckdb
import pytest

from lakeshore import schemas
from lakeshore.plans import cdc, models, pipelines, quality
from lakeshore.sources.tables import Sources
from lakeshore.streaming import jobs as streaming
from tests.compare import assert_same_rows, duck_rows, rows_of
from tests.conftest import sf_dir

CURRENT = {"users": cdc.cdc_current_users, "orgs": cdc.cdc_current_orgs,
           "events": cdc.cdc_current_events, "subscriptions": cdc.cdc_current_subscriptions}


@pytest.fixture(scope="module")
def current(spark):
    return {table: rows_of(job(spark, sf_dir("odd"))) for table, job in CURRENT.items()}


def test_tables_rebuilt_from_landed_logs_equal_current_tables(spark, current, scratch_dir):
    messages = f"{scratch_dir}/messages"
    Sources(spark, sf_dir("odd")).messages.repartition(3).write.parquet(messages)

    def check():
        got = streaming.cdc_rebuild_from_landed(spark, sf_dir("odd"), files_per_batch=1,
                                                messages_dir=messages)
        for table, expected in current.items():
            rows = got.where(got["table_name"] == table).select(*schemas.entity_columns(table))
            assert_same_rows(rows_of(rows), expected)

    check()
    # The same messages arrive a second time, in other files.
    Sources(spark, sf_dir("odd")).messages.repartition(2).write.mode("append").parquet(messages)
    check()


def in_millis(value):
    if isinstance(value, dt.datetime):
        return value.replace(microsecond=value.microsecond // 1000 * 1000)
    return value


def test_audit_finds_every_difference_from_the_later_snapshot(spark, current):
    expected = []
    for table, rows in current.items():
        columns = schemas.entity_columns(table)
        path = os.path.join(sf_dir("odd"), f"app_{table}_later.parquet")
        later = duck_rows(f"SELECT {', '.join(columns)} FROM read_parquet('{path}')", sf_dir("odd"))
        sides = []
        for side in (rows, later):
            if table == "events":
                purged = dt.datetime(2026, 5, 2)
                side = [r for r in side if r[4] is None or r[4] >= purged]
            sides.append({r[0]: tuple(map(in_millis, r)) for r in side})
        rebuilt, kept = sides
        expected += [(table, i, "only_rebuilt", ()) for i in rebuilt.keys() - kept.keys()]
        expected += [(table, i, "only_later", ()) for i in kept.keys() - rebuilt.keys()]
        for i in rebuilt.keys() & kept.keys():
            differ = tuple(c for c, a, b in zip(columns, rebuilt[i], kept[i]) if a != b)
            if differ:
                expected.append((table, i, "changed", differ))
    assert {"only_rebuilt", "only_later", "changed"} <= {r[2] for r in expected}
    assert_same_rows(rows_of(cdc.cdc_replay_consistency(spark, sf_dir("odd"))), expected)


def test_gated_build_uses_passed_rows_only(spark):
    source = sf_dir("odd")
    got = rows_of(pipelines.gated_build_all(spark, source))
    events = quality.quality_gate_events(spark, source)
    subs = quality.quality_gate_subscriptions(spark, source)
    con = duckdb.connect()
    con.register("app_events", events.where("passed").toArrow())
    con.register("app_subscriptions", Sources(spark, source).subscriptions.join(
        subs.where("passed").select("id"), "id", "left_semi").toArrow())
    for table in ("users", "orgs"):
        required = " AND ".join(f"{c} IS NOT NULL" for c in schemas.REQUIRED[table])
        con.register(f"app_{table}", getattr(Sources(spark, source), table).where(required).toArrow())

    def metric(table, name):
        return sorted(((r[1], r[2]), r[4]) for r in got if r[0] == table and r[3] == name)

    dau = con.sql(f"SELECT day, dau, events FROM ({models.GOLD_DAU_SQL})").fetchall()
    assert metric("gold_dau", "dau") == sorted(((d, None), float(n)) for d, n, _ in dau)
    assert metric("gold_dau", "events") == sorted(((d, None), float(n)) for d, _, n in dau)
    churn = con.sql(f"SELECT month, churned_subs FROM ({models.GOLD_MONTHLY_CHURN_SQL})").fetchall()
    assert metric("gold_monthly_churn", "churned_subs") == sorted(((m, None), float(n)) for m, n in churn)
    mrr = dict(con.sql(f"SELECT plan, mrr_usd FROM ({models.GOLD_MRR_BY_PLAN_SQL})").fetchall())
    assert {k[1]: v for k, v in metric("gold_mrr_by_plan", "mrr_usd")} == pytest.approx(mrr)
    totals = {(r[0], r[3]): r[4] for r in got if r[3] in ("passed_rows", "failed_rows")}
    assert len(totals) == 8
    for table in schemas.TABLE_NAMES:
        rows = duck_rows(f"SELECT count(*) FROM app_{table}", source)[0][0]
        assert totals[table, "passed_rows"] + totals[table, "failed_rows"] == rows
    assert totals["events", "failed_rows"] == events.where("NOT passed").count() > 0
