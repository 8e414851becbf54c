"""Repair from a later snapshot: tables, reports, and messages delivered again."""

import os

import duckdb
import pytest

from lakeshore import schemas
from lakeshore.plans import cdc, models, resync
from lakeshore.session import job_folder
from lakeshore.sources.lake import read_table
from lakeshore.sources.tables import Sources
from tests.compare import assert_same_rows, normalize, rows_of
from tests.conftest import sf_dir


@pytest.fixture(scope="module")
def repair(spark):
    source = sf_dir("odd")
    rows = rows_of(resync.lake_resync_from_snapshot(spark, source))
    return rows, job_folder(spark, source, "lake_resync_from_snapshot")


@pytest.fixture(scope="module")
def expected(spark):
    """DuckDB with the tables as they should be after the repair."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.register("rebuilt_events", cdc.cdc_current_events(spark, sf_dir("odd")).toArrow())
    for table in schemas.TABLE_NAMES:
        later = f"read_parquet('{os.path.join(sf_dir('odd'), f'app_{table}_later.parquet')}')"
        columns = ", ".join(schemas.entity_columns(table))
        purged = "" if table != "events" else f"""
            UNION ALL SELECT {columns} FROM rebuilt_events
            WHERE occurred_at < TIMESTAMP '2026-05-02' AND id NOT IN (SELECT id FROM {later})"""
        con.execute(f"CREATE TABLE app_{table} AS SELECT {columns} FROM {later} {purged}")
    return con


def stored(spark, folder, table):
    return rows_of(read_table(spark, f"{folder}/current/{table}").select(*schemas.entity_columns(table)))


def test_tables_equal_the_snapshot_and_purged_events_stay(spark, repair, expected):
    for table in schemas.TABLE_NAMES:
        want = expected.sql(f"SELECT * FROM app_{table}").fetchall()
        assert_same_rows(stored(spark, repair[1], table), [tuple(map(normalize, r)) for r in want])
    purged = expected.sql("SELECT id FROM app_events WHERE occurred_at < TIMESTAMP '2026-05-02'")
    assert purged.fetchall()


def test_reports_come_from_the_repaired_tables(repair, expected):
    got = {(r[0], r[1], r[2], r[3]): r[4] for r in repair[0]}
    assert len(got) == len(repair[0])
    for table, sql, period, plan in (
            ("gold_dau", models.GOLD_DAU_SQL, "day", None),
            ("gold_weekly_active_users", models.GOLD_WEEKLY_ACTIVE_USERS_SQL, "week", "user_plan"),
            ("gold_mrr_by_plan", models.GOLD_MRR_BY_PLAN_SQL, None, "plan"),
            ("gold_monthly_churn", models.GOLD_MONTHLY_CHURN_SQL, "month", None)):
        result = expected.sql(sql)
        want = {}
        for row in result.fetchall():
            named = dict(zip(result.columns, row))
            key = (named.pop(period, None), named.pop(plan, None))
            want.update({(table, *key, m): None if v is None else float(v) for m, v in named.items()})
        assert {k: v for k, v in got.items() if k[0] == table} == pytest.approx(want, abs=1e-6)


def test_differences_are_counted_as_in_the_audit(spark, repair):
    counts = {(t, d): 0.0 for t in schemas.TABLE_NAMES for d in resync.DIFFERENCES}
    for row in cdc.cdc_replay_consistency(spark, sf_dir("odd")).collect():
        counts[row["table_name"], row["difference"]] += 1
    assert {(r[0], r[3]): r[4] for r in repair[0] if r[3] in resync.DIFFERENCES} == counts


def test_old_messages_change_nothing_and_new_ones_apply(spark, repair):
    messages = Sources(spark, sf_dir("odd")).messages
    for table in ("users", "events"):
        again = resync.current_since_repair(spark, repair[1], messages, table)
        assert sorted(r["id"] for r in again.select("id").collect()) == sorted(
            {r[0] for r in stored(spark, repair[1], table)})
    user = stored(spark, repair[1], "users")[0][0]
    partition, last = messages.where("topic LIKE '%.users'").selectExpr(
        "max(struct(partition, offset)) AS position").first()["position"]
    # A made-up delete that follows the snapshot.
    newer = spark.createDataFrame(
        [("srcdb.public.users", partition, last + 1, None,
          bytearray(b'{"op":"d","before":{"id":"%s"}}' % user.encode()), None)], schemas.MESSAGES)
    after = resync.current_since_repair(spark, repair[1], messages.union(newer), "users")
    assert {r[0] for r in stored(spark, repair[1], "users")} - {r["id"] for r in after.collect()} == {user}


def test_a_second_repair_changes_nothing(spark, repair):
    before = {t: stored(spark, repair[1], t) for t in schemas.TABLE_NAMES}
    assert_same_rows(rows_of(resync.lake_resync_from_snapshot(spark, sf_dir("odd"))), repair[0])
    for table, rows in before.items():
        assert_same_rows(stored(spark, repair[1], table), rows)
