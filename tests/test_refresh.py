"""Incremental refresh: every table equals a rebuild after every batch, wherever a run stops."""

import os

import pytest
from pyspark.sql import functions as F

from lakeshore import DEFAULT_AS_OF, schemas
from lakeshore.operators import cdc, gold, silver
from lakeshore.session import job_folder
from lakeshore.sources import layers
from lakeshore.sources.layers import PART, LayeredTables
from lakeshore.sources.tables import Sources
from lakeshore.streaming import refresh
from lakeshore.streaming.refresh import LakeRefresh, lake_incremental_refresh, week_part
from tests.compare import assert_same_rows, rows_of
from tests.conftest import sf_dir
from tests.test_streaming import split_messages


def rebuilt(src, messages):
    """All tables from the snapshot and the given messages, in full."""
    current = {t: cdc.current_table(src.table(t), messages, t)[1] for t in schemas.TABLE_NAMES}
    events = silver.silver_user_events(current["events"], current["users"], current["orgs"])
    subscriptions = silver.silver_subscriptions(current["subscriptions"], current["orgs"], DEFAULT_AS_OF)
    return current | {
        "silver_user_events": events, "silver_subscriptions": subscriptions,
        "gold_dau": gold.gold_dau(events), "gold_weekly_active_users": gold.gold_weekly_active_users(events),
        "gold_mrr_by_plan": gold.gold_mrr_by_plan(subscriptions),
        "gold_monthly_churn": gold.gold_monthly_churn(subscriptions)}


def stored(lake, table, columns):
    rows = lake.current(table) if table in schemas.TABLE_NAMES else lake.tables.read(table)
    return rows_of(rows.select(*columns))


def small_source(spark, folder, users=40):
    """The rows and messages of a few users, their orgs and subscriptions."""
    src = Sources(spark, sf_dir("odd"))
    some = [r[0] for r in src.users.orderBy("id").limit(users).select("id").collect()]
    events = src.events.where(F.col("user_id").isin(some) | F.col("user_id").isNull())
    orgs = [r[0] for r in events.select("org_id").distinct().collect() if r[0]]
    tables = {"app_users": src.users.where(F.col("id").isin(some)), "app_events": events,
              "app_orgs": src.orgs.where(F.col("id").isin(orgs)),
              "app_subscriptions": src.subscriptions.where(F.col("org_id").isin(orgs)),
              "cdc_messages": src.messages.where(F.pmod(F.crc32("value"), F.lit(4)) == 0)}
    for name, rows in tables.items():
        rows.coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_weeks_start_on_monday():
    assert [week_part(day) for day in (-4, -3, 3, 4, refresh.UNDATED)] == [-10, -3, -3, 4, refresh.UNDATED]


@pytest.fixture
def source(spark, scratch_dir):
    return small_source(spark, scratch_dir)


def test_every_table_equals_a_rebuild_after_every_batch(spark, scratch_dir):
    src = Sources(spark, sf_dir("odd"))
    lake = LakeRefresh(spark, src, f"{scratch_dir}/lake")
    batch_of = F.pmod(F.unix_millis("timestamp"), F.lit(2))
    for batch in range(2):
        lake(src.messages.where(batch_of == batch), batch)
        for table, expected in rebuilt(src, src.messages.where(batch_of <= batch)).items():
            assert_same_rows(stored(lake, table, expected.columns), rows_of(expected))


def test_a_run_that_stops_anywhere_is_continued(spark, source, scratch_dir, monkeypatch):
    src = Sources(spark, source)
    parts = [src.messages.where(F.pmod("offset", F.lit(2)) == k) for k in range(2)]
    writes, limit = [0], [0]

    def cut(write):
        def run(*args, **kwargs):
            writes[0] += 1
            if writes[0] == limit[0]:
                raise RuntimeError("stopped")
            return write(*args, **kwargs)
        return run

    monkeypatch.setattr(layers, "write_table", cut(layers.write_table))
    monkeypatch.setattr(refresh, "write_table", cut(refresh.write_table))
    monkeypatch.setattr(layers.VersionedTable, "write", cut(layers.VersionedTable.write))
    stops = 0
    while True:
        writes[0] = 0
        limit[0] += 6
        try:
            lake = LakeRefresh(spark, src, f"{scratch_dir}/lake")
            for batch, messages in enumerate(parts):
                lake(messages, batch)
            break
        except RuntimeError:
            stops += 1
    assert stops > 3
    for name, expected in rebuilt(src, src.messages).items():
        assert_same_rows(stored(lake, name, expected.columns), rows_of(expected))


def test_a_batch_writes_only_what_it_touches(spark, source, scratch_dir):
    src = Sources(spark, source)
    lake = LakeRefresh(spark, src, f"{scratch_dir}/lake")
    event = lake.tables.read("silver_user_events").where("event_day IS NOT NULL").orderBy("event_id").first()
    # A made-up delete of one event.
    value = f'{{"before": {{"id": "{event["event_id"]}"}}, "after": null, "op": "d"}}'
    delete = spark.createDataFrame([("srcdb.public.events", 0, 10**9, None, value.encode(), None)],
                                   schemas.MESSAGES)
    lake(delete, 0)
    new = {name: set(found[-1].parts) for name, found in lake.tables.layers.items() if len(found) > 1}
    day = event[PART]
    assert new == {"events": {day}, "silver_user_events": {day}, "gold_dau": {day},
                   "gold_weekly_active_users": {week_part(day)}}


def test_stream_in_batches_and_reruns(spark, scratch_dir):
    source, folder = sf_dir("sf0.01"), os.path.join(scratch_dir, "messages")
    split_messages(source, folder, 2)
    for _ in range(2):
        got = rows_of(lake_incremental_refresh(spark, source, files_per_batch=1, messages_dir=folder))
        src = Sources(spark, source)
        days = rebuilt(src, src.messages)["gold_dau"]
        expected = [("gold_dau", day, None, name, float(value)) for day, *values in rows_of(days)
                    for name, value in zip(("dau", "events"), values)]
        assert_same_rows([row for row in got if row[0] == "gold_dau"], expected)
        assert {row[0] for row in got} == {"gold_dau", "gold_weekly_active_users", "gold_mrr_by_plan",
                                           "gold_monthly_churn"}
    tables = LayeredTables(spark, job_folder(spark, folder, "lake_incremental_refresh") + "/tables")
    assert tables.version == 2


def test_layers_stay_few_and_small(spark, scratch_dir):
    tables = LayeredTables(spark, scratch_dir)
    expected = {part: 0 for part in range(50)}
    tables.create("t", spark.createDataFrame(list(expected.items()), f"{PART} int, value int"))
    tables.commit(0)
    for version in range(1, 18):
        parts = {version % 50, version * 7 % 50}
        expected |= {part: version for part in parts}
        tables.replace("t", spark.createDataFrame([(p, version) for p in parts], f"{PART} int, value int"),
                       parts, version)
        tables.commit(version)
        assert len(tables.layers["t"]) <= 2 + version.bit_length()
    again = LayeredTables(spark, scratch_dir)
    assert dict(rows_of(again.read("t"))) == expected
    assert dict(rows_of(again.read("t", {7, 49}))) == {k: expected[k] for k in (7, 49)}
