"""Erasing deleted users: counts, what stays, second runs and runs that were cut off."""

import json
import os
import shutil
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lakeshore.plans import erasure
from lakeshore.plans.cdc import cdc_current_users
from lakeshore.plans.erasure import erase_deleted_users, erase_users, stores_in
from lakeshore.sources.tables import Sources
from tests import reference_cdc as ref
from tests.compare import assert_same_rows, rows_of
from tests.conftest import sf_dir


def expected_counts(source):
    """Rows per store and deleted user, from a row-by-row reading of tables and messages."""
    users, orgs, events = (ref.read_rows(source, f"app_{t}") for t in ("users", "orgs", "events"))
    newest = {}
    for m in sorted(ref.accepted(ref.read_rows(source, "cdc_messages"), "users"), key=lambda m: m["offset"]):
        newest[ref.typed(m["image"], "users")["id"]] = m["op"]
    gone = {i for i, op in newest.items() if op == "d"}
    counts = Counter()
    for store, rows, column in (("users", users, "id"), ("orgs", orgs, "owner_id"), ("events", events, "user_id")):
        counts.update((store, r[column]) for r in rows if r[column] in gone)
        for m in ref.accepted(ref.read_rows(source, "cdc_messages"), store):
            user = ref.typed(m["image"], store)[column]
            if m["op"] != "d" and user in gone:
                counts[f"{store}_changes", user] += 1
    return [(*key, n) for key, n in counts.items()]


def files(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns
            for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


@pytest.fixture
def source(scratch_dir):
    """Sample tables with made-up messages that change and delete users, and create one again."""
    folder = f"{scratch_dir}/source"
    os.makedirs(folder)
    for table in ("users", "orgs", "events", "subscriptions"):
        shutil.copy2(f"{sf_dir('sf0.01')}/app_{table}.parquet", folder)
    messages = pq.read_table(f"{sf_dir('sf0.01')}/cdc_messages.parquet")
    owners = [r["owner_id"] for r in ref.read_rows(folder, "app_orgs")[:8]]
    images = [("u", {"id": i, "email": "new@example.com", "plan": "pro"}) for i in owners[:4]]
    images += [("d", {"id": i}) for i in owners] + [("c", {"id": owners[0], "plan": "pro"})]
    made_up = [{"topic": "srcdb.public.users", "partition": 0, "offset": 10**9 + k,
                "value": json.dumps({"op": op, "before" if op == "d" else "after": image}).encode()}
               for k, (op, image) in enumerate(images)]
    more = pa.Table.from_pylist(made_up, messages.schema)
    pq.write_table(pa.concat_tables([messages, more, more]), f"{folder}/cdc_messages.parquet")
    return folder


def test_counts_and_a_second_run(spark, source, scratch_dir):
    lake = f"{scratch_dir}/lake"
    got = rows_of(erase_deleted_users(spark, source, lake_dir=lake))
    expected = expected_counts(source)
    assert {r[0] for r in expected} >= {"users", "users_changes", "events"}
    assert_same_rows(got, expected)

    src, gone = Sources(spark, source), {r[1] for r in expected}
    stored = {s.name: s.read(spark) for s in stores_in(lake)}
    for name, column in (("orgs", "owner_id"), ("events", "user_id")):
        rows = getattr(src, name)
        named = F.col(column).isin(list(gone))
        blank = [column, "props"] if name == "events" else [column]
        kept = rows.select(*[F.when(~F.coalesce(named, F.lit(False)), F.col(c)).alias(c) if c in blank else c
                             for c in rows.columns])
        assert_same_rows(rows_of(stored[name].select(*rows.columns)), rows_of(kept))
    markers = stored["users_changes"].where(F.col("id").isin(list(gone)))
    assert {(r["_op"], r["email"], r["plan"]) for r in markers.collect()} == {("d", None, None)}
    current = {r[0] for r in rows_of(cdc_current_users(spark, source).select("id"))}
    assert {r[0] for r in rows_of(stored["users"].select("id"))} == {
        r[0] for r in rows_of(src.users.select("id"))} - gone
    assert not current & gone

    before = files(f"{lake}/bronze") | files(f"{lake}/landed")
    assert rows_of(erase_deleted_users(spark, source, lake_dir=lake)) == []
    assert files(f"{lake}/bronze") | files(f"{lake}/landed") == before


@pytest.fixture
def small_lake(spark, scratch_dir):
    """A made-up lake with one deleted user, alone in the partition of one log batch."""
    users = [("gone", "g@example.com", None, "pro")] + [(f"u{i}", "u@example.com", None, "pro") for i in range(60)]
    events = [(f"e{i}", "gone" if i % 3 == 0 else f"u{i % 60}", "o", "login", None, '{"a": 1}') for i in range(90)]
    src = Sources(spark, scratch_dir)
    frames = {"users": users, "orgs": [("o", "Org", "u1")], "events": events}
    src.table = lambda name: spark.createDataFrame(frames[name], erasure.schemas.ENTITIES[name])
    erasure.write_bronze_by_user(src, scratch_dir)
    log = spark.createDataFrame(
        [("users", "u", "t", 0, 1, "gone", "new@example.com", None, "pro", None, 0),
         ("users", "d", "t", 0, 2, "gone", None, None, None, None, 1)],
        "table_name string, _op string, _kafka_topic string, _kafka_partition int, _kafka_offset long, id string, "
        "email string, signup_at timestamp_ntz, plan string, locale string, _batch_id int")
    log.write.partitionBy("_batch_id").parquet(f"{scratch_dir}/landed/changes/users")
    return scratch_dir


def test_only_partitions_of_deleted_users_change(spark, small_lake):
    before = files(f"{small_lake}/bronze")
    assert sorted(rows_of(erase_users(spark, small_lake))) == [
        ("events", "gone", 30), ("users", "gone", 1), ("users_changes", "gone", 1)]
    after = files(f"{small_lake}/bronze")
    changed = {os.path.dirname(f) for f in before.keys() ^ after.keys()}
    assert len(changed) == 2 and len({os.path.dirname(f) for f in after}) > 20
    log = rows_of(stores_in(small_lake)[3].read(spark).select("id", "_op", "email"))
    assert log == [("gone", "d", None)]


def test_a_run_that_was_cut_off_is_finished(spark, small_lake, monkeypatch):
    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(erasure, "_replace", stop)
        with pytest.raises(RuntimeError):
            erase_users(spark, small_lake)
    done = {r[:2] for r in rows_of(erase_users(spark, small_lake))}
    assert ("events", "gone") in done
    for store in stores_in(small_lake)[:3]:
        column = erasure.USER_COLUMNS[store.table]
        assert store.read(spark).where(F.col(column) == "gone").isEmpty()
