"""Streaming jobs: restarts, replayed batches and agreement with the batch jobs."""

import os
import shutil

import pyarrow.parquet as pq
import pytest

from lakeshore.operators import gold
from lakeshore.plans import cdc as batch_cdc
from lakeshore.session import job_folder
from lakeshore.streaming import jobs
from tests import reference_cdc as ref
from tests.compare import assert_same_rows, normalize, rows_of
from tests.conftest import sf_dir


def split_messages(source: str, folder: str, parts: int) -> list[str]:
    """Write the messages as `parts` files in broker-time order, oldest file first."""
    table = pq.read_table(os.path.join(source, "cdc_messages.parquet")).sort_by("timestamp")
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))
        paths.append(path)
    return paths


def _decoded_keys(spark, source):
    return rows_of(batch_cdc.cdc_decode_messages(spark, source).select(
        "table_name", "_op", "_kafka_topic", "_kafka_partition", "_kafka_offset", "id"))


def test_landing_survives_restart_and_replay(spark, scratch_dir):
    source = sf_dir("sf0.01")
    parts = split_messages(source, os.path.join(scratch_dir, "all"), 4)
    live = os.path.join(scratch_dir, "live")
    os.makedirs(live)
    for p in parts[:2]:
        shutil.copy2(p, live)
    first = rows_of(jobs.cdc_land_changes(spark, source, files_per_batch=1, messages_dir=live))
    assert 0 < len(first) < len(_decoded_keys(spark, source))
    for p in parts[2:]:
        shutil.copy2(p, live)
    jobs.cdc_land_changes(spark, source, files_per_batch=1, messages_dir=live)
    # Forget the last commit, as if the process died after writing the batch: the
    # restart replays that batch into the same folder.
    commits = os.path.join(job_folder(spark, live, "cdc_land_changes"), "_checkpoint", "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    landed = rows_of(jobs.cdc_land_changes(spark, source, files_per_batch=1, messages_dir=live))
    assert_same_rows(landed, _decoded_keys(spark, source))


def test_landing_in_one_batch_equals_decoding(spark):
    source = sf_dir("odd")
    assert_same_rows(rows_of(jobs.cdc_land_changes(spark, source)), _decoded_keys(spark, source))


@pytest.mark.parametrize("parts", [1, 4])
def test_streaming_upserts_equal_current_subscriptions(spark, scratch_dir, parts):
    source = sf_dir("sf0.01")
    folder = os.path.join(scratch_dir, "msgs")
    split_messages(source, folder, parts)
    got = rows_of(jobs.streaming_upsert_subscriptions(spark, source, files_per_batch=1, messages_dir=folder))
    assert_same_rows(got, rows_of(batch_cdc.cdc_current_subscriptions(spark, source)))


@pytest.mark.parametrize("parts", [1, 4])
def test_streaming_mrr_equals_mrr_of_current_subscriptions(spark, scratch_dir, parts):
    source = sf_dir("sf0.01")
    folder = os.path.join(scratch_dir, "msgs")
    split_messages(source, folder, parts)
    got = rows_of(jobs.streaming_mrr_by_plan(spark, source, files_per_batch=1, messages_dir=folder))
    expected = rows_of(gold.gold_mrr_by_plan(batch_cdc.cdc_current_subscriptions(spark, source)))
    assert_same_rows(got, expected)


def _expected_dau(source):
    days = {}
    for m in ref.accepted(ref.read_rows(source, "cdc_messages"), "events"):
        if m["op"] not in ("c", "r"):
            continue
        row = ref.typed(m["image"], "events")
        if row["user_id"] is None or row["event_name"] is None or row["occurred_at"] is None:
            continue
        users, n = days.get(row["occurred_at"].date(), (set(), 0))
        users.add(row["user_id"])
        days[row["occurred_at"].date()] = (users, n + 1)
    return [(normalize(d), len(u), n) for d, (u, n) in days.items()]


@pytest.mark.parametrize("parts", [1, 4])
def test_streaming_dau_matches_messages(spark, scratch_dir, parts):
    source = sf_dir("sf0.01")
    folder = os.path.join(scratch_dir, "msgs")
    split_messages(source, folder, parts)
    got = rows_of(jobs.streaming_dau(spark, source, files_per_batch=1, messages_dir=folder))
    assert_same_rows(got, _expected_dau(source))


def test_streaming_dau_emits_closed_days_once(spark, scratch_dir):
    source = sf_dir("sf0.01")
    folder = os.path.join(scratch_dir, "msgs")
    split_messages(source, folder, 4)
    final = {r[0]: r for r in rows_of(jobs.streaming_dau(spark, source, files_per_batch=1, messages_dir=folder))}
    closed = os.path.join(job_folder(spark, folder, "streaming_dau"), "daily_closed")
    emitted = rows_of(spark.read.parquet(closed).select("day", "dau", "events"))
    assert len(emitted) == len({r[0] for r in emitted}) > 0
    for row in emitted:
        assert final[row[0]] == row


def _forget_last_commit(checkpoint: str) -> None:
    """Drop the newest commit, as if the process died after the batch wrote its output."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


@pytest.mark.parametrize("name", ["streaming_dau", "streaming_upsert_subscriptions", "streaming_mrr_by_plan"])
def test_restart_and_replay_give_the_same_result(spark, scratch_dir, name):
    source = sf_dir("sf0.01")
    parts = split_messages(source, os.path.join(scratch_dir, "all"), 4)
    live = os.path.join(scratch_dir, "live")
    os.makedirs(live)
    job = getattr(jobs, name)
    for p in parts[:2]:
        shutil.copy2(p, live)
    job(spark, source, files_per_batch=1, messages_dir=live)
    for p in parts[2:]:
        shutil.copy2(p, live)
    job(spark, source, files_per_batch=1, messages_dir=live)
    _forget_last_commit(os.path.join(job_folder(spark, live, name), "_checkpoint"))
    got = rows_of(job(spark, source, files_per_batch=1, messages_dir=live))
    if name == "streaming_dau":
        expected = _expected_dau(source)
    elif name == "streaming_upsert_subscriptions":
        expected = rows_of(batch_cdc.cdc_current_subscriptions(spark, source))
    else:
        expected = rows_of(gold.gold_mrr_by_plan(batch_cdc.cdc_current_subscriptions(spark, source)))
    assert_same_rows(got, expected)
