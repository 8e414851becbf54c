"""Landed offsets as ranges, and landing on a cadence."""

import os
import random
import shutil
import time

from lakeshore.streaming import land
from lakeshore.streaming.land import Lander, land_changes, merge_ranges, offset_ranges, read_landed
from lakeshore.streaming.source import message_stream
from lakeshore.sources.tables import Sources
from tests.compare import assert_same_rows, rows_of
from tests.conftest import sf_dir
from tests.test_streaming import _decoded_keys, split_messages


def test_ranges_hold_exactly_the_offsets(spark, monkeypatch):
    monkeypatch.setattr(land, "OFFSET_BLOCK", 8)
    rng = random.Random(1)
    seen, ranges = set(), None
    for _ in range(3):
        batch = {(rng.choice("ab"), rng.randrange(2), rng.randrange(60)) for _ in range(50)}
        seen |= batch
        new = offset_ranges(spark.createDataFrame(sorted(batch), "topic string, partition int, offset long"))
        ranges = merge_ranges(new if ranges is None else ranges.unionByName(new))
    found = rows_of(ranges)
    assert sorted((t, p, o) for t, p, low, high in found for o in range(low, high + 1)) == sorted(seen)
    starts = [(t, p, o) for t, p, o in seen if (t, p, o - 1) not in seen]
    assert len(found) == len(starts)


def test_copies_are_dropped_without_reading_earlier_batches(spark, scratch_dir):
    messages = Sources(spark, sf_dir("odd")).messages
    lander = Lander(scratch_dir)
    lander(messages.where("offset % 3 != 0"), 0)
    first = rows_of(read_landed(spark, scratch_dir))
    for table in os.listdir(f"{scratch_dir}/changes"):
        shutil.rmtree(f"{scratch_dir}/changes/{table}/_batch_id=0")
    # Newer and older offsets than before, with copies of all that have landed.
    lander(messages, 1)
    assert_same_rows(first + rows_of(read_landed(spark, scratch_dir)), _decoded_keys(spark, sf_dir("odd")))


def test_landing_keeps_running_on_a_cadence(spark, scratch_dir):
    source, live = sf_dir("odd"), f"{scratch_dir}/live"
    first, second = split_messages(source, f"{scratch_dir}/all", 2)
    os.makedirs(live)
    shutil.copy2(first, live)
    query = land_changes(message_stream(spark, live), f"{scratch_dir}/landed", f"{scratch_dir}/_checkpoint",
                         processing_time="1 second")
    try:
        for arriving in (None, second):
            if arriving:
                shutil.copy2(arriving, live)
            done = 1 if arriving is None else 2
            until = time.time() + 120
            while len(os.listdir(f"{scratch_dir}/_checkpoint/commits")
                      if os.path.exists(f"{scratch_dir}/_checkpoint/commits") else []) < 2 * done:
                assert query.isActive and time.time() < until
                time.sleep(0.2)
    finally:
        query.stop()
    assert_same_rows(rows_of(read_landed(spark, f"{scratch_dir}/landed")), _decoded_keys(spark, source))
