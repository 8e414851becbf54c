"""Rows on shared keys are told apart, and only they are merged."""

import random

from pyspark.sql import functions as F

from lakeshore import schemas
from lakeshore.operators import cdc, changes, keys, resync
from tests.compare import rows_of, sort_key

STATE = "id string, user_id string, org_id string, event_name string, occurred_at timestamp_ntz, props string"


def test_only_rows_on_shared_keys_are_brought_together(spark):
    rows = spark.range(20_000).selectExpr("cast(id as string) id", "id * 2 n")
    changed = spark.range(0, 20_000, 200).selectExpr("cast(id as string) id")
    several, single = keys.split(rows, keys.hashes(changed))
    assert several.join(changed, "id").count() == 100
    assert several.count() < 200
    assert several.count() + single.count() == 20_000


def test_state_of_feed_is_the_newest_version_of_every_key(spark):
    rng = random.Random(3)
    feed = spark.createDataFrame([(None if k == 0 else f"e{k % 300}", f"u{rng.randrange(9)}", None, rng.choice(["a", None]),
                                   None, "{}") for k in range(400)], STATE)
    news = spark.createDataFrame(
        [(f"e{rng.randrange(250, 350)}", "u", "o", "b", None, None, rng.choice("cud"), 1, 0, offset)
         for offset in range(60)],
        f"{STATE}, _op string, _feed_rank int, _kafka_partition int, _kafka_offset bigint")
    values, ties = cdc.value_columns("events"), cdc.tie_columns("events")
    log = cdc.snapshot_rows(cdc.base_rows(feed, "events"), "events").select(*news.columns)
    for found, whole in ((cdc.state_of_feed(feed, news, "events"), log.unionByName(news)),
                         (cdc.state_of_feed(feed, None, "events"), log)):
        expected = cdc.latest_state(whole, values, ties)
        assert found.columns == expected.columns and found.columns[0] == schemas.KEY
        assert sorted(rows_of(found), key=sort_key) == sorted(rows_of(expected), key=sort_key)


def test_only_events_that_differ_are_compared_column_by_column(spark):
    rebuilt = spark.createDataFrame(
        [(f"e{k}", "u", None, "a", None, "{}") for k in range(3000)] + [("swapped", "x", None, "a", None, "{}")], STATE)
    later = spark.createDataFrame(
        [(f"e{k}", "u", None, "b" if k == 7 else "a", None, "{}") for k in range(1, 3001)]
        + [("swapped", None, "x", "a", None, "{}")], STATE)
    assert changes._differing(rebuilt, later, "events").count() == 4
    found = changes.replay_differences(rebuilt, later, "events").select("id", "difference", "changed_columns")
    assert sorted(rows_of(found)) == [("e0", "only_rebuilt", ()), ("e3000", "only_later", ()),
                                      ("e7", "changed", ("event_name",)),
                                      ("swapped", "changed", ("user_id", "org_id"))]


def test_purged_events_stay_unless_the_snapshot_has_them(spark):
    rows = ", ".join(f"('e{k}', timestamp_ntz'2026-0{4 + k % 2}-03')" for k in range(40))
    current = spark.sql(f"SELECT id, 'u' user_id, 'o' org_id, 'a' event_name, occurred_at, '' props "
                        f"FROM VALUES {rows} AS t(id, occurred_at)")
    snapshot = current.where("id IN ('e2', 'e5')").withColumn("user_id", F.lit("new"))
    got = rows_of(resync.repaired_table(current, snapshot, "events", "2026-05-02 00:00:00").select("id", "user_id"))
    assert sorted(got) == sorted([("e2", "new"), ("e5", "new")] + [(f"e{k}", "u") for k in range(0, 40, 2) if k != 2])
