"""Change-message jobs against a brute-force reading of the same messages, plus small
hand-made cases."""

import pytest
from pyspark.sql import functions as F

from lakeshore.operators import cdc
from lakeshore.plans import cdc as jobs
from tests import reference_cdc as ref
from tests.compare import assert_same_rows, normalize, rows_of
from tests.conftest import sf_dir

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_rejects_match_reference(spark, folder):
    source = sf_dir(folder)
    expected = ref.rejects(ref.read_rows(source, "cdc_messages"))
    assert_same_rows(rows_of(jobs.cdc_rejects(spark, source)), expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_decode_matches_reference(spark, folder):
    source = sf_dir(folder)
    msgs = ref.read_rows(source, "cdc_messages")
    expected = [(m["table_name"], m["op"], m["topic"], m["partition"], m["offset"],
                 ref.to_text(m["image"].get("id")),
                 None if m["ts_ms"] is None else normalize(ref.to_time(m["ts_ms"])))
                for m in ref.accepted(msgs)]
    got = jobs.cdc_decode_messages(spark, source).drop("image")
    assert_same_rows(rows_of(got), expected)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("table", ["users", "orgs", "subscriptions", "events"])
def test_current_tables_match_reference(spark, folder, table):
    source = sf_dir(folder)
    job = getattr(jobs, f"cdc_current_{table}")
    expected = ref.current(ref.read_rows(source, f"app_{table}"), ref.read_rows(source, "cdc_messages"), table)
    assert_same_rows(rows_of(job(spark, source)), [tuple(normalize(v) for v in r) for r in expected])


@pytest.mark.parametrize("folder", FOLDERS)
def test_batched_upserts_equal_current_orgs(spark, folder):
    source = sf_dir(folder)
    for batches in (1, 3):
        got = rows_of(jobs.cdc_upsert_orgs_batches(spark, source, batches=batches))
        assert_same_rows(got, rows_of(jobs.cdc_current_orgs(spark, source)))


def _messages(spark, rows):
    # Made-up change messages for the test: (topic, partition, offset, value text).
    data = [(t, p, o, None, None if v is None else bytearray(v.encode()), None) for t, p, o, v in rows]
    return spark.createDataFrame(data, "topic string, partition int, offset bigint, key binary, "
                                       "value binary, timestamp timestamp")


def test_envelope_rules(spark):
    t = "srcdb.public.users"
    msgs = _messages(spark, [
        (t, 0, 0, '{"payload":{"op":"c","after":{"id":"1"}}}'),
        (t, 0, 1, '{"op":"u","after":{"id":"1"}}'),
        (t, 0, 2, '{"op":"d","before":{"id":"1"},"after":null}'),
        (t, 0, 3, '{"op":"c","after":{}}'),
        (t, 0, 4, None),
        (t, 0, 5, ''),
        (t, 0, 6, '{bad'),
        (t, 0, 7, '{"op":"t"}'),
        (t, 0, 8, '{"op":"c","after":[1]}'),
        (t, 0, 9, '{"op":"d","before":null}'),
        (t, 0, 10, '[1]'),
        (t, 0, 11, '{"payload":null,"op":"c","after":{"id":"1"}}'),
        (t, 0, 12, '{"op":"c","op":"u","after":{}}'),
        ("srcdb.public.audit_log", 0, 0, '{bad'),
        (t, 0, 1, '{"op":"u","after":{"id":"1"}}'),
    ])
    reasons = {r.offset: r.reason for r in cdc.rejects(msgs).collect()}
    assert reasons == {4: "empty", 5: "empty", 6: "bad_json", 7: "bad_op", 8: "bad_image",
                       9: "bad_image", 10: "not_object", 11: "bad_payload", 12: "bad_json"}
    decoded = {r._kafka_offset: (r._op, r.id) for r in cdc.decode_messages(msgs).collect()}
    assert decoded == {0: ("c", "1"), 1: ("u", "1"), 2: ("d", "1"), 3: ("c", None)}


def test_replay_order_and_deletes(spark):
    # Made-up users snapshot and change messages: late update, delete then re-create,
    # redelivered copy, and a key-only delete.
    users = spark.createDataFrame(
        [("u1", "u1@example.com", None, "starter"), ("u2", "u2@example.com", None, "growth"),
         ("u3", "u3@example.com", None, "enterprise")],
        "id string, email string, signup_at timestamp_ntz, plan string")
    t = "srcdb.public.users"

    def img(op, uid, plan, before=False):
        image = '{"id":"%s","plan":%s}' % (uid, "null" if plan is None else '"%s"' % plan)
        side = "before" if before else "after"
        return '{"op":"%s","%s":%s,"source":{"ts_ms":1704067200123}}' % (op, side, image)

    msgs = _messages(spark, [
        (t, 0, 0, img("r", "u1", "starter")),
        (t, 0, 2, img("u", "u1", "enterprise")),
        (t, 0, 1, img("u", "u1", "growth")),
        (t, 0, 3, '{"op":"d","before":{"id":"u2"}}'),
        (t, 0, 4, '{"op":"d","before":{"id":"u3"}}'),
        (t, 0, 5, img("c", "u3", "starter")),
        (t, 0, 6, img("c", "u4", "growth")),
        (t, 0, 6, img("c", "u4", "growth")),
    ])
    _, current = cdc.current_table(users, msgs, "users")
    assert sorted((r.id, r.plan) for r in current.collect()) == [
        ("u1", "enterprise"), ("u3", "starter"), ("u4", "growth")]
    early = msgs.where(F.col("offset") <= 3)
    _, current = cdc.current_table(users, early, "users")
    assert sorted((r.id, r.plan) for r in current.collect()) == [("u1", "enterprise"), ("u3", "enterprise")]
    assert cdc.change_log(users, msgs, "users").count() == 10
