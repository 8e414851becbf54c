"""Change-stream analyses against brute-force readings of the same messages."""

import datetime as dt
import json

import pytest

from lakeshore.plans import cdc as jobs
from tests import reference_cdc as ref
from tests.compare import assert_same_rows, normalize, rows_of
from tests.conftest import sf_dir

FOLDERS = ["sf0.01", "odd"]


def _load(folder):
    source = sf_dir(folder)
    return source, ref.read_rows(source, "cdc_messages")


@pytest.mark.parametrize("folder", FOLDERS)
def test_users_change_log(spark, folder):
    source, msgs = _load(folder)
    log = ref.change_log(ref.read_rows(source, "app_users"), msgs, "users")
    expected = [(r["id"], r["email"], normalize(r["signup_at"]), r["plan"], r["_op"],
                 r["_rank"], r["_partition"], r["_offset"]) for r in log]
    assert_same_rows(rows_of(jobs.cdc_users_change_log(spark, source)), expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_bronze_events_union(spark, folder):
    source, msgs = _load(folder)
    base = [tuple(r[f] for f in ref.FIELDS["events"]) for r in ref.read_rows(source, "app_events")]
    changes = [tuple(r[f] for f in ref.FIELDS["events"]) for r in
               ref.change_log([], msgs, "events")]
    expected = [tuple(normalize(v) for v in r) for r in base + changes]
    assert_same_rows(rows_of(jobs.bronze_events_union(spark, source)), expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_user_plan_changes(spark, folder):
    source, msgs = _load(folder)
    keyed = ref.versions_by_key(ref.change_log(ref.read_rows(source, "app_users"), msgs, "users"))
    expected = []
    for uid, vs in keyed.items():
        for prev, cur in zip([None] + vs[:-1], vs):
            if cur["_rank"] != 1 or cur["_op"] == "d":
                continue
            old = None if prev is None or prev["_op"] == "d" else prev["plan"]
            if cur["plan"] != old:
                expected.append((uid, cur["_offset"], normalize(cur["ts"]), old, cur["plan"]))
    assert_same_rows(rows_of(jobs.user_plan_changes(spark, source)), expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_subscriptions_history(spark, folder):
    source, msgs = _load(folder)
    as_of = dt.datetime(2026, 6, 17, 12)
    keyed = ref.versions_by_key(ref.change_log(ref.read_rows(source, "app_subscriptions"), msgs, "subscriptions"))
    cols = ("org_id", "plan", "started_at", "ended_at", "mrr_usd")
    expected = []
    for sid, vs in keyed.items():
        kept = []
        for prev, cur in zip([None] + vs[:-1], vs):
            same = (prev is not None and prev["_op"] != "d" and cur["_op"] != "d"
                    and all(normalize(prev[c]) == normalize(cur[c]) for c in cols))
            if not same:
                kept.append({**cur, "from": as_of if cur["_rank"] == 0 else cur["ts"]})
        for cur, nxt in zip(kept, kept[1:] + [None]):
            if cur["_op"] == "d":
                continue
            to = None if nxt is None else nxt["from"]
            expected.append((sid, *[normalize(cur[c]) for c in cols], normalize(cur["from"]),
                             normalize(to), to is None))
    assert_same_rows(rows_of(jobs.subscriptions_history_scd2(spark, source)), expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_wau_by_plan_at_event_time(spark, folder):
    source, msgs = _load(folder)
    keyed = ref.versions_by_key(ref.change_log(ref.read_rows(source, "app_users"), msgs, "users"))
    history = {}
    for uid, vs in keyed.items():
        spans = []
        for cur, nxt in zip(vs, vs[1:] + [None]):
            start = None if cur["_rank"] == 0 else cur["ts"]
            end = None if nxt is None else nxt["ts"]
            spans.append((start, end, None if cur["_op"] == "d" else cur["plan"]))
        history[uid] = spans
    events = ref.read_rows(source, "app_events")
    events = [tuple(r[f] for f in ref.FIELDS["events"]) for r in events] + [
        tuple(r[f] for f in ref.FIELDS["events"]) for r in ref.change_log([], msgs, "events")]
    groups = {}
    for _, user, _, name, at, _ in events:
        if user is None or name is None or at is None:
            continue
        plan = None
        for start, end, p in history.get(user, []):
            if (start is None or start <= at) and (end is None or at < end):
                plan = p
        week = at.date() - dt.timedelta(days=at.weekday())
        groups.setdefault((week, plan), set()).add(user)
    expected = [(w, p, len(u)) for (w, p), u in groups.items()]
    assert_same_rows(rows_of(jobs.wau_by_plan_at_event_time(spark, source)), expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_ingest_lag_and_late_arrivals(spark, folder):
    source, msgs = _load(folder)
    lags = {}
    late = {}
    for m in ref.accepted(msgs):
        if m["ts_ms"] is not None:
            lag = round(m["timestamp"].timestamp() * 1000) - m["ts_ms"]
            lags.setdefault(m["table_name"], []).append(lag)
        if m["table_name"] == "events" and m["op"] == "c" and m["ts_ms"] is not None:
            at = ref.to_time(m["image"].get("occurred_at"))
            if at is not None:
                delay = ref.to_time(m["ts_ms"]) - at
                day = late.setdefault(at.date(), [0, 0, None])
                day[0] += 1
                day[1] += delay > dt.timedelta(hours=1)
                secs = delay // dt.timedelta(seconds=1)
                day[2] = secs if day[2] is None else max(day[2], secs)
    expected = [(t, len(v), sum(v) / len(v), max(v)) for t, v in lags.items()]
    assert_same_rows(rows_of(jobs.cdc_ingest_lag(spark, source)), [tuple(normalize(x) for x in r) for r in expected])
    expected = [(d, n, k, s) for d, (n, k, s) in late.items()]
    assert_same_rows(rows_of(jobs.late_event_arrivals(spark, source)), expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_schema_drift(spark, folder):
    source, msgs = _load(folder)
    counts = {}
    for m in ref.accepted(msgs):
        table, image = m["table_name"], m["image"]
        declared = ref.FIELDS[table]
        issues = [(k, "added") for k in image if k not in declared]
        for f in declared:
            if f not in image:
                issues.append((f, "missing"))
                continue
            v = image[f]
            if v is None:
                continue
            if f in ref.TIMES:
                ok = (isinstance(v, int) and not isinstance(v, bool)) or (isinstance(v, str) and ref.to_time(v) is not None)
            elif f == "mrr_usd":
                ok = ref.to_money(v) is not None
            else:
                ok = isinstance(v, str)
            if not ok:
                issues.append((f, "uncastable"))
        for field, issue in issues:
            counts[(table, field, issue)] = counts.get((table, field, issue), 0) + 1
    expected = [(t, f, i, n) for (t, f, i), n in counts.items()]
    assert_same_rows(rows_of(jobs.check_schema_drift(spark, source)), expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_users_as_of_offsets_and_locale(spark, folder):
    source, msgs = _load(folder)
    cutoff = dt.datetime(2026, 6, 24, 12, tzinfo=dt.timezone.utc)
    users_msgs = [m for m in msgs if m["topic"].rsplit(".", 1)[-1] == "users"]
    cut = {}
    for m in users_msgs:
        if m["timestamp"] <= cutoff:
            cut[m["partition"]] = max(cut.get(m["partition"], -1), m["offset"])
    included = [m for m in users_msgs if m["partition"] in cut and m["offset"] <= cut[m["partition"]]]
    snapshot = ref.read_rows(source, "app_users")
    expected = ref.current(snapshot, included, "users")
    assert_same_rows(rows_of(jobs.cdc_users_as_of_offsets(spark, source)),
                     [tuple(normalize(v) for v in r) for r in expected])
    locales = {}
    for m in ref.accepted(msgs, "users"):
        locales[(m["image"].get("id"), m["offset"])] = m["image"].get("locale")
    keyed = ref.versions_by_key(ref.change_log(snapshot, msgs, "users"))
    expected = []
    for uid, vs in keyed.items():
        last = vs[-1]
        if last["_op"] == "d":
            continue
        locale = None if last["_rank"] == 0 else ref.to_text(locales.get((uid, last["_offset"])))
        expected.append((uid, last["email"], normalize(last["signup_at"]), last["plan"], locale))
    assert_same_rows(rows_of(jobs.cdc_schema_evolution_users(spark, source)), expected)


def test_initial_snapshot_messages_round_trip(spark):
    source = sf_dir("odd")
    got = jobs.cdc_initial_snapshot_messages(spark, source).collect()
    counts = {t: 0 for t in ref.TABLES}
    for r in got:
        table = r.topic.rsplit(".", 1)[-1]
        counts[table] += 1
        value = json.loads(r.value)
        assert value["op"] == "r" and value["before"] is None
        assert json.loads(r.key) == {"id": value["after"]["id"]}
        assert set(value["after"]) == set(ref.FIELDS[table])
    for table in ref.TABLES:
        assert counts[table] == len(ref.read_rows(source, f"app_{table}"))
    # Decoding the emitted messages gives back the source rows.
    rows = [(r.topic, 0, i, None, bytearray(r.value.encode()), None) for i, r in enumerate(got)
            if r.topic.endswith(".users")]
    msgs = spark.createDataFrame(rows, "topic string, partition int, offset bigint, key binary, "
                                       "value binary, timestamp timestamp")
    from lakeshore.operators import cdc
    empty = spark.createDataFrame([], "id string, email string, signup_at timestamp_ntz, plan string")
    _, current = cdc.current_table(empty, msgs, "users")
    expected = [tuple(normalize(r[f]) for f in ref.FIELDS["users"]) for r in ref.read_rows(source, "app_users")]
    assert_same_rows(rows_of(current), expected)


def test_plan_at_event_time_splits_weeks_with_changes(spark):
    # Made-up users, events and change messages: u1 moves from starter to growth on a
    # Wednesday; u2 exists only from a change on Thursday; u3 is deleted; u9 is unknown.
    from lakeshore.operators import changes

    users = spark.createDataFrame(
        [("u1", "a@example.com", None, "starter"), ("u3", "c@example.com", None, "growth")],
        "id string, email string, signup_at timestamp_ntz, plan string")
    t = "srcdb.public.users"

    def msg(offset, op, image, ts):
        side = "before" if op == "d" else "after"
        body = '{"op":"%s","%s":%s,"source":{"ts_ms":%d}}' % (op, side, image, ts)
        return (t, 0, offset, None, bytearray(body.encode()), None)

    wed = int(dt.datetime(2026, 6, 17, 12, tzinfo=dt.timezone.utc).timestamp() * 1000)
    thu = int(dt.datetime(2026, 6, 18, 12, tzinfo=dt.timezone.utc).timestamp() * 1000)
    msgs = spark.createDataFrame([
        msg(0, "u", '{"id":"u1","plan":"growth"}', wed),
        msg(1, "c", '{"id":"u2","plan":"enterprise"}', thu),
        msg(2, "d", '{"id":"u3"}', wed),
    ], "topic string, partition int, offset bigint, key binary, value binary, timestamp timestamp")
    D = dt.datetime
    events = spark.createDataFrame([
        ("e1", "u1", "o", "login", D(2026, 6, 15, 9), None),
        ("e2", "u1", "o", "login", D(2026, 6, 19, 9), None),
        ("e3", "u2", "o", "login", D(2026, 6, 16, 9), None),
        ("e4", "u2", "o", "login", D(2026, 6, 19, 9), None),
        ("e5", "u3", "o", "login", D(2026, 6, 16, 9), None),
        ("e6", "u3", "o", "login", D(2026, 6, 20, 9), None),
        ("e7", "u9", "o", "login", D(2026, 6, 16, 9), None),
        ("e8", "u1", "o", "login", D(2026, 6, 8, 9), None),
    ], "id string, user_id string, org_id string, event_name string, occurred_at timestamp_ntz, props string")
    got = set(rows_of(changes.wau_by_plan_at_event_time(events, changes.plan_history(users, msgs))))
    week, before = dt.date(2026, 6, 15), dt.date(2026, 6, 8)
    assert got == {(before, "starter", 1), (week, "starter", 1), (week, "growth", 2),
                   (week, "enterprise", 1), (week, None, 3)}
