"""Current state does not depend on arrival order or redelivery: random made-up change
messages, shuffled and partly repeated, give the row-by-row reference's result."""

import json
import random

import pytest

from lakeshore.operators import cdc
from tests import reference_cdc as ref
from tests.compare import assert_same_rows, rows_of


def _random_messages(seed: int):
    rng = random.Random(seed)
    msgs = []
    for offset in range(80):
        uid = f"u{rng.randrange(0, 10)}"
        op = rng.choice(["c", "u", "u", "d", "r"])
        plan = rng.choice(["starter", "growth", None])
        image = {"id": uid} if op == "d" else {"id": uid, "email": f"{uid}@example.com", "plan": plan,
                                                "signup_at": 1781000000000 + offset}
        envelope = {"op": op, ("before" if op == "d" else "after"): image, "source": {"ts_ms": 1781000000000}}
        if rng.random() < 0.2:
            envelope = {"schema": {}, "payload": envelope}
        msgs.append({"topic": "srcdb.public.users", "partition": int(uid[1:]) % 3, "offset": offset,
                     "key": None, "value": json.dumps(envelope).encode(), "timestamp": None})
    return msgs


@pytest.mark.parametrize("seed", range(4))
def test_state_ignores_order_and_copies(spark, seed):
    msgs = _random_messages(seed)
    snapshot = [{"id": f"u{i}", "email": f"u{i}@old.example.com", "signup_at": None, "plan": "starter"}
                for i in range(0, 10, 2)]
    expected = ref.current(snapshot, msgs, "users")
    rng = random.Random(seed + 100)
    delivered = msgs + rng.sample(msgs, 20)
    rng.shuffle(delivered)
    frame = spark.createDataFrame(
        [(m["topic"], m["partition"], m["offset"], None, bytearray(m["value"]), None) for m in delivered],
        "topic string, partition int, offset bigint, key binary, value binary, timestamp timestamp")
    users = spark.createDataFrame([(r["id"], r["email"], r["signup_at"], r["plan"]) for r in snapshot],
                                  "id string, email string, signup_at timestamp_ntz, plan string")
    _, current = cdc.current_table(users, frame.repartition(7), "users")
    assert_same_rows(rows_of(current), expected)
