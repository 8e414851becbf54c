"""A brute-force, row-at-a-time reading of the change messages, used to check the Spark
jobs. Slow by design and only for small sample tables."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import os

import duckdb

TABLES = ("users", "orgs", "events", "subscriptions")
FIELDS = {
    "users": ("id", "email", "signup_at", "plan"),
    "orgs": ("id", "name", "owner_id"),
    "events": ("id", "user_id", "org_id", "event_name", "occurred_at", "props"),
    "subscriptions": ("id", "org_id", "plan", "started_at", "ended_at", "mrr_usd"),
}
TIMES = {"signup_at", "occurred_at", "started_at", "ended_at"}
EPOCH = dt.datetime(1970, 1, 1)


class DuplicateKey(ValueError):
    pass


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise DuplicateKey()
    return dict(pairs)


def load(raw: str):
    return json.loads(raw, object_pairs_hook=_pairs, parse_float=decimal.Decimal)


def read_rows(source_dir: str, name: str) -> list[dict]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    rel = con.sql(f"SELECT * FROM read_parquet('{os.path.join(source_dir, name + '.parquet')}')")
    cols = rel.columns
    return [dict(zip(cols, r)) for r in rel.fetchall()]


def classify(msg: dict):
    """(reason, op, image, envelope) of one message; reason None when accepted."""
    value = msg["value"]
    if value is None or len(value) == 0:
        return "empty", None, None, None
    try:
        obj = load(bytes(value).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return "bad_json", None, None, None
    if not isinstance(obj, dict):
        return "not_object", None, None, None
    env = obj
    if "payload" in obj:
        if not isinstance(obj["payload"], dict):
            return "bad_payload", None, None, None
        env = obj["payload"]
    op = env.get("op")
    if not isinstance(op, str) or op not in ("c", "u", "r", "d"):
        return "bad_op", None, None, None
    image = env.get("before" if op == "d" else "after")
    if not isinstance(image, dict):
        return "bad_image", op, None, None
    return None, op, image, env


def table_messages(messages: list[dict]) -> list[dict]:
    seen = {}
    for m in messages:
        table = m["topic"].rsplit(".", 1)[-1]
        if table in TABLES:
            seen.setdefault((m["topic"], m["partition"], m["offset"]), m)
    return list(seen.values())


def to_time(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        return EPOCH + dt.timedelta(milliseconds=v)
    if isinstance(v, str):
        try:
            t = dt.datetime.fromisoformat(v)
        except ValueError:
            return None
        if t.tzinfo is not None:
            t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return t
    return None


def to_money(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, decimal.Decimal)):
        d = decimal.Decimal(v)
    elif isinstance(v, str):
        try:
            d = decimal.Decimal(v.strip())
        except decimal.InvalidOperation:
            return None
        if not d.is_finite():
            return None
    else:
        return None
    return float(d.quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP))


def to_text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def typed(image: dict, table: str) -> dict:
    out = {}
    for f in FIELDS[table]:
        v = image.get(f)
        if f in TIMES:
            out[f] = to_time(v)
        elif f == "mrr_usd":
            out[f] = to_money(v)
        else:
            out[f] = to_text(v)
    return out


def accepted(messages: list[dict], table: str | None = None) -> list[dict]:
    out = []
    for m in table_messages(messages):
        reason, op, image, env = classify(m)
        t = m["topic"].rsplit(".", 1)[-1]
        if reason is None and (table is None or t == table):
            src = env.get("source")
            ts_ms = src.get("ts_ms") if isinstance(src, dict) else None
            out.append({**m, "table_name": t, "op": op, "image": image, "ts_ms": ts_ms})
    return out


def rejects(messages: list[dict]) -> list[tuple]:
    out = []
    for m in table_messages(messages):
        reason = classify(m)[0]
        if reason is not None:
            out.append((m["topic"], m["partition"], m["offset"], reason))
    return out


def current(snapshot: list[dict], messages: list[dict], table: str) -> list[tuple]:
    versions: dict[str, list] = {}
    fields = FIELDS[table]
    base = snapshot
    if table == "events":
        base = [r for r in snapshot if any(r[f] is not None for f in fields[1:])]
        best = {}
        for r in base:
            key = tuple((r[f] is not None, r[f]) for f in ("occurred_at", "event_name", "props", "user_id", "org_id"))
            if r["id"] not in best or key > best[r["id"]][0]:
                best[r["id"]] = (key, r)
        base = [r for _, r in best.values()]
    for r in base:
        versions.setdefault(r["id"], []).append(((0, -1), None, {f: r[f] for f in fields}))
    for m in accepted(messages, table):
        row = typed(m["image"], table)
        if row["id"] is None:
            continue
        versions.setdefault(row["id"], []).append(((1, m["offset"]), m["op"], row))
    out = []
    for key, vs in versions.items():
        _, op, row = max(vs, key=lambda v: v[0])
        if op != "d":
            out.append(tuple(row[f] for f in fields))
    return out


def change_log(snapshot: list[dict], messages: list[dict], table: str) -> list[dict]:
    """Snapshot rows (rank 0) and typed accepted change rows (rank 1)."""
    fields = FIELDS[table]
    out = [{**{f: r[f] for f in fields}, "_op": None, "_rank": 0, "_partition": None, "_offset": None,
            "ts": None} for r in snapshot]
    for m in accepted(messages, table):
        row = typed(m["image"], table)
        if m["op"] == "d":
            row = {f: (row[f] if f == "id" else None) for f in fields}
        ts = None if m["ts_ms"] is None else to_time(m["ts_ms"])
        out.append({**row, "_op": m["op"], "_rank": 1, "_partition": m["partition"],
                    "_offset": m["offset"], "ts": ts})
    return out


def versions_by_key(log: list[dict]) -> dict[str, list[dict]]:
    keyed: dict[str, list[dict]] = {}
    for r in log:
        if r["id"] is not None:
            keyed.setdefault(r["id"], []).append(r)
    for vs in keyed.values():
        vs.sort(key=lambda r: (r["_rank"], -1 if r["_offset"] is None else r["_offset"]))
    return keyed
