"""Columns found in change images, against a row-at-a-time reading of the same messages."""

import decimal
import json

import pytest

from lakeshore import schemas
from lakeshore.operators.discovery import stored_names
from lakeshore.plans import discovery
from lakeshore.session import job_folder
from lakeshore.sources.lake import read_table
from lakeshore.sources.tables import Sources
from tests import reference_cdc as ref
from tests.conftest import sf_dir


def type_of(values):
    if all(isinstance(v, bool) for v in values):
        return "boolean"
    if any(isinstance(v, bool) or not isinstance(v, (int, decimal.Decimal)) for v in values):
        return "string"
    whole = all(isinstance(v, int) and -2**63 <= v < 2**63 for v in values)
    return "bigint" if whole else "double"


def plain(value):
    return json.loads(json.dumps(value, default=float))


def expected_values(source, messages):
    out = {}
    for table in ref.TABLES:
        accepted = ref.accepted(messages, table)
        found, newest = {}, {}
        for m in accepted:
            for name, v in m["image"].items():
                if name not in ref.FIELDS[table] and v is not None:
                    found.setdefault(name, []).append(v)
            key = ref.to_text(m["image"].get("id"))
            if key is not None and (key not in newest or m["offset"] > newest[key]["offset"]):
                newest[key] = m
        for key, m in newest.items():
            for name in found if m["op"] != "d" else ():
                if m["image"].get(name) is not None:
                    out[table, key, name] = (type_of(found[name]), plain(m["image"][name]))
    return out


def found_values(rows):
    got = [((r.table_name, r.id, r.column_name), (r.column_type, json.loads(r.value)))
           for r in rows.collect()]
    assert len(dict(got)) == len(got)
    return dict(got)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_found_columns_match_a_plain_reading(spark, folder):
    source = sf_dir(folder)
    expected = expected_values(source, ref.read_rows(source, "cdc_messages"))
    assert expected
    assert found_values(discovery.cdc_discovered_columns(spark, source)) == expected


def test_new_members_become_typed_columns(spark, scratch_dir):
    # Made-up change messages whose images gain members of every kind.
    images = [
        {"id": "1", "seats": 3, "score": 1, "vip": True, "mixed": 1, "Plan": "a", "gone": "x"},
        {"id": "2", "seats": -4, "score": 2.5, "vip": False, "mixed": "one", "tags": ["a", {"b": None}]},
        {"id": "3", "seats": None, "score": None, "big": 2**63, "odd name; (x)": "é\"", "": 0},
        {"id": "1", "seats": 5, "score": 7},
        {"id": "4", "seats": 9, "only_deleted": 1.0},
    ]
    values = [(json.dumps({"op": "c", "after": i}) if i["id"] != "4" else
               json.dumps({"op": "d", "before": i})) for i in images]
    messages = [("srcdb.public.users", 0, n, None, bytearray(v.encode()), None)
                for n, v in enumerate(values)]
    spark.createDataFrame(messages, schemas.MESSAGES).write.parquet(f"{scratch_dir}/cdc_messages.parquet")
    for table in schemas.TABLE_NAMES:
        Sources(spark, sf_dir("odd")).table(table).limit(0).write.parquet(
            f"{scratch_dir}/app_{table}.parquet")
    got = found_values(discovery.cdc_discovered_columns(spark, scratch_dir))
    assert got == {
        ("users", "1", "seats"): ("bigint", 5), ("users", "1", "score"): ("double", 7),
        ("users", "2", "seats"): ("bigint", -4), ("users", "2", "score"): ("double", 2.5),
        ("users", "2", "vip"): ("boolean", False), ("users", "2", "mixed"): ("string", "one"),
        ("users", "2", "tags"): ("string", ["a", {"b": None}]),
        ("users", "3", "big"): ("double", 2**63), ("users", "3", "odd name; (x)"): ("string", "é\""),
        ("users", "3", ""): ("bigint", 0)}
    folder = job_folder(spark, scratch_dir, "cdc_discovered_columns")
    users = read_table(spark, f"{folder}/current/users")
    types = dict(users.dtypes)
    assert (types["seats"], types["score"], types["vip"], types["Plan_2"], types["only_deleted"]) == (
        "bigint", "double", "boolean", "string", "double")
    rows = {r["id"]: r for r in users.collect()}
    assert rows["1"]["seats"] == 5 and rows["1"]["gone"] is None and rows["3"]["odd name; (x)"] == "é\""
    assert rows["2"]["mixed"] == "one" and json.loads(rows["2"]["tags"]) == ["a", {"b": None}]


def test_names_that_differ_in_case_only_are_stored_apart():
    assert stored_names(["plan"], ["Plan", "PLAN", "Plan_2", ""]) == {
        "": "unnamed", "PLAN": "PLAN_2", "Plan": "Plan_3", "Plan_2": "Plan_2_2"}
