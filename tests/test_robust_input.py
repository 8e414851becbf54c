"""Input as it can arrive: folders of part files, values out of range, text after JSON."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from lakeshore.functions import json as J
from lakeshore.functions.time import millis_to_ts
from lakeshore.operators.cdc import money_member
from lakeshore.plans import pipelines, quality
from lakeshore.session import job_folder
from lakeshore.streaming import jobs
from tests.compare import assert_same_rows, rows_of
from tests.conftest import sf_dir

TABLES = ("app_users", "app_orgs", "app_events", "app_subscriptions")


@pytest.mark.parametrize("job", [jobs.streaming_upsert_subscriptions, jobs.streaming_dau])
def test_streams_read_messages_stored_as_a_folder(spark, scratch_dir, job):
    for table in TABLES:
        shutil.copy(os.path.join(sf_dir("sf0.001"), f"{table}.parquet"), scratch_dir)
    path = os.path.join(sf_dir("sf0.001"), "cdc_messages.parquet")
    spark.read.parquet(path).repartition(3).write.parquet(f"{scratch_dir}/cdc_messages.parquet")
    assert_same_rows(rows_of(job(spark, scratch_dir)), rows_of(job(spark, sf_dir("sf0.001"))))


@pytest.mark.parametrize("text, valid", [
    ('{"a":1}', True), (' [1, 2]\n', True), ("null", True), ("-1.5e3", True), ('"x"', True),
    ('{"a":1}}', False), ('{"a":1} {"b":2}', False), ("1 2", False), ("1, 2", False),
    ("1]", False), ("", False), ("tru", False), ('{"a":1,"a":2}', False)])
def test_json_must_be_one_whole_value(spark, text, valid):
    rows = spark.createDataFrame([(text,)], "t string")
    assert rows.select(J.is_valid_json(F.col("t"))).first()[0] is valid


def test_values_out_of_range_become_null(spark):
    rows = spark.createDataFrame([(9 * 10**18, '{"m": 1e20}'), (0, '{"m": 1.005}')], "ms long, j string")
    got = rows.select(millis_to_ts(F.col("ms")), money_member(J.parse(F.col("j")), "m")).collect()
    assert tuple(got[0]) == (None, None)
    assert got[1][0].year == 1970 and got[1][1] is not None


def test_gate_and_bronze_keep_all_columns(spark, scratch_dir):
    source = sf_dir("sf0.001")
    quality.quality_gate_subscriptions(spark, source)
    folder = job_folder(spark, source, "quality_gate_subscriptions")
    columns = spark.read.parquet(f"{source}/app_subscriptions.parquet").columns
    assert set(columns) <= set(quality.gate_passed_rows(spark, folder).columns)
    for table in TABLES:
        rows = spark.read.parquet(f"{source}/{table}.parquet").withColumn("region", F.lit("eu"))
        rows.write.parquet(f"{scratch_dir}/{table}.parquet")
    pipelines.bronze_snapshot_load(spark, scratch_dir)
    stored = f"{job_folder(spark, scratch_dir, 'bronze_snapshot_load')}/bronze/users"
    assert "region" in spark.read.parquet(stored).columns
