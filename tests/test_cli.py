"""The command line finds the jobs and runs one."""

import os

from lakeshore import cli
from tests.conftest import sf_dir


def test_every_job_module_function_is_listed():
    jobs = cli.available_jobs()
    for name in ("gold_dau", "cdc_current_users", "batch_build_all", "streaming_dau",
                 "incremental_dau_refresh", "check_not_null", "user_sessions"):
        assert name in jobs
    assert "silver_events_of" not in jobs and "register_views" not in jobs


def test_runs_a_job_and_writes_its_result(spark, scratch_dir):
    out = os.path.join(scratch_dir, "dau")
    assert cli.main(["report_dau_recent", sf_dir("sf0.001"), "--param", "as_of=2026-06-30 00:00:00",
                     "--output", out]) == 0
    assert spark.read.parquet(out).columns == ["day", "dau", "events"]
    assert cli.main(["gold_mrr_by_plan", sf_dir("sf0.001"), "--show", "3"]) == 0
