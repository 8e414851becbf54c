"""Where jobs write, and the settings every job applies."""

import os
from unittest.mock import Mock

import pytest

from lakeshore import session


def test_warehouse_setting_wins_and_job_folders_are_distinct(spark):
    root = spark.conf.get(session.WAREHOUSE_CONF)
    assert session.warehouse_root(spark) == root.rstrip("/")
    a = session.job_folder(spark, "/data/one", "gold_dau")
    b = session.job_folder(spark, "/data/two", "gold_dau")
    c = session.job_folder(spark, "/data/one/", "gold_mrr_by_plan")
    assert len({a, b, c}) == 3
    assert a.startswith(root) and session.LAYOUT_VERSION in a
    assert session.job_folder(spark, "/data/one/", "gold_dau") == a
    assert session.job_folder(spark, "hdfs:///data/one", "x") != session.job_folder(spark, "/data/one", "x")


def test_checkpoint_dir_is_used_when_no_warehouse_is_set(spark):
    saved = spark.conf.get(session.WAREHOUSE_CONF)
    try:
        spark.conf.unset(session.WAREHOUSE_CONF)
        checkpoint = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
        assert checkpoint
        assert session.warehouse_root(spark) == checkpoint.rstrip("/") + "/lakeshore"
    finally:
        spark.conf.set(session.WAREHOUSE_CONF, saved)


def test_a_cluster_needs_a_shared_folder():
    def cluster(warehouse, master="spark://host:7077"):
        made_up = Mock()
        made_up.conf.get = lambda key, default=None: warehouse if key == "spark.sql.warehouse.dir" else default
        made_up.sparkContext.master = master
        made_up.sparkContext.getCheckpointDir.return_value = None
        return made_up

    default = "file:" + os.path.abspath("spark-warehouse")
    with pytest.raises(ValueError, match="share"):
        session.warehouse_root(cluster(default))
    assert session.warehouse_root(cluster("file:/mnt/shared")) == "file:/mnt/shared/lakeshore"
    assert session.warehouse_root(cluster(default, "local[4]")) == default + "/lakeshore"


def test_prepare_pins_utc_and_adaptive_execution(spark):
    session.prepare(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
