import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from lakeshore.session import prepare


def data_root() -> str:
    # Folder that holds sf0.001, sf0.01, sf0.1 and odd; required, no default.
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="lakeshore-tests-")
    builder = (SparkSession.builder.master("local[4]")
               .appName("lakeshore-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(scratch + "/checkpoints")
    session.conf.set("spark.lakeshore.warehouse", scratch + "/warehouse")
    prepare(session)
    yield session


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="lakeshore-case-")
