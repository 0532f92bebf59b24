import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if REPO not in sys.path:
    sys.path.insert(0, REPO)


@pytest.fixture(scope="session")
def spark():
    # Tests run on their own local session; its checkpoint folder is a fresh
    # scratch folder because no cluster setting exists here.
    scratch = tempfile.mkdtemp(prefix="logfan-test-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("logfan-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.executorEnv.PYTHONPATH", REPO)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    root = os.environ["TEST_DATA_DIR"]
    return root.rstrip("/")


@pytest.fixture(scope="session")
def sf001(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def sf0001(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="logfan-case-")


def write_raw(spark, folder, rows):
    """Write raw topic rows (topic, partition, offset, key, value, broker_ts) as a data folder."""
    from logfan.functions.schemas import RAW_SCHEMA

    spark.createDataFrame(rows, RAW_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        f"{folder}/ods_base_log.parquet"
    )
    return folder
