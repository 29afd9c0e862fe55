import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from clickflow.session import configure


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="clickflow-tests-")
    s = (
        SparkSession.builder.master("local[8]")
        .appName("clickflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext._jsc.sc().getCheckpointDir().isDefined() and not s.conf.get("spark.checkpoint.dir", None):
        s.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    configure(s)
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture
def tmp_dir():
    return tempfile.mkdtemp(prefix="clickflow-")
