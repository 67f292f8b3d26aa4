import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def _builder():
    return (
        SparkSession.builder.master("local[4]")
        .appName("vecrec-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
    )


@pytest.fixture(scope="session")
def spark():
    session = _builder().getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        # Tests run on one machine; give the session a private shared folder.
        session.stop()
        folder = tempfile.mkdtemp(prefix="vecrec-tests-")
        session = _builder().config("spark.checkpoint.dir", folder).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows copy of the tables")
    return path
