import os
import tempfile

import pytest
from pyspark import SparkConf

from stockroom.session import build_session


@pytest.fixture(scope="session")
def spark():
    # The session's own checkpoint folder holds; tests bring one only where it is unset.
    folder = None if SparkConf().contains("spark.checkpoint.dir") else tempfile.mkdtemp(prefix="stockroom-tests-")
    session = build_session(
        "stockroom-tests", master="local[4]", checkpoint_dir=folder,
        conf={"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def tmp_dir():
    return tempfile.mkdtemp(prefix="stockroom-run-")
