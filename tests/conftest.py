import os
import tempfile
from datetime import datetime, timedelta

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="tickwise-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tickwise-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", work)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="tickwise-scratch-")


T0 = datetime(2024, 1, 2, 9, 0)


def hours(i: int) -> datetime:
    return T0 + timedelta(hours=i)
