"""Shared Spark session and test data fixtures."""

import os

import pytest

from openbell.jobs import prepare
from openbell.session import get_session
from tests.support import LARGE_DATA_CONFIG, configured


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.crossJoin.enabled": "false",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(params=["small", "as_if_large"])
def either_size(spark, request):
    """Run a test with the default config, and again with multiple range partitions and no automatic broadcast joins."""
    with configured(spark, LARGE_DATA_CONFIG if request.param == "as_if_large" else {}):
        yield


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def study_dir(tmp_path_factory):
    """Return an output folder that caches the tables built from ``small_dir`` across tests."""
    return str(tmp_path_factory.mktemp("study"))


@pytest.fixture(scope="session")
def features(spark, small_dir, study_dir):
    return prepare.build_feature_table(spark, small_dir, study_dir)


@pytest.fixture(scope="session")
def text_features(spark, small_dir, study_dir):
    return prepare.build_text_feature_table(spark, small_dir, study_dir)
