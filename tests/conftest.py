"""Shared fixtures. ``TEST_DATA_DIR`` names the folder that holds sf0.001, sf0.01 and sf0.1."""

import os
import pickle

import pytest
from pyspark import RDD

from riskframe.session import build_session
from tests.rough import write_dirty_copy


def data_folder(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g"}
    session = build_session("riskframe-tests", "local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def tiny_data():
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def small_data():
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_data():
    return data_folder("sf0.1")


@pytest.fixture
def session_setting(spark):
    """Yield a function that sets a Spark config for the duration of the test."""
    changed_keys = []
    yield lambda key, value: changed_keys.append(key) or spark.conf.set(key, value)
    for key in changed_keys:
        spark.conf.unset(key)


@pytest.fixture
def fetched_sizes(spark, monkeypatch):
    """Record the pickled size in bytes of every result collected to the driver during the test."""
    sizes, dataframe_cls = [], type(spark.range(0))

    def with_size_tracking(collect_fn):
        def wrapper(source):
            result = collect_fn(source)
            sizes.append(len(pickle.dumps(result)))
            return result

        return wrapper

    for cls, method_name in (
        (RDD, "collect"),
        (dataframe_cls, "collect"),
        (dataframe_cls, "toArrow"),
    ):
        monkeypatch.setattr(
            cls, method_name, with_size_tracking(getattr(cls, method_name))
        )
    return sizes


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small shuffles span several tasks, as large ones do."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(scope="session")
def rough_data(tiny_data, tmp_path_factory):
    """Return the path to a copy of the smallest dataset, modified by ``inject_dirty_data``."""
    folder = tmp_path_factory.mktemp("rough")
    write_dirty_copy(tiny_data, folder)
    return str(folder)
