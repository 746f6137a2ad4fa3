import os

import pytest

from tests.support import ExpectedResults
from tests.tiny_chain import write_tiny_chain
from tillcast.plans.workspace import Workspace
from tillcast.session import build_session
from tillcast.sources import files
from tillcast.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tillcast-tests", "local[4]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample(data_root):
    """A realistic retail chain dataset with about 500 series."""
    return ExpectedResults(f"{data_root}/sf0.01")


@pytest.fixture(scope="session")
def tiny(tmp_path_factory):
    """A dataset of a few series in which nearly every row is an edge case."""
    return ExpectedResults(write_tiny_chain(tmp_path_factory.mktemp("tiny")))


@pytest.fixture(scope="session", params=["tiny", "sample"])
def chain(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data(spark, tiny):
    return Workspace(spark, tiny.folder)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def expire(monkeypatch):
    """Simulate retention with a function that hides the given tables' expired paths and returns all hidden paths."""
    hidden_paths = set()
    original_list_names = files.list_names

    def list_visible_names(spark, folder):
        return [
            name
            for name in original_list_names(spark, folder)
            if f"{folder}/{name}" not in hidden_paths
        ]

    def hide_expired_paths(*tables):
        hidden_paths.update(path for table in tables for path in table.expired_paths())
        return hidden_paths

    monkeypatch.setattr(files, "list_names", list_visible_names)
    return hide_expired_paths
