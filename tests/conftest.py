import os

import pytest

from leadrank.models.boosting import Boosting
from leadrank.models.catalogue import FINAL_MODEL, LEARNERS
from leadrank.models.datasets import Dataset
from leadrank.session import build_session
from leadrank.sources.scratch import SHARED_FOLDER_SETTING
from tests import tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(SHARED_FOLDER_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


def _sample_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    return _sample_data_path("sf0.01")


def _write_temp_dataset(tmp_path_factory, write_tables) -> str:
    folder = tmp_path_factory.mktemp(write_tables.__name__.removeprefix("write_"))
    write_tables(folder)
    return str(folder)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return _write_temp_dataset(tmp_path_factory, tables.write_odd_tables)


@pytest.fixture(scope="session")
def degenerate_dir(tmp_path_factory) -> str:
    return _write_temp_dataset(tmp_path_factory, tables.write_degenerate_tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return _write_temp_dataset(tmp_path_factory, tables.write_empty_tables)


@pytest.fixture(scope="session")
def odd_dataset(spark, odd_dir) -> Dataset:
    return Dataset.read(spark, odd_dir)


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def quick_final_model(monkeypatch) -> None:
    """Replace the final model with a small ensemble, for tests of the logic around training."""
    monkeypatch.setitem(LEARNERS, FINAL_MODEL, Boosting(iterations=4, max_depth=3))


@pytest.fixture
def results_of(monkeypatch):
    """Spy on a module's function and record its return values for the duration of a test."""

    def spy_on(module, name: str) -> list:
        results, original = [], getattr(module, name)

        def wrapper(*args):
            results.append(original(*args))
            return results[-1]

        monkeypatch.setattr(module, name, wrapper)
        return results

    return spy_on


@pytest.fixture
def setting(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.unset(key)
        if value is not None:
            spark.conf.set(key, value)


@pytest.fixture
def unmerged_partitions(setting) -> None:
    """Disable AQE coalescing so small tables keep multiple shuffle partitions, like large ones."""
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
