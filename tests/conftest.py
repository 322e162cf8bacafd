import os
from pathlib import Path

import pytest

from rollbook.plans.ordering import GROUP_LIMIT_SETTING
from rollbook.session import build_session
from tests.campus import generate_campus
from tests.support import Dataset


def pytest_addoption(parser):
    parser.addoption(
        "--slow", action="store_true", help="also run the tests that take minutes"
    )


def pytest_collection_modifyitems(config, items):
    if not config.getoption("slow"):
        config.hook.pytest_deselected(
            items=[item for item in items if item.get_closest_marker("slow")]
        )
        items[:] = [item for item in items if not item.get_closest_marker("slow")]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "2g",
        # Query planning dominates the runtime on small tables, so the C1 JIT compiler is sufficient.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m",
        "spark.sql.ui.retainedExecutions": "20",
        "spark.ui.retainedJobs": "50",
        "spark.ui.retainedStages": "50",
        "spark.log.level": "ERROR",
    }
    return build_session("local[*]", settings)


@pytest.fixture
def configure(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def group_limit(configure):
    """Lower the group size limit so that small test data exercises the hot-key code paths."""
    return lambda max_rows: configure({GROUP_LIMIT_SETTING: max_rows})


@pytest.fixture(scope="session")
def sample():
    """The medium-sized sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR names no sample tables")
    return Dataset(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def campus(tmp_path_factory):
    """A small random campus dataset with conflicting requests and edge-case values."""
    return Dataset.write(tmp_path_factory.mktemp("campus"), generate_campus(seed=68))


@pytest.fixture(params=["campus", pytest.param("sample", marks=pytest.mark.slow)])
def data(request):
    return request.getfixturevalue(request.param)
