import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from tests import odd_archive
from tests.support import LARGE_DATA_SETTINGS
from topicsieve.runtime.scratch import SHARED_FOLDER_SETTING
from topicsieve.runtime.session import build_session, overridden

# Tests run many tiny jobs, so the optimizing JIT compiler costs more time than it saves.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


def pytest_addoption(parser):
    parser.addoption(
        "--thorough",
        action="store_true",
        help="also repeat every query on further inputs and plans",
    )


def pytest_collection_modifyitems(config, items):
    if not config.getoption("--thorough", default=False):
        config.hook.pytest_deselected(
            items=[item for item in items if item.get_closest_marker("thorough")]
        )
        items[:] = [item for item in items if not item.get_closest_marker("thorough")]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "topicsieve-tests",
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(SHARED_FOLDER_SETTING, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def as_if_large(spark):
    """Make the library treat every table as too large to broadcast or process in a single task."""
    with overridden(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(params=["small", "large"])
def any_size(request):
    """Run a test with both the small-table and large-table query plans."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / os.environ.get("TEST_SCALE", "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, spark) -> str:
    return odd_archive.write(tmp_path_factory.mktemp("odd"), odd_archive.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, spark) -> str:
    return odd_archive.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(
    scope="session",
    params=["odd_dir", pytest.param("sample_dir", marks=pytest.mark.thorough)],
)
def data_dir(request) -> str:
    """Run a test on both the edge-case dataset and the sample dataset."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def results() -> dict[tuple, Future]:
    return {}


@pytest.fixture
def rows(request, spark, data_dir, query, results) -> list:
    """Return the collected rows of the test's `query`.

    Small queries are latency-bound, so the first test in a module runs the queries for all of the module's selected
    tests concurrently. A failing query fails only its own test.
    """
    if (query, data_dir) not in results:
        dataset = request.node.callspec.params["data_dir"]
        with ThreadPoolExecutor(5) as pool:
            for item in request.session.items:
                if item.parent is request.node.parent and "rows" in item.fixturenames:
                    item_query = item.callspec.params["query"]
                    if (
                        item.callspec.params["data_dir"] == dataset
                        and (item_query, data_dir) not in results
                    ):
                        results[item_query, data_dir] = pool.submit(
                            lambda fn: fn(spark, data_dir).collect(), item_query
                        )
    return results.pop((query, data_dir)).result()
