import os
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import awkward_data
from tests.support import create_local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    return create_local_session(tmp_path_factory.mktemp("scratch"))


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> Path:
    return awkward_data.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> Path:
    return awkward_data.write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def side_by_side(request) -> Iterator[Callable]:
    """Run parametrized test cases in a thread pool, since one small query leaves most cores idle.

    ``side_by_side(request, check)`` submits ``check(**parameters)`` for every selected case of the
    test, then returns the current case's result or re-raises its exception.
    """
    pool, futures = ThreadPoolExecutor(6), {}

    def get_result(test_request: pytest.FixtureRequest, check: Callable) -> object:
        if test_request.node not in futures:
            for item in request.session.items:
                if item.function is test_request.function:
                    futures[item] = pool.submit(check, **item.callspec.params)
        return futures[test_request.node].result()

    yield get_result
    pool.shutdown(cancel_futures=True)
