"""Shared Spark session and input data fixtures, plus a hook to run test cases concurrently."""

import inspect
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from lapsewatch.session import build_session
from tests.hostile import generate_edge_case_tables
from tests.support import InputFolders, write_tables

MAX_CONCURRENT_CASES = 8
_FUTURE_KEY = pytest.StashKey[Future]()


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    """Run all cases of a `side_by_side` test concurrently, since each mostly waits for Spark.

    All cases start with the first and share its fixtures, which must be module or session scoped.
    """
    if not pyfuncitem.get_closest_marker("side_by_side"):
        return None
    if _FUTURE_KEY not in pyfuncitem.stash:
        test_func = pyfuncitem.obj
        arg_names = inspect.signature(test_func).parameters
        with ThreadPoolExecutor(MAX_CONCURRENT_CASES) as pool:
            for case in (
                item for item in pyfuncitem.session.items if item.obj is test_func
            ):
                arg_values = pyfuncitem.funcargs | case.callspec.params
                case.stash[_FUTURE_KEY] = pool.submit(
                    test_func, *(arg_values[name] for name in arg_names)
                )
    pyfuncitem.stash[_FUTURE_KEY].result()
    return True


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "lapsewatch-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Test inputs are too small to benefit from the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.sql.codegen.cache.maxEntries": "3000",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def inputs(tmp_path_factory):
    """Return input directories by dataset: three provided sizes, edge cases, and empty tables."""
    return InputFolders(
        hostile=write_tables(
            tmp_path_factory.mktemp("hostile"), **generate_edge_case_tables()
        ),
        empty=write_tables(tmp_path_factory.mktemp("empty")),
    )
