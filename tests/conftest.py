import inspect
import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import pytest

from postsieve.session import session_builder
from tests.support import awkward
from tests.support.rows import collect_tuples, write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="awkward,sf0.01",
        help="what every job is checked on: awkward, empty, or folders in TEST_DATA_DIR, separated by commas",
    )
    parser.addoption(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )


def pytest_generate_tests(metafunc):
    if "table_set" in metafunc.fixturenames:
        table_sets = metafunc.config.getoption("--tables").split(",") + getattr(
            metafunc.module, "MORE_TABLE_SETS", []
        )
        metafunc.parametrize("table_set", list(dict.fromkeys(table_sets)))


@pytest.fixture(scope="session", autouse=True)
def spark(pytestconfig):
    # Python workers must be able to import the package and the fake clients used in tests.
    os.environ["PYTHONPATH"] = os.pathsep.join(
        filter(None, [str(Path(__file__).parents[1]), os.getenv("PYTHONPATH")])
    )
    session = (
        session_builder()
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "8g")
        # Query planning dominates on small tables, so the optimising JIT compiler costs more time than it saves.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.ui.showConsoleProgress", "false")
        # The recovery tests fail the same stage repeatedly.
        .config("spark.stage.maxConsecutiveAttempts", "100")
        # After a fetch failure Spark removes the session's only block manager, so large results must bypass it.
        .config("spark.task.maxDirectResultSize", "100m")
        # Subsequent heartbeats also fail, and by default the JVM exits on the 60th failure, ten minutes later.
        .config("spark.executor.heartbeat.maxFailures", "1000000")
        # Use an unusual session time zone to verify that days and hours are always computed in UTC.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config(
            map=dict(
                setting.split("=", 1) for setting in pytestconfig.getoption("--conf")
            )
        )
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_folder(spark, tmp_path_factory):
    """Return a function that resolves a table set name to its directory."""
    generated_dirs = {
        "awkward": write_tables(tmp_path_factory.mktemp("awkward"), **awkward.TABLES),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }
    return lambda name: generated_dirs.get(name) or os.path.join(
        os.environ["TEST_DATA_DIR"], name
    )


@pytest.fixture(scope="module")
def finished(request, spark, data_folder, tmp_path_factory):
    """Yield a function that returns the ``rows`` and ``out_dir`` for a test's ``job`` and ``table_set`` parameters.

    Query planning dominates on small tables, so all of a module's jobs run concurrently.
    """

    def run_job(job, table_set, out_dir):
        options = (
            {"out_dir": str(out_dir)}
            if "out_dir" in inspect.signature(job).parameters
            else {}
        )
        return SimpleNamespace(
            rows=collect_tuples(job(spark, data_folder(table_set), **options)),
            out_dir=out_dir,
        )

    cases = [
        (test.callspec.params["job"], test.callspec.params["table_set"])
        for test in request.session.items
        if test.module is request.module and "finished" in test.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        futures = {
            case: pool.submit(run_job, *case, tmp_path_factory.mktemp("out"))
            for case in cases
        }
        yield lambda *case: futures[case].result()
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, object]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
