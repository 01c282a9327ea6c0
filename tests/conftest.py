import inspect
import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from playmart.session import build_session
from playmart.sources.warehouse import Warehouse
from tests.awkward import write_edge_case_dataset
from tests.support import write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # The tests run thousands of tiny jobs, so the optimizing JIT is not worth its overhead.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.ui.showConsoleProgress": "false",
            "spark.stage.maxConsecutiveAttempts": "50",
            "spark.checkpoint.dir": str(spark_dir / "shared"),
            "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
            # A large UTC offset with DST exposes results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def datasets(tmp_path_factory):
    """Return dataset directories keyed by name."""
    root = os.environ["TEST_DATA_DIR"]
    return {
        "sample": f"{root}/sf0.001",
        "medium": f"{root}/sf0.01",
        "large": f"{root}/sf0.1",
        "awkward": write_edge_case_dataset(tmp_path_factory.mktemp("awkward")),
        "empty": write_dataset(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)


@pytest.fixture(scope="session")
def cluster_spark(spark):
    """Return a session that mimics large-table plans: no auto-broadcast or partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


@pytest.fixture(scope="module")
def side_by_side(request, spark, tmp_path_factory):
    """Run a module's selected tests concurrently and report each result in the usual order.

    Small Spark jobs mostly wait on planning and commits, so running several at once takes little
    longer than running one. Tests that use ``capsys`` or ``monkeypatch`` still run sequentially.
    """
    fixture_factories = {
        "warehouse": lambda: Warehouse.scratch(spark),
        "tmp_path": lambda: tmp_path_factory.mktemp("case"),
    }

    def resolve_argument(item, name):
        if hasattr(item, "callspec") and name in item.callspec.params:
            return item.callspec.params[name]
        return (
            fixture_factories[name]()
            if name in fixture_factories
            else request.getfixturevalue(name)
        )

    pool = ThreadPoolExecutor(min(8, os.cpu_count()))
    for item in request.session.items:
        param_names = inspect.signature(item.obj).parameters.keys()
        if item.module is request.module and not param_names & {
            "capsys",
            "monkeypatch",
        }:
            item.runtest = pool.submit(
                item.obj, **{n: resolve_argument(item, n) for n in param_names}
            ).result
    yield
    pool.shutdown(cancel_futures=True)
