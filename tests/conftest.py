"""Shared fixtures for Spark sessions and input directories."""

from contextlib import contextmanager

import pytest

from tests.odd_tables import write_edge_case_tables
from tests.support import data_dir
from traitforge.operators import skew
from traitforge.session import build_session
from traitforge.sources import folders, store


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        # Disable the JVM's C2 JIT compiler, whose overhead is not worth it on tiny tables.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "1m",
        # Every stage allocates a full broadcast block, and fitting a model runs thousands of stages.
        "spark.broadcast.blockSize": "64k",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.getbasetemp() / "shared"),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="module")
def strained(spark):
    """Yield a session that simulates large inputs: multiple partitions, skew, no auto-broadcast."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "HOT_ABOVE", 2)
        patch.setattr(skew, "MAX_HOT_KEYS", 3)
        yield session


@pytest.fixture(scope="session")
def wants_slow(request):
    """Return whether any slow test is selected, so fixtures can skip training unused models."""
    return any(item.get_closest_marker("slow") for item in request.session.items)


@pytest.fixture(scope="session")
def small_dir():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def stop_at_commit():
    """Inject a failure after a result version is fully written but before its commit marker is."""

    @contextmanager
    def inject_commit_failure(result_name, version):
        def write_or_fail(spark, path, text):
            if path.endswith(f"/{result_name}/v{version:05d}/{store.COMPLETE}"):
                raise InterruptedError("stopped on purpose")
            folders.write_text(spark, path, text)

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            Exception, match="on purpose"
        ):
            patch.setattr(store, "write_text", write_or_fail)
            yield

    return inject_commit_failure
