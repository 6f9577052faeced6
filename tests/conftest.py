import os
from contextlib import contextmanager

import pytest

from quayside import build_session
from quayside.sources.scratch import create_scratch_folder
from tests.awkward_tables import write_edge_case_tables
from tests.builders import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.warehouse.dir": str(scratch / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        # Use a large UTC offset to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Honolulu",
    }
    # Retry a failed task once, to mimic task retries on a cluster.
    session = build_session("local[*, 2]", settings)
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(scratch / "checkpoints"))
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_tasks(configure):
    """Force small inputs into many splits and partitions to simulate a large dataset."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.files.maxPartitionBytes": "2000",
        }
    )


@pytest.fixture
def own_scratch(spark, monkeypatch):
    """Provide an empty, isolated scratch directory, since other applications may share the session's."""
    root = create_scratch_folder(spark, "test")
    monkeypatch.setattr("quayside.sources.scratch.checkpoint_root", lambda _: root)
    return root


@pytest.fixture
def stop_once(monkeypatch):
    """Provide a context manager that injects a failure before (or ``after``) a call and expects the block to raise."""

    @contextmanager
    def inject_failure(target, name, after=False):
        original = getattr(target, name)

        def fail(*args, **kwargs):
            if after:
                original(*args, **kwargs)
            raise RuntimeError("stopped by the test")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(target, name, fail)
            yield

    return inject_failure


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
