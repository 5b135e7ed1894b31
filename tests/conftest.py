from __future__ import annotations

import os
import threading
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from quoteyard.filesystem import Folder
from quoteyard.operators import ordered
from quoteyard.session import build_session
from quoteyard.sources.data_folder import DataFolder
from quoteyard.sources.warehouse import Warehouse
from tests.rough_data import write_dirty_dataset
from tests.support import Stopped

# Stay below Spark's limit of four attempts per stage.
LOSSES = 3


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory) -> SparkSession:
    """Create a local session that retries failed tasks like a cluster.

    The session time zone observes daylight saving time, which must not affect any result.
    """
    session = build_session(
        "local[*,4]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def rough_dir(data_dir, tmp_path_factory) -> str:
    return str(write_dirty_dataset(data_dir, tmp_path_factory.mktemp("rough")))


@pytest.fixture
def inbox(tmp_path) -> Path:
    """Create an empty landing directory for a test's input data."""
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def source(spark, inbox) -> DataFolder:
    return DataFolder(spark, inbox)


@pytest.fixture
def target(spark, tmp_path, source) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse", seed=source)


@pytest.fixture
def configure(spark):
    """Override Spark config values for the duration of a test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def large_groups(monkeypatch, configure):
    """Treat every group as too large for a single window, and disable partition coalescing."""
    monkeypatch.setattr(ordered, "has_large_group", lambda df, key: True)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.fixture
def stop_before(monkeypatch):
    """Make the next write to the named table or topic fail just before it commits."""
    targets_to_fail = set()
    original_publish = Folder.publish

    def publish_or_fail(folder: Folder, draft: str, name: str) -> None:
        if Path(folder.path).name in targets_to_fail:
            targets_to_fail.remove(Path(folder.path).name)
            raise Stopped(folder.path)
        original_publish(folder, draft, name)

    monkeypatch.setattr(Folder, "publish", publish_or_fail)
    return targets_to_fail.add


@pytest.fixture
def losses(spark):
    """Simulate losing all shuffle output up to ``LOSSES`` times, each during a running job."""
    scala_context = spark.sparkContext._jsc.sc()
    stop_event = threading.Event()
    affected_stages = []
    host = scala_context.env().blockManager().blockManagerId().host()

    def inject_shuffle_losses():
        while len(affected_stages) < LOSSES and not stop_event.wait(0.02):
            if stage_ids := spark.sparkContext.statusTracker().getActiveStageIds():
                scala_context.dagScheduler().workerRemoved(
                    "worker", host, "made up by a test"
                )
                affected_stages.append(stage_ids)
                stop_event.wait(0.5)

    thread = threading.Thread(target=inject_shuffle_losses)
    thread.start()
    yield affected_stages
    stop_event.set()
    thread.join()
