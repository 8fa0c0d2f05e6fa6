import os
from pathlib import Path

import pytest

from tallyroute import Warehouse, build_session
from tallyroute.runtime import temporary_settings
from tallyroute.warehouse.tables import Table
from tests.awkward_data import write_edge_case_export
from tests.building import write_export

# Make a few hundred rows exercise the large-data code paths: salted joins and groups split across partitions.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone with daylight saving time, which must never affect results."""
    settings = {
        "spark.driver.memory": "4g",
        "spark.buffer.pageSize": "2m",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_if_large(spark):
    with temporary_settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_edge_case_export(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def unreadable_cursors(tmp_path_factory) -> str:
    return write_edge_case_export(
        tmp_path_factory.mktemp("unreadable-cursors"), seed=1, with_cursors=False
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_export(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def export(tmp_path):
    """Return a factory that writes the given tables as a flat export and returns its directory."""
    return lambda **tables: write_export(
        tmp_path / f"export-{len(list(tmp_path.iterdir()))}", **tables
    )


@pytest.fixture
def warehouse_of(spark, export):
    """Return a factory that creates a writable warehouse seeded with the given tables."""
    return lambda **tables: Warehouse.scratch(spark, copy_of=export(**tables))


@pytest.fixture
def stop_at(monkeypatch):
    """Arms a simulated stop, once, just before or just after the next write to a table is published."""
    original_publish = Table._publish

    def inject_failure(spec, *, published: bool) -> None:
        def failing_publish(table, manifest):
            if table.spec is not spec:
                return original_publish(table, manifest)
            monkeypatch.setattr(Table, "_publish", original_publish)
            if published:
                original_publish(table, manifest)
            raise InterruptedError("simulated stop")

        monkeypatch.setattr(Table, "_publish", failing_publish)

    return inject_failure
