from __future__ import annotations

import pytest

from stepgate import Warehouse
from stepgate.operators import ordered
from stepgate.session import create_local_session
from stepgate.sources import storage
from stepgate.sources.files import stream_folder
from tests import hostile_tables
from tests.support import data_dir, frame


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # A time zone with daylight saving time exposes wall-clock arithmetic that depends on the session time zone.
    settings = {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = create_local_session(task_attempts=2, **settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def lake(spark) -> Warehouse:
    return Warehouse.sandbox(spark, "lake")


@pytest.fixture
def land(spark, tmp_path):
    """Return a function that writes each list of rows as one file and returns a stream reading one file per batch."""

    def write_and_stream(*batches, columns="id INT, v INT", feed=""):
        folder = tmp_path / feed
        folder.mkdir(exist_ok=True)
        for rows in batches:
            frame(spark, columns, rows).coalesce(1).write.mode("append").parquet(
                str(folder)
            )
        return stream_folder(spark, str(folder), columns, maxFilesPerTrigger=1)

    return write_and_stream


@pytest.fixture
def small_slices(monkeypatch):
    """Lower the minimum slice size so that hot keys are split even in small test tables."""
    monkeypatch.setattr(ordered, "MIN_SLICE_ROWS", 5)


@pytest.fixture
def checkpoints_in(spark, monkeypatch):
    """Return a function that redirects the shared folder, for one test, to a path the test can inspect."""

    def set_shared_folder(folder):
        monkeypatch.setattr(storage, "shared_folder", lambda _: str(folder))
        return spark

    return set_shared_folder


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory) -> str:
    return hostile_tables.write(tmp_path_factory.mktemp("hostile"), seed=1)


@pytest.fixture(scope="session", params=["sf0.01", "hostile", "empty"])
def tables(request, tmp_path_factory) -> str:
    """Return a folder of input tables, parametrized over realistic, edge-case and empty datasets."""
    if request.param == "hostile":
        return request.getfixturevalue("hostile_dir")
    if request.param == "empty":
        return hostile_tables.write(tmp_path_factory.mktemp("empty"), seed=1, size=0)
    return data_dir(request.param)
