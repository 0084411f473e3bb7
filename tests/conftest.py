"""Shared fixtures: one local session per test run and the test-table folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from lakeforge.session import build_session


def data_root(scale: str) -> str:
    """Folder of the Parquet test tables at one scale (``sf0.01``, ``odd``...)."""
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="lakeforge-tests-")
    session = build_session(
        master="local[4]", app_name="lakeforge-tests", shuffle_partitions=4,
        conf={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
              "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
              "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return data_root("odd")


@pytest.fixture()
def scratch_dir(tmp_path) -> str:
    return str(tmp_path)
