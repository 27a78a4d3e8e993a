"""Shared fixtures: one local Spark session and the folders of test tables."""

from __future__ import annotations

import tempfile

import pytest

from ratelens.session import build_session
from table_checks import tables_dir


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="ratelens-tests-")
    session = build_session(
        "ratelens-tests", master="local[*]", shuffle_partitions=8,
        extra={"spark.checkpoint.dir": scratch})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return tables_dir("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return tables_dir("odd")
