"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.made_up import build_messy_tables
from twinledger.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "8g",
            # Test jobs are too short to benefit from the optimising (C2) JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone with DST to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/Havana",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def messy(tmp_path_factory, tiny):
    """Small random tables with many nulls, duplicates and corrupt files."""
    return build_messy_tables(tmp_path_factory.mktemp("messy"), layouts_from=tiny)


@pytest.fixture(scope="module")
def pool():
    """Thread pool for submitting a module's jobs up front and concurrently, since query planning dominates small jobs."""
    with ThreadPoolExecutor(4) as executor:
        yield executor
        executor.shutdown(cancel_futures=True)
