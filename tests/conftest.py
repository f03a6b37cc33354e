from __future__ import annotations

import os
from pathlib import Path

import pytest

from martwright.frames import create_literal_df
from martwright.operators.hot_keys import MIN_SLICE_SETTING
from martwright.session import settings
from martwright.sources.warehouse import Warehouse
from tests.odd_tables import write_edge_case_tables
from tests.support import create_test_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_test_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from a DDL schema string and rows."""
    return lambda schema, rows: create_literal_df(spark, list(rows), schema)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def table(warehouse):
    return warehouse.table("main", "items")


@pytest.fixture
def small_slices(spark):
    """Lower the minimum slice size so that hot keys are detected in tables of a few hundred rows."""
    with settings(spark, {MIN_SLICE_SETTING: "5"}):
        yield
