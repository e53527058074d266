"""Shared fixtures: one local Spark session and the folders of the test tables.

``TEST_DATA_DIR`` names the folder that holds the ``sf0.001``, ``sf0.01`` and ``sf0.1``
table folders and the small ``odd`` folder of dirty rows.
"""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_dir() -> str:
    folder = os.environ.get("TEST_DATA_DIR")
    if not folder:
        pytest.skip("TEST_DATA_DIR is not set")
    return folder


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="salesledger-tests-")
    session = (SparkSession.builder.master("local[4]")
               .appName("salesledger-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _same_value(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def _sort_key(row: tuple) -> tuple:
    return tuple((v is None, "" if v is None else str(v)) for v in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Compare two results as multisets of rows; floats within a small tolerance."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    left = sorted(actual, key=_sort_key)
    right = sorted(expected, key=_sort_key)
    for a, b in zip(left, right):
        assert len(a) == len(b) and all(_same_value(x, y) for x, y in zip(a, b)), (a, b)
