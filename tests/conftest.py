"""Shared fixtures: a local Spark session and the test-data folders."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("forecast-panel-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="forecast-panel-ckpt-"))
    yield session


def _norm(v):
    if v is None:
        return "\x00null"
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        v = round(v, 9)
        return f"{v:.9g}" if v != 0 else "0"
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return str(v)


def normalized_rows(rows) -> list[tuple]:
    """Rows as sorted tuples of comparable text, floats to nine significant digits."""
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(actual, expected, context=""):
    a, e = normalized_rows(actual), normalized_rows(expected)
    if a != e:
        sa, se = set(a), set(e)
        only_a = sorted(sa - se)[:5]
        only_e = sorted(se - sa)[:5]
        raise AssertionError(
            f"{context}: {len(a)} rows vs {len(e)} expected; "
            f"only in result {only_a}; only in expected {only_e}"
        )
