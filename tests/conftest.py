"""Shared fixtures: one local Spark session and the test tables folder."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from podwatch.session import DEFAULT_CONF, prepare_session


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR, no default)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    builder = SparkSession.builder.master("local[4]").appName("podwatch-tests")
    for k, v in DEFAULT_CONF.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", "8")
    s = builder.getOrCreate()
    if not s.conf.get("spark.checkpoint.dir", None):
        s.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="podwatch-test-"))
    s.sparkContext.setLogLevel("ERROR")
    prepare_session(s)
    yield s


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="podwatch-case-")
