"""Shared fixtures: one local Spark session and the test-table folder.

The folder holding sf0.001, sf0.01 and sf0.1 comes from the environment
variable TEST_DATA_DIR; tests that need it are skipped when it is unset.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(__file__))


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("docsync-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="docsync-tests-"))
    from docsync.session import apply_recommended_conf

    apply_recommended_conf(session)
    yield session


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


@pytest.fixture()
def work(spark):
    """A fresh folder under the checkpoint root for one test."""
    from docsync.session import new_work_dir

    return new_work_dir(spark, "test")


def entries_df(spark, rows):
    """An entries DataFrame from (seq, id, content) tuples."""
    from docsync import schemas

    full = [(s, i, c, "add", None) for s, i, c in rows]
    return spark.createDataFrame(full, schemas.ENTRIES)
