"""Shared fixtures: one local Spark session and scratch folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from telemetra.session import build_session, workspace

@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="telemetra-tests-")
    session = build_session("local[8]", "telemetra-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "8g",
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
    })
    session.sparkContext.setLogLevel("ERROR")
    # Jobs write under the configured spark.checkpoint.dir; a fresh local
    # folder is used only where none is configured.
    workspace(session)
    yield session


@pytest.fixture()
def scratch_dir():
    """A new, empty folder for one test."""
    return tempfile.mkdtemp(prefix="telemetra-test-")
