"""Shared fixtures: a local Spark session and the test-table folders.

``TEST_DATA_DIR`` names the folder holding sf0.001, sf0.01 and sf0.1 (and
``odd``, a small copy of the tables with nulls and repeated keys).
"""

from __future__ import annotations

import os
import sys
import tempfile
import time
from pathlib import Path

import pytest

REPO = Path(__file__).resolve().parent.parent
os.environ["TZ"] = "UTC"
time.tzset()
# Python workers import the package from the repository folder.
os.environ["PYTHONPATH"] = os.pathsep.join(p for p in [str(REPO), os.environ.get("PYTHONPATH", "")] if p)
if str(REPO) not in sys.path:
    sys.path.insert(0, str(REPO))


def data_root() -> Path | None:
    root = os.environ.get("TEST_DATA_DIR")
    return Path(root) if root else None


@pytest.fixture(scope="session")
def spark():
    from roadlens.session import build_session
    session = build_session("local[4]", app_name="roadlens-tests", shuffle_partitions=4,
                            extra={"spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_root() -> Path:
    root = data_root()
    if root is None:
        pytest.skip("TEST_DATA_DIR is not set")
    return root
