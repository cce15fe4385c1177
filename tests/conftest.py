"""Shared fixtures: one local Spark session and the stored test tables.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01`` and
``sf0.1``; the small dirty copy of the tables, ``odd``, lies beside them.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from firewx.session import local_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = local_session("firewx-tests", cores=4, shuffle_partitions=8)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="firewx-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(DATA_ROOT, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = os.path.join(DATA_ROOT, "odd")
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(DATA_ROOT.rstrip("/")), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


@pytest.fixture(params=["sf0.001", "odd"], scope="session")
def data_dir(request, small_dir, odd_dir) -> str:
    return small_dir if request.param == "sf0.001" else odd_dir
