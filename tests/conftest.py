"""Shared fixtures: one local Spark session and DuckDB views over the sample tables."""

from __future__ import annotations

import os

import pytest
from comparing import data_root, open_duck

from retention.session import checkpoint_dir, get_spark

SCALE = "sf0.01"


@pytest.fixture(scope="session")
def spark():
    s = get_spark("retention-tests", master="local[4]", shuffle_partitions=4)
    s.sparkContext.setLogLevel("ERROR")
    checkpoint_dir(s)
    yield s


@pytest.fixture(scope="session")
def base() -> str:
    return os.path.join(data_root(), SCALE)


@pytest.fixture(scope="session")
def duck(base):
    con = open_duck(base)
    yield con
    con.close()
