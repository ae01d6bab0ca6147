"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os

import pytest

from tests.support import awkward
from tests.support.session import start_session, using_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory.mktemp("shared"))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a realistic sample dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write a small edge-case dataset of nulls, duplicates, ties and boundary points, and return its path."""
    return awkward.write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward.generate_tables()
    )


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request, spark):
    """Run a test once with broadcast joins and once with the salted joins used for large lookup tables."""
    salted_join_conf = {
        "spark.hailgrid.broadcastBytes": "0",
        "spark.hailgrid.minPairsPerTask": "10",
    }
    with using_settings(spark, salted_join_conf if request.param == "salted" else {}):
        yield
