"""Shared fixtures for the Spark session and input directories."""

import pytest

from gridmart.runtime import create_local_relation
from tests import awkward
from tests.support import local_session, sample_folder, settings, write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return local_session(tmp_path_factory.mktemp("shared"))


@pytest.fixture
def frame(spark):
    """Build a DataFrame from a schema and rows."""
    return lambda ddl, rows: create_local_relation(spark, list(rows), ddl)


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so groups span range partition boundaries, as they do on a cluster."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("awkward"), **awkward.tables(seed=1))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Write input tables with no rows, except for the required empty file per indicator."""
    return write_inputs(
        tmp_path_factory.mktemp("empty"), indicator_files=awkward.indicator_files({})
    )
