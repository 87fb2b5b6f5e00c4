import datetime as dt
import math
import os
import tempfile

import pytest

from bonusgrid.session import local_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def medium(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = local_session(app_name="bonusgrid-tests", cores=4, shuffle_partitions=4,
                            checkpoint_dir=os.path.join(scratch, "shared"))
    yield session
    session.stop()


def normalize(value):
    """Comparable form of a cell: floats rounded, timestamps in naive UTC, lists as tuples."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def rows_of(records) -> list:
    return sorted((tuple(normalize(v) for v in r) for r in records), key=repr)


def spark_rows(df) -> list:
    return rows_of(df.collect())
