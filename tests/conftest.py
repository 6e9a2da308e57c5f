import os

import pytest

from visage.session import ARROW_BATCH_BYTES, build_session


@pytest.fixture(scope="session")
def spark():
    return build_session("local[*]", 8)


@pytest.fixture(scope="session")
def test_data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def no_batch_limit(spark):
    """The session without a byte limit of its own for Arrow batches."""
    limit = spark.conf.get(ARROW_BATCH_BYTES)
    spark.conf.unset(ARROW_BATCH_BYTES)
    yield
    spark.conf.set(ARROW_BATCH_BYTES, limit)
