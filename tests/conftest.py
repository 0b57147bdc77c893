"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from seesaw.operators.sequences import CHUNK_ROWS_SETTING
from seesaw.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Tuned for tiny tables and a large number of query plans and generated classes.
        "spark.buffer.pageSize": "1m",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=768m -XX:+UseParallelGC -Xmn1g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the folder containing the sample feeds for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def set_chunk_rows(spark):
    """Yield a function that sets the row count above which groups are split into chunks, for the rest of the test."""
    yield lambda num_rows: spark.conf.set(CHUNK_ROWS_SETTING, str(num_rows))
    spark.conf.unset(CHUNK_ROWS_SETTING)


@pytest.fixture(params=[10**6, 2], ids=["whole", "cut"])
def any_chunking(request, set_chunk_rows):
    """Run a test once with unsplit groups and once with groups split into small chunks."""
    set_chunk_rows(request.param)
