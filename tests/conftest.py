from __future__ import annotations

import os

import pytest

from fleetlens.session import build_session
from tests.support import small_limits

JAVA_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn400m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "3g",
            # Tests run thousands of tiny jobs, which the optimizing JIT compiler only slows down.
            "spark.driver.extraJavaOptions": JAVA_OPTIONS,
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.sql.shuffle.partitions": "8",
            "spark.buffer.pageSize": "1m",
            # Far from UTC, with a half-hour offset and a DST transition within the test data.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set")


@pytest.fixture(params=["whole", "split"])
def layout(request, spark):
    """Run a test twice: with defaults, then with groups over 3 rows skewed and no broadcasts."""
    if request.param == "whole":
        yield
    else:
        with small_limits(spark, task_rows=3):
            yield
