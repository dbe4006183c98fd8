"""Shared fixtures. ``TEST_DATA_DIR`` points to the directory containing the sample tables."""

import os
from pathlib import Path

import pyarrow as pa
import pytest
from pyarrow import parquet
from pyspark.sql import SparkSession

from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import TABLE_SCHEMAS, arrow_table, connect, setting
from zonesift.cli import SESSION_SETTINGS
from zonesift.operators.skew import BROADCAST_ROWS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        # Allow two attempts per task so that tests can inject a failure into the first.
        "spark.master": "local[*,2]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        # Every sort and aggregate allocates at least one page, and the default size is far larger than the test tables.
        "spark.buffer.pageSize": "1m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    return (
        SparkSession.builder.appName("zonesift-tests")
        .config(map=SESSION_SETTINGS | settings)
        .getOrCreate()
    )


@pytest.fixture(scope="session")
def samples() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(spark, samples, tmp_path_factory) -> str:
    """Write the smallest sample tables plus the edge-case rows to a temporary directory and return its path."""
    tables_dir = tmp_path_factory.mktemp("tables")
    for name in TABLE_SCHEMAS:
        edge_cases = arrow_table(name, EDGE_CASE_ROWS.get(name, []))
        sample = parquet.read_table(
            samples / "sf0.001" / f"{name}.parquet", schema=edge_cases.schema
        )
        parquet.write_table(
            pa.concat_tables([sample, edge_cases]), tables_dir / f"{name}.parquet"
        )
    return str(tables_dir)


@pytest.fixture(scope="session")
def duck(data_dir):
    return connect(data_dir)


@pytest.fixture
def without_broadcast(spark):
    """Treat every table as too large to broadcast, to exercise the code path used for large datasets."""
    with setting(spark, BROADCAST_ROWS, 0):
        yield


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request):
    """Run a test once with broadcast joins enabled and once with them disabled."""
    if request.param == "shuffled":
        request.getfixturevalue("without_broadcast")
