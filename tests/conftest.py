"""Shared fixtures for the Spark session and test datasets."""

import os
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.odd_rows import write_with_empty_adverts, write_with_edge_case_rows
from worklens.operators.joins import BROADCAST_LIMIT_SETTING
from worklens.session import session_defaults

_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC -Xmn512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Provide a local session that retries failed tasks once and rejects implicit cross joins."""
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "3g")
        # The JVM's optimising JIT compiler costs more than it saves on thousands of short queries.
        .config("spark.driver.extraJavaOptions", _FAST_STARTUP_JVM_OPTIONS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.crossJoin.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def table(spark) -> Callable[..., DataFrame]:
    """Return a factory that builds a small DataFrame from a schema and rows."""

    def create_dataframe(
        schema: str | StructType, rows: Sequence[Sequence]
    ) -> DataFrame:
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
        )

    return create_dataframe


@pytest.fixture(scope="session")
def test_data() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_tables(test_data) -> str:
    return str(test_data / "sf0.001")


@pytest.fixture(scope="session")
def odd_tables(test_data, tmp_path_factory) -> str:
    """Return a directory of sample tables with edge-case rows added."""
    return write_with_edge_case_rows(
        test_data / "sf0.01", tmp_path_factory.mktemp("odd")
    )


@pytest.fixture(scope="session")
def empty_tables(test_data, tmp_path_factory) -> str:
    """Return a directory of sample tables with no adverts."""
    return write_with_empty_adverts(
        test_data / "sf0.001", tmp_path_factory.mktemp("empty")
    )


@pytest.fixture
def no_broadcast(spark) -> Iterator[None]:
    """Disable broadcast joins by treating every lookup table as too large."""
    broadcast_config = {
        BROADCAST_LIMIT_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_defaults(spark, broadcast_config):
        yield


@pytest.fixture(params=["broadcast", "shuffle"])
def either_route(request) -> None:
    """Run a test once with broadcast joins and once with shuffle joins."""
    if request.param == "shuffle":
        request.getfixturevalue("no_broadcast")
