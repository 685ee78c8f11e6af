"""Fixtures for a shared Spark session and deliberately dirty input tables."""

from collections.abc import Callable, Iterator
from functools import partial

import pytest
from pyspark.sql import DataFrame, SparkSession

from tallyloom.session import build_session
from tallyloom.sources.tables import small_table
from tests.costs import get_shuffle_columns
from tests.support import get_input_data_dir, write_dirty_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def rough(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of medium-scale tables with nulls, non-finite numbers, duplicate rows and skewed keys."""
    return write_dirty_tables(
        get_input_data_dir("sf0.01"), tmp_path_factory.mktemp("rough")
    )


@pytest.fixture(scope="session")
def table(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from rows and a schema."""
    return partial(small_table, spark)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Yield a Spark config setter and restore the original values after the test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure: Callable[[str, str], None]) -> None:
    """Disable AQE partition coalescing so small shuffles span multiple partitions, as on a cluster."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def shuffled(
    spark: SparkSession,
    configure: Callable[[str, str], None],
    monkeypatch: pytest.MonkeyPatch,
) -> list[set]:
    """Capture the columns of every shuffle feeding a write or checkpoint, with automatic broadcast joins disabled."""
    shuffle_columns = []
    df_class = type(spark.range(0))
    write = df_class.write.fget
    checkpoint = df_class.checkpoint
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(
        df_class,
        "write",
        property(
            lambda df: shuffle_columns.extend(get_shuffle_columns(df)) or write(df)
        ),
    )
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: shuffle_columns.extend(get_shuffle_columns(df)) or checkpoint(df),
    )
    return shuffle_columns
