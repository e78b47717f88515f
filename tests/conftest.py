import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import tables
from tickmark import session
from tickmark.operators import flows, joins

JAVA_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        # Thousands of tiny Spark jobs gain nothing from the JVM's optimizing compiler.
        .config("spark.driver.extraJavaOptions", JAVA_OPTIONS)
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        # Results must be in UTC regardless of session time zone, so test with an unusual offset.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .getOrCreate()
    )
    spark_session.sparkContext.setLogLevel("OFF")
    session.set_defaults(spark_session, session.DEFAULTS)
    yield spark_session
    spark_session.stop()


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_books(tmp_path_factory):
    return tables.write_tables(
        tmp_path_factory.mktemp("odd"), tables.generate_dirty_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_books(tmp_path_factory):
    return tables.write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(tables.SCHEMAS, [])
    )


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Lower all size thresholds so that small inputs exercise the large-scale code paths."""
    monkeypatch.setattr(joins, "HOT_GROUP_ROWS", 20)
    monkeypatch.setattr(joins, "BLOCK_ROWS", 3)
    monkeypatch.setattr(flows, "SMALL_JOURNAL_LINES", 4)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session.defaults(spark, settings):
        yield
