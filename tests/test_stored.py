"""Tests that StoredTable versions are atomic across upserts, replays, failures and compaction."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal
from tickmark.sources import stored
from tickmark.sources.stored import DELETED, StoredTable

INITIAL_ROWS = [("a", 1), ("a", 2), ("b", 3), (None, 4)]


@pytest.fixture
def table(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), ["key"])
    table.replace(spark.createDataFrame(INITIAL_ROWS, "key string, value int"))
    return table


def upsert(table, *rows, number=None):
    schema = f"key string, value int, {DELETED} boolean"
    table.upsert(table.spark.createDataFrame(list(rows), schema), number)


def test_latest_upsert_replaces_all_rows_for_key(table):
    upsert(table, ("a", 5, False), ("b", 0, True), ("c", 6, False))
    upsert(table, ("b", 7, False), ("c", 0, True), ("unknown", 0, True))
    assert_rows_equal(table.read(), [("a", 5), ("b", 7), (None, 4)])


def test_batch_replay_is_idempotent(table):
    for _ in range(2):
        upsert(table, ("c", 6, False), number=1)
    assert_rows_equal(table.read(), [*INITIAL_ROWS, ("c", 6)])


def test_failed_write_preserves_previous_version(table):
    with pytest.raises(PySparkException, match="disk full"):
        table.replace(
            table.read().withColumn("value", F.raise_error("disk full").cast("int"))
        )
    assert_rows_equal(table.read(), INITIAL_ROWS)
    table.replace(table.read().filter("value > 2"))
    assert_rows_equal(table.read(), INITIAL_ROWS[2:])


def test_compaction_merges_changes_into_one_version(table, monkeypatch):
    monkeypatch.setattr(stored, "COMPACT_AFTER_VERSIONS", 2)
    for row in [("a", 0, True), ("c", 6, False)]:
        upsert(table, row)
        table.compact_if_due()
    upsert(table, ("c", 6, False), number=2)
    upsert(table, ("d", 7, False))
    assert [version[:2] for version in table.versions()] == [(2, True), (3, False)]
    assert_rows_equal(table.read(), [("b", 3), (None, 4), ("c", 6), ("d", 7)])
