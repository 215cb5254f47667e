"""Tests for KeyedTable upserts."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import create_df, sort_rows, collect_sorted_rows
from tillhouse.incremental.keyed_table import KeyedTable


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), ("name",), max_folders=2)


def upsert(table, batch, changes):
    changes_df = create_df(table.spark, changes.items(), "name string, total int")
    table.upsert(changes_df, batch, delete=F.col("total") < 0)


def test_read_reflects_upserts_and_deletes_across_snapshots(table):
    batches = [
        {"a": 1, None: 2},
        {None: None, "b": 3},
        {"a": -1},
        {"b": -1},
        {"a": 5},
        {},
    ]
    expected = {}
    for batch, changes in enumerate(batches):
        upsert(table, batch, changes)
        expected.update({name: (name, total, batch) for name, total in changes.items()})
        assert collect_sorted_rows(table.read()) == sort_rows(
            row for row in expected.values() if row[1] != -1
        )
    active_dirs = {str(directory) for directory in Path(table.path).iterdir()}
    active_dirs -= set(table.superseded_folders())
    assert {Path(directory).name.lstrip("0") for directory in active_dirs} == {
        "4-snapshot",
        "5-changes",
    }


def test_upsert_allows_retry_of_latest_batch_only(table):
    for batch, total in [(0, 1), (1, 2), (1, 2)]:
        upsert(table, batch, {"a": total})
    assert collect_sorted_rows(table.read()) == [("a", 2, 1)]
    with pytest.raises(ValueError, match="past batch 0"):
        upsert(table, 0, {"a": 9})


def test_uncommitted_batch_is_ignored(spark, table):
    upsert(table, 0, {"a": 1})
    spark.range(1).write.parquet(f"{table.path}/0000000001-changes")
    assert (table.next_batch(), collect_sorted_rows(table.read())) == (1, [("a", 1, 0)])
    upsert(table, 1, {"a": 2})
    assert collect_sorted_rows(table.read()) == [("a", 2, 1)]


def test_failed_retry_preserves_committed_batch(spark, table):
    for batch, total in enumerate([1, 2]):
        upsert(table, batch, {"a": total})
    failing_df = spark.range(1).selectExpr(
        "'a' AS name", "int(raise_error('disk full')) AS total"
    )
    with pytest.raises(Exception, match="disk full"):
        table.upsert(failing_df, 1)
    assert (table.next_batch(), collect_sorted_rows(table.read())) == (2, [("a", 2, 1)])
