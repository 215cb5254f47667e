"""Check that each deterministic query matches its SQL definition and has a scalable physical plan."""

import re
from importlib import resources

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import (
    FORCE_SHUFFLE_CONF,
    assert_results_equal,
    get_physical_plan,
    run_sql,
)
from tillhouse.cli import QUERIES
from tillhouse.definitions import sql_definition

PACKAGES = {name: query.__module__.split(".")[1] for name, query in QUERIES.items()}
QUERIES_WITH_SQL = [
    name
    for name, package in PACKAGES.items()
    if (resources.files(f"tillhouse.{package}") / "sql" / f"{name}.sql").is_file()
]

UNSCALABLE_OPERATOR_PATTERN = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|EvalPython"
)
SINGLE_PARTITION_SORT_PATTERN = re.compile(
    r"Sort \[.*\n.*Exchange SinglePartition.*ENSURE_REQUIREMENTS"
)

# The only single-partition sort is over segments, of which there are at most 125.
SINGLE_PARTITION_SORT_ALLOWLIST = {"segment_share"}


@pytest.fixture(scope="module")
def spread_out(spark):
    session = spark.newSession()
    for key, value in FORCE_SHUFFLE_CONF.items():
        session.conf.set(key, value)
    return session


@pytest.fixture
def written(monkeypatch):
    """Capture every DataFrame the test writes, including temporary tables."""
    written_dfs = []
    original_init = DataFrameWriter.__init__

    def capture_write(writer, df):
        written_dfs.append(df)
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_write)
    return written_dfs


def check(query_name, session, data_dir, expect_rows):
    expected = run_sql(sql_definition(f"{PACKAGES[query_name]}/{query_name}"), data_dir)
    assert expected.num_rows > 0 or not expect_rows
    result_df = QUERIES[query_name](session, data_dir)
    assert_results_equal(result_df, expected)
    return result_df.select("*")


def test_plan_check_detects_unpartitioned_window(spark):
    ranked_df = spark.range(0, 9, 1, 2).selectExpr("rank() OVER (ORDER BY -id)")
    assert SINGLE_PARTITION_SORT_PATTERN.search(get_physical_plan(ranked_df))
