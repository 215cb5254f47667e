"""Helpers for building small test inputs and comparing results."""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.definitions import expand_definitions
from tillhouse.schemas import INVOICE_LINES

# Disable partition coalescing and auto-broadcast so small inputs stay distributed and use shuffle joins.
FORCE_SHUFFLE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

DEFAULT_LINE = {
    "invoice": "1001",
    "stock_code": "10001",
    "description": "MUG",
    "quantity": 1,
    "invoice_date": "2023-01-05 09:00",
    "price": "2.50",
    "customer_id": 1,
    "country": "Northland",
}


def make_line(**changes: object) -> dict:
    """Build a default invoice line with overrides, parsing timestamps and prices given as strings."""
    row = {**DEFAULT_LINE, **changes}
    for column in ("invoice_date", "sent_at"):
        if isinstance(row.get(column), str):
            row[column] = datetime.fromisoformat(row[column])
    if isinstance(row["price"], str):
        row["price"] = Decimal(row["price"])
    return row


def create_arrow_table(rows: Iterable[dict | tuple], schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession,
    rows: Iterable[dict | tuple],
    schema: StructType | str = INVOICE_LINES,
) -> DataFrame:
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(rows, spark_schema), spark_schema)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, rounding doubles in the sort key to ignore floating-point noise."""

    def sort_key(value: object) -> tuple:
        return value is not None, (
            float(f"{value:.9g}") if isinstance(value, float) else value
        )

    return sorted(map(tuple, rows), key=lambda row: [sort_key(value) for value in row])


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def run_sql(sql: str, data_dir: str, **tables: pa.Table) -> pa.Table:
    """Expand the library's SQL definitions and run the query in DuckDB over `data_dir` and `tables`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(expand_definitions(sql)).to_arrow_table()


def assert_results_equal(df: DataFrame, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and with a tolerance for doubles."""
    actual = df.toArrow()
    assert _schema_signature(actual) == _schema_signature(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert all(map(_values_equal, actual_row, expected_row)), (
            actual_row,
            expected_row,
        )


def _schema_signature(table: pa.Table) -> list[tuple]:
    return [
        (
            field.name,
            [field.type.value_type] if pa.types.is_list(field.type) else field.type,
        )
        for field in table.schema
    ]


def _values_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-12)
    return actual == expected


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final AQE plan once `df` has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def max_rows_per_task(df: DataFrame) -> int:
    """Return the largest output row count of any task in the final stage."""
    partition_ids = df.withColumn("_task", F.spark_partition_id()).toArrow()["_task"]
    return max(Counter(partition_ids.to_pylist()).values(), default=0)


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
