"""Tests for ingesting and validating source files on disk."""

import logging

import pytest

from tests import odd_data
from tests.support import (
    assert_results_equal,
    create_df,
    make_line,
    collect_sorted_rows,
    run_sql,
    settings,
)
from tillhouse.customers.silver import store_silver_customer
from tillhouse.ingest.bronze import (
    conform_lines,
    profile_columns,
    load_bronze,
    load_bronze_inferred,
    cast_to_bronze_types,
)
from tillhouse.ingest.preflight import validate_file_structure
from tillhouse.ingest.quarantine import quarantine_records
from tillhouse.quality.row_counts import RowCountError, reconcile_counts
from tillhouse.schemas import SOURCE_LINES
from tillhouse.sources import csv_source, inputs
from tillhouse.sources.lakehouse import ACCEPTED_RECORDS, BRONZE
from tillhouse.sources.tables import SchemaChangedError


@pytest.fixture
def source(tmp_path):
    return odd_data.write_source_files(
        tmp_path / "source", odd_data.generate_edge_case_files()
    )


def test_bronze_load_is_complete_and_idempotent(lake, source, odd_dir):
    expected = run_sql(
        "SELECT * EXCLUDE (file_name) FROM ${ingest/typed_records}", odd_dir
    )
    for _ in range(2):
        assert load_bronze(lake, source) == (expected.num_rows, expected.num_rows)
        assert_results_equal(lake.read(BRONZE), expected)


@pytest.mark.parametrize("load", [load_bronze, load_bronze_inferred])
def test_first_line_is_treated_as_header_even_if_blank(spark, lake, tmp_path, load):
    records = [
        f"1,A,MUG,{n},2023-03-26 01:30:00,2.5,7.0,Northland".encode() for n in range(40)
    ]
    headers = [b"", b" \t", csv_source.HEADER.encode()]
    files = {f"{n}.csv": [header, b"", *records] for n, header in enumerate(headers)}
    source = odd_data.write_source_files(tmp_path / "source", files)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        assert load(lake, source) == (120, 120)
    bronze_df = lake.read(BRONZE).where(
        "invoice_date = TIMESTAMP_NTZ '2023-03-26 01:30:00'"
    )
    assert collect_sorted_rows(bronze_df.groupBy("quantity").count()) == [
        (n, 3) for n in range(40)
    ]


def test_bronze_is_not_overwritten_on_schema_mismatch(spark, lake, source):
    lake.write(BRONZE, spark.range(3))
    with pytest.raises(SchemaChangedError):
        load_bronze(lake, source)
    assert lake.read(BRONZE).count() == 3


def test_conform_lines_casts_inferred_types_to_invoice_schema(spark, tmp_path):
    records = [
        f"1001,10001,MUG,{n},2023-07-05 09:00:00,2.55,5000000000.0,Northland"
        for n in "1?"
    ]
    lines = [text.encode() for text in (csv_source.HEADER, *records)]
    inferred_df = csv_source.read_inferred(
        spark, odd_data.write_source_files(tmp_path, {"a.csv": lines})
    )
    common_fields = {
        "invoice_date": "2023-07-05 09:00",
        "price": "2.55",
        "customer_id": 5_000_000_000,
    }
    expected = [make_line(quantity=quantity, **common_fields) for quantity in (1, None)]
    assert_results_equal(
        conform_lines(inferred_df), create_df(spark, expected).toArrow()
    )


def test_infers_schema_across_files_and_rejects_schema_drift(lake, tmp_path):
    files = {
        "a.csv": [b"header", b"+1,7, 5,12,2023-03-26 01:30,2,3000000000,"],
        "b.csv": [b"header", b"1,7A,5,12.0,2023-03-26T01:30:00"],
    }
    assert load_bronze_inferred(
        lake, odd_data.write_source_files(tmp_path / "first", files)
    ).match
    assert collect_sorted_rows(profile_columns(lake.read(BRONZE))) == [
        (1, "int", 2, 2, 1),
        (2, "string", 2, 2, 2),
        (3, "string", 2, 2, 2),
        (4, "double", 2, 2, 1),
        (5, "timestamp", 2, 2, 1),
        (6, "int", 2, 1, 1),
        (7, "bigint", 2, 1, 1),
        (8, "string", 2, 0, 0),
    ]
    drifted_source = odd_data.write_source_files(
        tmp_path / "second", {**files, "c.csv": [b"header", b"C2"]}
    )
    with pytest.raises(SchemaChangedError, match="invoice changes from int to string"):
        load_bronze_inferred(lake, drifted_source)


def test_row_count_mismatch_warns_or_raises_in_strict_mode(caplog):
    with caplog.at_level(logging.WARNING):
        assert reconcile_counts("Load", 5, 5).match and not caplog.records
        assert not reconcile_counts("Load", 5, 4).match
    assert "5 source rows, 4 table rows" in caplog.text
    with pytest.raises(RowCountError):
        reconcile_counts("Load", 5, 4, strict=True)


def test_missing_or_empty_header_has_no_columns(spark):
    lines = [("empty", 1, b""), ("empty", 2, b",,,,,,,"), ("missing", 2, b"a,b")]
    assert collect_sorted_rows(
        validate_file_structure(create_df(spark, lines, SOURCE_LINES))
    ) == [
        ("empty", False, 0, 1, 0, None, False),
        ("missing", False, 0, 1, 1, 2, False),
    ]


def test_non_quarantined_records_are_stored_with_parsed_types(spark, lake, odd_dir):
    assert quarantine_records(lake, inputs.invoice_csv(spark, odd_dir)).match
    accepted_sql = """
        SELECT * EXCLUDE (text, fields) FROM ${ingest/judged_records}
        ANTI JOIN ${ingest/source_quarantine} USING (file_name, line_no)
    """
    assert_results_equal(lake.read(ACCEPTED_RECORDS), run_sql(accepted_sql, odd_dir))


def test_silver_customer_reports_nulls_before_and_counts_after_filtering(
    spark, lake, odd_dir
):
    report = store_silver_customer(
        lake, cast_to_bronze_types(inputs.invoice_text(spark, odd_dir))
    )
    counts_sql = """
        WITH invoice_lines AS ${ingest/typed_text}
        SELECT kept_rows, customers, invoices FROM ${quality/customer_line_counts}
    """
    (null_profile,) = run_sql("FROM ${quality/null_profile}", odd_dir).to_pylist()
    assert report == (
        null_profile,
        *collect_sorted_rows(run_sql(counts_sql, odd_dir))[0],
    )
