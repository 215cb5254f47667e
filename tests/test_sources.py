"""Tests for tables, extracts, source files and scratch storage."""

import csv
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests import odd_data
from tests.support import create_df, sort_rows, collect_sorted_rows, settings
from tillhouse.sources import csv_source, inputs, scratch
from tillhouse.sources.extracts import write_extract
from tillhouse.sources.files import (
    SourceMissingError,
    UnsafeOverwriteError,
    list_previous_versions,
)
from tillhouse.sources.tables import SchemaChangedError, Table


@pytest.fixture
def rows(spark):
    return create_df(spark, [(1, "a"), (2, None)], "id int, name string")


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_schema_change_is_rejected_and_table_is_unchanged(
    spark, tmp_path, rows, table_format
):
    table = Table(spark, str(tmp_path / "table"), table_format)
    table.overwrite(rows)
    schema_changes = {
        "column id changes from int to string": rows.withColumn(
            "id", F.col("id").cast("string")
        ),
        r"column extra \(int\) is new": rows.withColumn("extra", F.lit(0)),
        "column name is missing": rows.drop("name"),
    }
    for error_pattern, changed_df in schema_changes.items():
        for write in (table.overwrite, table.append):
            with pytest.raises(SchemaChangedError, match=error_pattern):
                write(changed_df)
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(rows)


def test_overwrite_ignores_nullability_and_replaces_all_partitions(
    spark, tmp_path, rows
):
    table = Table(spark, str(tmp_path / "table"), partition_by=("name",))
    table.overwrite(rows)
    table.overwrite(
        spark.range(1).select(F.lit(9).alias("id"), F.lit("z").alias("name"))
    )
    assert collect_sorted_rows(table.read()) == [(9, "z")]


def test_replace_accepts_schema_change(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path / "table"))
    table.overwrite(rows)
    table.replace(rows.drop("name"))
    assert collect_sorted_rows(table.read()) == [(1,), (2,)]


def test_failed_write_preserves_existing_table_and_extract(spark, tmp_path):
    original_df = spark.range(3)
    updated_df = spark.range(5)
    failing_df = updated_df.select(
        F.when(F.col("id") < 4, F.col("id")).otherwise(F.raise_error("stop"))
    )
    table = Table(spark, str(tmp_path / "table"))
    table.overwrite(original_df)
    extract = write_extract(original_df, str(tmp_path / "extract"), ["id"])
    for write in (table.overwrite, lambda df: write_extract(df, extract.path, ["id"])):
        with pytest.raises(Exception, match="stop"):
            write(failing_df.toDF("id"))
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(extract.read())
        == collect_sorted_rows(original_df)
    )

    table.overwrite(updated_df)
    (previous_path,) = list_previous_versions(spark, table.path)
    assert (table.read().count(), Table(spark, previous_path).read().count()) == (5, 3)


def test_failed_initial_write_leaves_no_output(spark, tmp_path):
    table = Table(spark, str(tmp_path / "output"))
    failing_df = spark.range(9).where("assert_true(id < 7, 'stop') IS NULL")
    for write in (table.overwrite, lambda df: write_extract(df, table.path)):
        with pytest.raises(Exception, match="stop"):
            write(failing_df)
        assert not (tmp_path / "output").exists()


def test_partial_output_from_interrupted_write_can_be_overwritten(
    spark, tmp_path, rows
):
    # Simulate an interrupted write with a truncated Parquet file.
    (tmp_path / "part-00000.parquet").write_bytes(b"PAR1 and then the write stopped")
    table = Table(spark, str(tmp_path))
    table.overwrite(rows)
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(rows)


@pytest.mark.parametrize("name", ["notes.txt", ".settings"])
def test_unrelated_files_are_never_overwritten(spark, tmp_path, rows, name):
    (tmp_path / name).write_text("keep me")
    with pytest.raises(UnsafeOverwriteError, match=name):
        Table(spark, str(tmp_path)).replace(rows)
    with pytest.raises(UnsafeOverwriteError):
        write_extract(rows, str(tmp_path / name))
    assert (tmp_path / name).read_text() == "keep me"


def test_overwrite_rejects_input_read_from_target_table(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path / "a table"))
    table.overwrite(rows)
    with pytest.raises(UnsafeOverwriteError, match="read from it"):
        table.overwrite(table.read().where("id = 1"))
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(rows)


def test_missing_inputs_raise_descriptive_errors(spark, tmp_path):
    with pytest.raises(SourceMissingError, match="invoice_csv"):
        inputs.invoice_csv(spark, str(tmp_path))
    with pytest.raises(SourceMissingError, match="holds no files"):
        csv_source.read_as_text(spark, str(tmp_path))


def test_extract_is_single_sorted_file_in_standard_csv_dialect(spark, tmp_path):
    values = [
        (2, 'FRAME 7" WIDE, RED', 12345678.9),
        (1, " £5 CARD ", 0.0001),
        (3, None, None),
    ]
    df = create_df(spark, values, "id int, name string, amount double").repartition(3)
    write_extract(df, str(tmp_path), ["id"])
    (file,) = tmp_path.glob("*.csv")
    assert file.read_text(encoding="utf-8").splitlines() == [
        "id,name,amount",
        "1, £5 CARD ,0.0001",
        '2,"FRAME 7"" WIDE, RED",12345678.9',
        "3,,",
    ]


def test_extract_round_trips_special_characters(spark, tmp_path):
    names = [
        *filter(None, odd_data.EDGE_CASE_DESCRIPTIONS),
        "a\r\nb",
        "\r",
        '""',
        ' "a" ',
    ]
    df = create_df(spark, list(zip(names, range(len(names)))), "name string, id int")
    extract = write_extract(df, str(tmp_path))
    assert (extract.row_count, collect_sorted_rows(extract.read())) == (
        len(names),
        collect_sorted_rows(df),
    )


@pytest.mark.parametrize("n_rows", [0, 5_000_001])
def test_sorted_extract_is_single_file_at_any_size(
    spark, as_on_a_cluster, tmp_path, n_rows
):
    extract = write_extract(spark.range(n_rows), str(tmp_path), [F.desc("id")])
    (file,) = tmp_path.glob("*.csv")
    content_matches = file.read_text().split() == [
        "id",
        *map(str, reversed(range(n_rows))),
    ]
    assert content_matches and extract.row_count == n_rows


def test_rows_per_file_splits_extract_into_ordered_files(spark, tmp_path):
    extract = write_extract(
        spark.range(250), str(tmp_path), [F.desc("id")], rows_per_file=40
    )
    files = [
        list(csv.reader(f.read_text().splitlines()))
        for f in sorted(tmp_path.glob("*.csv"))
    ]
    assert all(header == ["id"] and len(records) <= 40 for header, *records in files)
    assert [int(id) for _, *records in files for (id,) in records] == list(
        range(249, -1, -1)
    )
    assert collect_sorted_rows(extract.read_in_order()) == [
        (index + 1, 249 - index) for index in range(250)
    ]


@pytest.mark.parametrize("line_end", [b"\n", b"\r\n"])
def test_physical_lines_are_numbered_across_file_splits(spark, tmp_path, line_end):
    source = odd_data.write_source_files(
        tmp_path, odd_data.generate_edge_case_files(), line_end
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        lines = collect_sorted_rows(csv_source.read_physical_lines(spark, source))
    assert lines == sort_rows(odd_data.generate_edge_case_tables()["invoice_csv"])


def test_schema_inference_detects_types_and_keeps_header_names(spark, tmp_path):
    record = '1001,10A,"£5 FRAME 7"" WIDE, RED",2,2023-01-05 09:00:00,2.5,123.0,UK'
    lines = [text.encode("latin-1") for text in (csv_source.HEADER, record)]
    inferred_df = csv_source.read_inferred(
        spark, odd_data.write_source_files(tmp_path, {"a.csv": lines})
    )
    assert dict(inferred_df.dtypes)["Customer ID"] == "double"
    assert inferred_df.first()["Description"] == '£5 FRAME 7" WIDE, RED'


def test_scratch_tables_persist_in_shared_directory_until_cleanup(spark, rows):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    (shared_dir / "other job").mkdir()
    file = Path(urlparse(scratch.materialize(rows, "rows").inputFiles()[0]).path)
    assert file.is_relative_to(shared_dir)
    scratch.cleanup(spark)
    assert not file.exists() and (shared_dir / "other job").exists()


def test_checkpoint_dir_is_required_outside_local_mode():
    def make_stub_session(master):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf={}, sparkContext=context)

    assert scratch.get_shared_folder(make_stub_session("local[2]")).startswith("file:")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(make_stub_session("yarn"))
