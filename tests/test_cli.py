"""End-to-end CLI tests, from source files to a report."""

from pathlib import Path

from tests import odd_data
from tests.support import collect_sorted_rows
from tillhouse.cli import main
from tillhouse.sources.lakehouse import BRONZE, MONTHLY_SALES, SILVER_PRODUCT


def test_preflight_fails_for_invalid_or_missing_files(spark, tmp_path, capsys):
    source = odd_data.write_source_files(tmp_path, odd_data.generate_edge_case_files())
    assert main(["preflight", f"{source}/clean.csv"], spark) == 0
    assert main(["preflight", source], spark) == 1
    assert main(["preflight", f"{source}/nothing"], spark) == 1
    captured = capsys.readouterr()
    assert "quoted.csv" in captured.out and "does not exist" in captured.err


def test_peek_infers_schema_using_source_header(spark, tmp_path, capsys):
    source = tmp_path / "stock.csv"
    source.write_text("Item,On hand\nCafé mug,12\nTray,3\n", encoding="utf-8")
    assert main(["peek", str(source), "--encoding", "UTF-8"], spark) == 0
    stdout = capsys.readouterr().out
    assert "On hand: integer" in stdout and "Café mug" in stdout


def test_stage_query_and_stream_outputs_match(spark, lake, tmp_path):
    source = odd_data.write_source_files(
        tmp_path / "source", odd_data.generate_edge_case_files()
    )
    report_path = str(tmp_path / "report")
    stream_output_path = str(tmp_path / "streamed")
    for command in (
        ["load", source, lake.root],
        ["stage", "silver_sales", lake.root],
        ["stage", "gold_sales", lake.root],
        [
            "query",
            "monthly_sales",
            str(Path(lake.root) / "bronze"),
            "--out",
            report_path,
        ],
        ["stream", "bronze", source, lake.root],
        ["current", "bronze", lake.root, "--out", stream_output_path],
    ):
        assert main(command, spark) == 0
    assert (
        collect_sorted_rows(spark.read.parquet(report_path))
        == collect_sorted_rows(lake.read(MONTHLY_SALES))
        != []
    )
    assert collect_sorted_rows(
        spark.read.parquet(stream_output_path).drop("file_name")
    ) == collect_sorted_rows(lake.read(BRONZE))


def test_merge_requires_initialised_bronze_and_query_accepts_arguments(
    spark, lake, odd_dir, capsys
):
    merge_args = ["merge", f"{odd_dir}/invoice_feed.parquet", lake.root]
    assert main(merge_args, spark) == 1
    assert (
        main([*merge_args, "--history", f"{odd_dir}/invoice_lines.parquet"], spark) == 0
    )

    query_args = [
        "query",
        "country_sales_forecast",
        f"{lake.root}/bronze",
        "--set",
        "cutoff=2022-07-01",
    ]
    assert main(query_args, spark) == 0
    assert "Avelmark|2022|    9|" in capsys.readouterr().out


def test_supports_type_inference_and_rule_overrides(spark, lake, tmp_path):
    source = odd_data.write_source_files(
        tmp_path / "source", odd_data.generate_edge_case_files()
    )
    assert main(["load", f"{source}/clean.csv", lake.root, "--infer-types"], spark) == 0
    assert (
        main(
            ["stage", "silver_product", lake.root, "--rules", '{"fee_codes": []}'],
            spark,
        )
        == 0
    )
    assert (
        lake.read(SILVER_PRODUCT)
        .where("stock_code != '' AND NOT is_product_code")
        .isEmpty()
    )
