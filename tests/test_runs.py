"""End-to-end pipeline tests from source files to extracts, including resuming interrupted runs."""

import csv
from pathlib import Path

import pyarrow as pa
import pytest

from tests import odd_data
from tests.support import (
    assert_results_equal,
    create_df,
    make_line,
    collect_sorted_rows,
    run_sql,
)
from tillhouse.customers.exports import export_customer_rfm
from tillhouse.customers.segments import SegmentRule, collect_rule_set
from tillhouse.plans import progress, runs
from tillhouse.plans.rules import Rules
from tillhouse.plans.stages import build_stages
from tillhouse.products.exports import export_cancellation_rates, export_top_products
from tillhouse.schemas import SEGMENT_RULES
from tillhouse.sources import lakehouse
from tillhouse.sources.files import SourceMissingError

DEFINITIONS = {
    lakehouse.SILVER_PRODUCT: "products/silver_product",
    lakehouse.SILVER_SALES: "sales/silver_sales",
    lakehouse.SILVER_CUSTOMER: "customers/purchases",
    lakehouse.TOP_PRODUCTS: "products/top_products",
    lakehouse.CANCELLATION_RATE: "products/product_cancellation_rate",
    lakehouse.MONTHLY_SALES: "sales/monthly_sales",
    lakehouse.COUNTRY_SALES: "sales/country_sales",
    lakehouse.MONTHLY_COUNTRY_SALES: "sales/monthly_country_sales",
    lakehouse.CUSTOMER_RFM: "customers/customer_rfm",
}
SOURCE_LINES_CTE = (
    "WITH invoice_lines AS (SELECT * EXCLUDE (file_name) FROM ${ingest/typed_records})"
)


@pytest.fixture
def source(tmp_path):
    return odd_data.write_source_files(
        tmp_path / "source", odd_data.generate_edge_case_files()
    )


def assert_tables_follow_definitions(lake, data_dir, bronze_cte=""):
    for dataset, definition in DEFINITIONS.items():
        assert_results_equal(
            lake.read(dataset),
            run_sql(f"{bronze_cte} FROM ${{{definition}}}", data_dir),
        )


def test_missing_source_fails_before_any_write(spark, lake, tmp_path):
    with pytest.raises(SourceMissingError):
        runs.full_run(spark, str(tmp_path / "nothing"), lake.root)
    assert not Path(lake.root).exists()


def test_customer_branch_parses_fallback_date_format(lake, source, odd_dir):
    expected_sql = """
        WITH invoice_lines AS (
            SELECT * REPLACE (
                coalesce(invoice_date, try_strptime(fields[5], '%m/%d/%Y %H:%M')) AS invoice_date
            )
            FROM ${ingest/judged_records}
        )
        FROM ${customers/customer_rfm}
    """
    assert_results_equal(
        runs.run_customer_branch(lake, source, "M/d/yyyy H:mm"),
        run_sql(expected_sql, odd_dir),
    )


def test_table_is_rebuilt_after_source_change_or_corruption(spark, lake):
    def resume_stage():
        run_by_dataset = runs.run_stage(
            lake, build_stages()["silver_sales"], progress.start_run(lake), True
        )
        return (
            run_by_dataset[lakehouse.SILVER_SALES],
            lake.read(lakehouse.SILVER_SALES).count(),
        )

    lake.write(lakehouse.BRONZE, create_df(spark, [make_line()]))
    assert [resume_stage(), resume_stage()] == [(1, 1), (1, 1)]
    lake.table(lakehouse.BRONZE).append(create_df(spark, [make_line()]))
    assert resume_stage() == (3, 2)
    next(Path(lake.table(lakehouse.SILVER_SALES).path).glob("part-*")).write_bytes(b"")
    assert resume_stage() == (4, 2)


def test_extract_thresholds_are_configurable_and_keep_ties_at_limit(spark, lake):
    quantities = {"10001": 9, "10002": 5, "10003": 5, "10004": 1}
    lines = [
        make_line(stock_code=code, quantity=n, customer_id=n)
        for code, n in quantities.items()
    ]
    lake.write(lakehouse.BRONZE, create_df(spark, lines))
    runs.build_tables(lake)
    assert export_top_products(lake, rank_limit=2).row_count == 3
    assert export_cancellation_rates(lake, min_sold=6, min_related=5).row_count == 1
    customers_df = export_customer_rfm(lake, one_file=True).read_in_order()
    assert collect_sorted_rows(customers_df.select("row_no", "customer_id")) == [
        (1, 1),
        (2, 5),
        (3, 9),
    ]


def test_stage_fails_when_upstream_layer_is_missing(lake):
    with pytest.raises(SourceMissingError, match="silver_sales"):
        runs.run_stage(lake, build_stages()["gold_sales"], run=1)


def test_rule_changes_rebuild_only_affected_tables_and_propagate_to_extracts(
    spark, lake
):
    lines = [
        make_line(stock_code=code, quantity=n)
        for n, code in enumerate(["POST", "DEBT", "A"], 1)
    ]
    lake.write(lakehouse.BRONZE, create_df(spark, lines))
    runs.build_tables(lake)
    rules = Rules.from_json(
        """{"fee_codes": ["DEBT"], "rank_limit": 1, "min_related": 1,
            "segments": [{"segment": "Fresh", "r": [5, 5]}]}"""
    )
    rebuilt_df = runs.resume_tables(lake, rules).where("built_in_run = 2")
    assert {row.dataset for row in rebuilt_df.collect()} == {
        "silver_product",
        "top_products",
        "product_cancellation_rate",
        "customer_rfm",
    }
    extracts = {
        d.name: extract.read()
        for d, extract in runs.write_extracts(lake, rules).items()
    }
    assert collect_sorted_rows(extracts["top_products"].select("stock_code")) == [
        ("A",)
    ]
    assert extracts["product_cancellation_rate"].count() == 2
    assert extracts["customer_rfm"].first().segment == "Fresh"


def test_update_rebuilds_stale_outputs_after_rule_extract_or_source_changes(
    spark, lake, source
):
    def run_update(**rule_overrides):
        report_df = runs.update_run(
            spark, source, lake.root, rules=Rules(**rule_overrides)
        )
        return set(
            collect_sorted_rows(report_df.where("rebuilt").select("layer", "dataset"))
        )

    assert len(run_update()) == 16
    # Simulate a corrupted extract by adding an unexpected part file.
    Path(lake.extract_path(lakehouse.MONTHLY_SALES), "part-stray.csv").write_text(
        "year\n1999\n"
    )
    assert run_update(rank_limit=1, fee_codes=Rules().fee_codes[::-1]) == {
        ("export", "top_products"),
        ("export", "monthly_sales"),
    }
    Path(source, "clean.csv").touch()
    assert len(run_update(rank_limit=1)) == 16


def test_collect_rule_set_orders_by_priority_and_drops_unreachable_rules(spark):
    open_bounds = [None] * 4
    rule_rows = [
        (1, "kept", 2, "Active", 2, None, *open_bounds),
        (2, "kept", 1, "Recent", 5, 5, *open_bounds),
        (3, "kept", 2, "Hidden", 3, 4, *open_bounds),
        (4, "other", 0, "Elsewhere", None, None, *open_bounds),
    ]
    assert collect_rule_set(create_df(spark, rule_rows, SEGMENT_RULES), "kept") == (
        SegmentRule("Recent", r=(5, 5)),
        SegmentRule("Active", r=(2, 5)),
    )
