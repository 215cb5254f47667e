"""Check that incremental loads match a full rebuild regardless of batching, order or replays."""

from pathlib import Path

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
from tillhouse.incremental import queries
from tillhouse.incremental.bronze import merge_delivery, initialise_bronze
from tillhouse.incremental.deliveries import filter_by_invoice_ranges
from tillhouse.incremental.keyed_table import KeyedTable
from tillhouse.incremental.ledger import Ledger
from tillhouse.incremental.stored_totals import StoredTotals
from tillhouse.sales.gold import BY_MONTH_AND_COUNTRY, format_gold_sales, sales_totals
from tillhouse.sales.silver import silver_sales
from tillhouse.schemas import INVOICE_FEED
from tillhouse.sources import inputs
from tillhouse.sources.lakehouse import BRONZE

REBUILT_SALES = (
    "SELECT * EXCLUDE (refreshed) FROM ${incremental/sales_incremental_refresh}"
)


@pytest.fixture
def deliveries(spark):
    feed = odd_data.generate_edge_case_feed()
    return [
        create_df(spark, rows, INVOICE_FEED) for rows in (feed[300:], [], feed[:450])
    ]


@pytest.fixture
def sales(spark, lake, odd_dir):
    stored_totals = StoredTotals(lake, "sales", sales_totals(BY_MONTH_AND_COUNTRY))
    stored_totals.load(silver_sales(inputs.invoice_lines(spark, odd_dir)))
    return stored_totals


def refresh(sales, delivery_df):
    return sales.refresh(silver_sales(delivery_df, keep=["line_id"]))


def test_bronze_merge_ingests_each_line_exactly_once(spark, lake, odd_dir, deliveries):
    bronze = lake.table(BRONZE)
    initialise_bronze(bronze, inputs.invoice_lines(spark, odd_dir))
    assert [merge_delivery(bronze, delivery_df) > 0 for delivery_df in deliveries] == [
        True,
        False,
        True,
    ]
    files_before_replay = sorted(Path(bronze.path).iterdir())
    assert merge_delivery(bronze, deliveries[0]) == 0
    assert sorted(Path(bronze.path).iterdir()) == files_before_replay
    assert_results_equal(
        bronze.read(), run_sql("FROM ${incremental/all_lines}", odd_dir)
    )


def test_totals_match_full_rebuild_after_overlaps_and_replays(
    sales, odd_dir, deliveries
):
    changed = [
        refresh(sales, delivery_df) for delivery_df in [*deliveries, deliveries[0]]
    ]
    assert changed == [True, False, True, False]
    totals_df = format_gold_sales(sales.table.read(), BY_MONTH_AND_COUNTRY)
    assert_results_equal(totals_df, run_sql(REBUILT_SALES, odd_dir))


def test_refresh_failure_after_ledger_write_loses_no_data(
    sales, odd_dir, deliveries, monkeypatch
):
    def fail_upsert(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", fail_upsert)
        refresh(sales, deliveries[0])
    assert refresh(sales, deliveries[2]) and refresh(sales, deliveries[0])
    totals_df = format_gold_sales(sales.table.read(), BY_MONTH_AND_COUNTRY)
    assert_results_equal(totals_df, run_sql(REBUILT_SALES, odd_dir))


def test_refresh_writes_only_affected_groups(spark, sales):
    undated_line = make_line(
        line_id=1, sent_at="2024-01-01", invoice_date=None, country=None
    )
    refresh(sales, create_df(spark, [undated_line], INVOICE_FEED))
    written_df = sales.table.read().where("batch = 1").select(*BY_MONTH_AND_COUNTRY)
    assert collect_sorted_rows(written_df) == [(None, None, None)]


def test_initial_load_raises_if_table_exists(spark, sales):
    with pytest.raises(FileExistsError):
        sales.load(silver_sales(create_df(spark, [make_line()])))


@pytest.mark.parametrize(
    "name", ["top_products_incremental", "customer_rfm_incremental"]
)
def test_incremental_query_is_idempotent(spark, lake, odd_dir, name):
    query = getattr(queries, name)
    assert collect_sorted_rows(query(spark, odd_dir, lake.root)) == collect_sorted_rows(
        query(spark, odd_dir, lake.root)
    )


@pytest.mark.parametrize("delivered", [[17, 799_999], range(0, 200_000, 1500)])
def test_invoice_range_filter_skips_non_overlapping_ledger_files(
    spark, tmp_path, delivered
):
    def to_invoices(ids_df):
        return ids_df.selectExpr("CAST(1000000 + id AS string) AS invoice")

    ledger = Ledger(str(tmp_path), "invoice", first_batch=0)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        ledger_df = ledger.record(
            to_invoices(spark.range(800_000).repartition(4)), batch=0
        )
        delivery_df = to_invoices(
            create_df(spark, [(invoice_id,) for invoice_id in delivered], "id bigint")
        )
        candidates_df = filter_by_invoice_ranges(delivery_df, ledger_df)
        assert set(collect_sorted_rows(delivery_df)) <= set(
            collect_sorted_rows(candidates_df)
        )
    scan = candidates_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert len(ledger_df.inputFiles()) == 8
    assert scan.metrics().apply("numOutputRows").value() < 240_000


def test_ledger_compacts_directories_and_allows_batch_retry(spark, tmp_path):
    ledger = Ledger(str(tmp_path), "id", first_batch=0, fold=2)
    for batch in [0, 1, 2, 3, 4, 4, 5, 6, 7]:
        ledger.record(spark.range(batch, batch + 1), batch)
        assert collect_sorted_rows(ledger.before(batch + 1, spark.range(0))) == [
            (n,) for n in range(batch + 1)
        ]
    assert [Path(directory).name for directory in ledger.folders_before(8)] == [
        "7",
        "5-6",
        "1-4",
        "0",
    ]
