"""Streaming output matches batch output regardless of input order, batching and restarts."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from tests import odd_data
from tests.support import (
    create_arrow_table,
    assert_results_equal,
    sort_rows,
    make_line,
    collect_sorted_rows,
    run_sql,
)
from tillhouse.schemas import INVOICE_FEED
from tillhouse.streaming import daily_close, live_totals, loads, return_alerts
from tillhouse.streaming.runtime import Pace, await_all

PACE = Pace(files_per_batch=1, state_partitions=2)
FEED_LINES_CTE = "WITH invoice_lines AS (SELECT DISTINCT * FROM invoice_feed)"


@pytest.fixture
def deliver(lake, tmp_path):
    """Write each batch of feed rows to a landing file, then run the job to completion."""
    landing = tmp_path / "landing"
    landing.mkdir()

    def write_and_run(job, *batches):
        for rows in batches:
            name = f"{len(list(landing.iterdir()))}.parquet"
            pq.write_table(create_arrow_table(rows, INVOICE_FEED), landing / name)
        await_all(job(lake, str(landing), PACE))

    return write_and_run


@pytest.fixture
def replay(deliver):
    def run_with_restart(job):
        feed = odd_data.generate_edge_case_feed()
        deliver(job, feed[:200], feed[200:500])
        deliver(job, feed[450:])

    return run_with_restart


def test_each_source_file_is_appended_once(lake, tmp_path, odd_dir):
    files = list(odd_data.generate_edge_case_files().items())
    for batch in (files[:2], [], files[2:]):
        landing = odd_data.write_source_files(tmp_path / "landing", dict(batch))
        await_all(loads.stream_bronze(lake, landing, PACE))
    assert_results_equal(
        lake.read(loads.LIVE_BRONZE), run_sql("FROM ${ingest/typed_records}", odd_dir)
    )


def test_silver_sales_deduplicates_resent_lines(lake, replay, odd_dir):
    replay(loads.stream_silver_sales)
    stored = lake.read(loads.LIVE_SILVER_SALES)
    assert stored.select("line_id").distinct().count() == stored.count()
    assert_results_equal(
        stored.drop("line_id"),
        run_sql(FEED_LINES_CTE + "FROM ${sales/silver_sales}", odd_dir),
    )


def test_customer_metrics_match_batch_results(lake, replay, odd_dir):
    replay(live_totals.stream_customer_metrics)
    expected = run_sql(FEED_LINES_CTE + "FROM ${customers/customer_totals}", odd_dir)
    assert_results_equal(live_totals.current_customer_metrics(lake), expected)


def test_daily_close_detects_late_lines_by_sent_at(lake, replay):
    replay(daily_close.stream_daily_sales_close)

    daily_totals = defaultdict(Counter)
    invoices = defaultdict(set)
    late_ids = []
    for row in {
        row["line_id"]: row for row in odd_data.generate_edge_case_feed()
    }.values():
        day = row["invoice_date"] and row["invoice_date"].date()
        is_late = bool(day) and (row["sent_at"].date() - day).days > 3
        daily_totals[day]["lines", is_late] += 1
        daily_totals[day]["amount", is_late] += (row["quantity"] or 0) * (
            row["price"] or 0
        )
        if is_late:
            late_ids.append((row["line_id"],))
        elif row["invoice"] is not None:
            invoices[day].add(row["invoice"])
    assert collect_sorted_rows(daily_close.current_daily_sales(lake)) == sort_rows(
        (
            day,
            totals["lines", False],
            float(totals["amount", False]),
            len(invoices[day]),
        )
        + (totals["lines", True], float(totals["amount", True]))
        for day, totals in daily_totals.items()
    )
    assert (
        collect_sorted_rows(lake.read(daily_close.LATE_LINES).select("line_id"))
        == sorted(late_ids)
        != []
    )


def test_late_sale_retracts_alerts_for_affected_windows(lake, deliver):
    def make_feed_line(line_id, invoice, quantity, day):
        timestamp = f"2023-03-{day} 00:30"
        return make_line(
            line_id=line_id,
            sent_at=timestamp,
            invoice=invoice,
            quantity=quantity,
            invoice_date=timestamp,
        )

    def build_expected_alerts(first_day, count):
        days = (date(2023, 3, first_day) + timedelta(offset) for offset in range(count))
        return [("10001", day, 16, 4, 0.2) for day in days]

    sale = make_feed_line(1, "1", 16, 27)
    cancellation = make_feed_line(2, "c2", -4, 27)
    deliver(
        return_alerts.stream_return_alerts,
        [sale, cancellation, make_feed_line(3, None, 99, 27)],
        [sale],
    )
    assert collect_sorted_rows(
        return_alerts.current_return_alerts(lake)
    ) == build_expected_alerts(21, 7)
    deliver(
        return_alerts.stream_return_alerts,
        [make_feed_line(4, "3", 1, 23), cancellation],
    )
    assert collect_sorted_rows(
        return_alerts.current_return_alerts(lake)
    ) == build_expected_alerts(24, 4)


def test_starting_stream_preserves_session_config(spark, deliver):
    original_conf = spark.conf.getAll
    deliver(loads.stream_silver_sales, [])
    assert spark.conf.getAll == original_conf
