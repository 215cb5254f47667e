"""Check approximate and non-deterministic queries against exact results and their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from tests.support import (
    assert_results_equal,
    create_df,
    make_line,
    collect_sorted_rows,
    run_sql,
)
from tillhouse.customers.queries import approx_rfm_scores
from tillhouse.products.bookings import find_unlisted_fee_codes
from tillhouse.products.silver import goods_lines
from tillhouse.quality.queries import customer_lines_preview
from tillhouse.sales.queries import (
    approx_invoice_value_quantiles,
    approx_sales_distincts,
)


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_tolerance_at_every_grain(spark, data_dir):
    exact_sql = """
        SELECT CASE grouping(year, country) WHEN 0 THEN 'year_month_country'
                    WHEN 1 THEN 'year_month' WHEN 2 THEN 'country' ELSE 'all' END,
               year, month, country, count(DISTINCT invoice), count(DISTINCT customer_id)
        FROM ${sales/valued_lines}
        GROUP BY CUBE ((year, month), country)
        HAVING count(*) > 0
    """
    approx_rows = collect_sorted_rows(approx_sales_distincts(spark, data_dir))
    for approx_row, exact_row in zip(
        approx_rows, collect_sorted_rows(run_sql(exact_sql, data_dir)), strict=True
    ):
        assert approx_row[:4] == exact_row[:4]
        for approx_count, exact_count in zip(approx_row[4:], exact_row[4:]):
            assert abs(approx_count - exact_count) <= 0.03 * exact_count


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    exact_sql = """
        SELECT country, list(amount::DOUBLE ORDER BY amount)
        FROM (SELECT country, sum(total_amount) AS amount FROM ${sales/valued_lines}
              WHERE invoice NOT LIKE 'C%' AND total_amount IS NOT NULL GROUP BY country, invoice)
        GROUP BY country
    """
    approx_rows = collect_sorted_rows(approx_invoice_value_quantiles(spark, data_dir))
    for row, (country, values) in zip(
        approx_rows, collect_sorted_rows(run_sql(exact_sql, data_dir)), strict=True
    ):
        assert row[:2] == (country, len(values))
        tolerance = 0.001 * len(values) + 1
        for quantile, value in zip((0.5, 0.9, 0.99), row[2:]):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )


def test_approx_rfm_scores_match_percentile_ranks(spark, data_dir):
    scores_df = approx_rfm_scores(spark, data_dir)
    metrics = run_sql("FROM ${customers/customer_metrics}", data_dir)
    assert_results_equal(scores_df.select(*metrics.column_names), metrics)

    customers = scores_df.collect()
    for value_score_pairs in (
        [
            (float("inf") if c.recency is None else c.recency, c.r_score)
            for c in customers
        ],
        [(-c.frequency, c.f_score) for c in customers],
        [(-c.monetary, c.m_score) for c in customers],
    ):
        values = sorted(value for value, _ in value_score_pairs)
        assert len(set(value_score_pairs)) == len(set(values))
        for value, score in value_score_pairs:
            relative_rank = bisect_left(values, value) / len(values)
            tolerance = 0.001 + 1 / len(values)
            assert (
                5 - int(5 * (relative_rank + tolerance))
                <= score
                <= 5 - int(5 * max(relative_rank - tolerance, 0))
            )


def test_preview_is_subset_of_purchases(spark, data_dir):
    preview_df = customer_lines_preview(spark, data_dir)
    columns = ", ".join(preview_df.columns[1:])
    purchases = collect_sorted_rows(
        run_sql(f"SELECT {columns} FROM ${{customers/purchases}}", data_dir)
    )
    preview_rows = collect_sorted_rows(preview_df)
    assert [row[0] for row in preview_rows] == list(
        range(1, min(20, len(purchases)) + 1)
    )
    assert Counter(row[1:] for row in preview_rows) <= Counter(purchases)


def test_distinguishes_fee_codes_from_products_with_one_fee_signal(spark):
    def make_lines(stock_code, description, quantities, prices):
        return [
            make_line(
                stock_code=stock_code,
                description=description,
                quantity=quantity,
                price=str(price),
            )
            for quantity in quantities
            for price in prices
        ]

    fees = [
        *make_lines("SHIP2", "Express delivery", [1], [9]),
        *make_lines("MKTFEE", "Marketplace", [1], [30] * 10),
        *make_lines("gift_10", "Gift voucher", [1, 2], [10]),
        *make_lines("X", None, [1], [-40, -300]),
        *make_lines("99999", "Platform cut", [1, -1], [3, 10, 35, 80, 200]),
    ]
    products = [
        *make_lines("10001", "DELIVERY VAN TOY", [1, 6, 12], [2, 3] * 3),
        *make_lines("10002", "OAK DRESSER", [1], [150] * 20),
        *make_lines("COFFEE", "GROUND BEANS", [2, 6, 12], [4] * 9),
        *make_lines("PADS", "COFFEE PADS", [1, 4], [1] * 9),
        *make_lines("POST", "Postage", [1], [5, 50] * 9),
        *(make_line(stock_code=str(code)) for code in range(20000, 20100)),
    ]
    fee_codes_df = find_unlisted_fee_codes(
        goods_lines(create_df(spark, fees + products))
    )
    assert collect_sorted_rows(fee_codes_df.select("stock_code", "kind")) == [
        ("99999", "fee"),
        ("GIFT_10", "voucher"),
        ("MKTFEE", "fee"),
        ("SHIP2", "fee"),
        ("X", "adjustment"),
    ]
