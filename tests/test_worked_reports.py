"""Check reports against hand-calculated results for eight invoice lines."""

from datetime import date, datetime

import pytest

from tests import odd_data
from tests.support import sort_rows, make_line, collect_sorted_rows
from tillhouse.cli import QUERIES

COLUMN_NAMES = (
    "invoice",
    "stock_code",
    "quantity",
    "price",
    "invoice_date",
    "customer_id",
    "country",
)
LINES = [
    ("1", "MUG", 10, "8", "2023-01-01", 1, "North"),
    ("2", "JUG", 1, "20", "2023-01-11", 1, "North"),
    ("C3", "MUG", -12, "8", "2023-01-16", 1, "North"),
    ("4", "MUG", 5, "8", "2023-01-31", 1, "North"),
    ("4", "PIN", 4, "1", "2023-02-01", 1, "NORTH "),
    ("5", "MUG", 5, "8", "2023-02-10", None, "South"),
    ("C6", "JUG", -1, "20", "2023-02-20", 2, "South"),
    ("7", "JUG", 1, "16", "2024-01-01", 2, "South"),
]

# Gross revenue is 160 for mugs, 36 for jugs and 4 for pins. Monthly net sales are 44, 24 and 16.
EXPECTED = {
    "customer_metrics": [(1, 334, 3, 144), (2, 0, 1, 16)],
    "top_products_net": [
        (1, "MUG", "MUG", 160, 96, 64),
        (2, "JUG", "JUG", 36, 20, 16),
        (3, "PIN", "PIN", 4, 0, 4),
    ],
    "product_abc_classes": [
        ("MUG", "MUG", 160, 1, 0.8, "A"),
        ("JUG", "JUG", 36, 2, 0.98, "B"),
        ("PIN", "PIN", 4, 3, 1, "C"),
    ],
    "returns_matched_to_sales": [
        (1, "MUG", "C3", datetime(2023, 1, 16), 12, "1", datetime(2023, 1, 1), 15),
        (2, "JUG", "C6", datetime(2023, 2, 20), 1, None, None, None),
    ],
    "return_delays": [(2, 1, 12), (None, 1, 1)],
    "excess_returns": [(1, "MUG", 15, 12, 2, 5), (2, "JUG", 1, 1, 1, 1)],
    "cancelled_line_counts": [(False, 5)],
    "country_line_counts": [("North", 3), ("NORTH ", 1), ("South", 1)],
    "split_invoices": [("4", 2, 2, 1, 2, 44)],
    "country_spellings": [("NORTH ", "North", 1, 4)],
    "guest_sales": [
        (2023, 1, 4, 0, 44, 0, 0),
        (2023, 2, 3, 1, 24, 40, 40 / 24),
        (2024, 1, 1, 0, 16, 0, 0),
    ],
    "monthly_sales_trend": [
        (2023, 1, 44, None, None, 44),
        (2023, 2, 24, -20 / 44, None, 68),
        (2024, 1, 16, None, -28 / 44, 16),
    ],
    "cohort_retention": [
        (2023, 1, 0, 1, 1, 1, 140),
        (2023, 1, 1, 1, 1, 1, 4),
        (2024, 1, 0, 1, 1, 1, 16),
    ],
    "overdue_customers": [(1, 4, 10, 20, 334, True)],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    lines = [
        make_line(**dict(zip(COLUMN_NAMES, values)), description=values[1])
        for values in LINES
    ]
    return odd_data.write_data_dir(
        tmp_path_factory.mktemp("worked"), {"invoice_lines": lines}
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_report(spark, data_dir, name):
    assert collect_sorted_rows(QUERIES[name](spark, data_dir)) == sort_rows(
        EXPECTED[name]
    )


@pytest.mark.parametrize("name", ["customer_metrics", "customer_rfm"])
@pytest.mark.parametrize(
    ("day", "expected"), [(11, (1, 0, 2, 100)), (30, (1, 19, 2, 100))]
)
def test_excludes_purchases_after_anchor_date(spark, data_dir, name, day, expected):
    metrics = QUERIES[name](spark, data_dir, anchor=date(2023, 1, day))
    assert collect_sorted_rows(
        metrics.select("customer_id", "recency", "frequency", "monetary")
    ) == [expected]
