"""Check Gold tables against hand-calculated results for twelve edge-case invoice lines."""

from collections import Counter
from datetime import date
from itertools import product

import pytest

from tests.support import create_df, make_line, collect_sorted_rows
from tillhouse.customers.history import segment_migration
from tillhouse.customers.rfm import customer_rfm
from tillhouse.customers.segments import SegmentRule, segment_name
from tillhouse.customers.silver import silver_customer
from tillhouse.products import gold as product_gold
from tillhouse.products.silver import silver_product
from tillhouse.sales import gold as sales_gold
from tillhouse.sales.silver import silver_sales
from tillhouse.schemas import LINE_COLUMNS

LINES = [
    ("1001", "10A", "MUG", 10, "2010-01-05 09:00", "2.50", 1, "UK"),
    ("1001", "10A", "MUG", 10, "2010-01-05 09:00", "2.50", 1, "UK"),
    ("1002", " 10a ", " MUG ", 5, "2010-01-31 23:59", "2.50", 2, "France"),
    ("1002", "POST", "POSTAGE", 1, "2010-02-01 00:01", "18.00", 2, "France"),
    ("C1003", "10A", "MUG", -4, "2010-02-02 10:00", "2.50", 1, "UK"),
    ("c1004", "10A", "MUG", -1, "2010-02-03 10:00", "2.50", 1, "UK"),
    ("1005", "10A", None, -3, "2010-02-04 10:00", "0", None, "UK"),
    ("1006", "20B", "PAD", 5, "2010-02-05 10:00", "0.001", 3, "UK"),
    ("C1007", "20B", "PAD", 2, "2010-02-06 10:00", "1.00", 3, "UK"),
    (None, "20B", "PAD", 1, "2010-02-07 10:00", "1.00", 4, "UK"),
    ("1008", "30C", " ", 2, "2010-02-08 10:00", "3.00", 5, None),
    ("1009", None, "BAG", 1, None, "4.00", None, "UK"),
]


@pytest.fixture
def lines(spark):
    return create_df(
        spark, [make_line(**dict(zip(LINE_COLUMNS, values))) for values in LINES]
    )


def test_monthly_sales_are_net_and_unrounded(lines):
    assert collect_sorted_rows(
        sales_gold.sales_by(silver_sales(lines), sales_gold.BY_MONTH)
    ) == [
        (None, None, 4.0, 1, 1),
        (2010, 1, 62.5, 2, 25),
        (2010, 2, 14.505, 7, 3),
    ]


def test_invoice_spanning_months_is_counted_once_per_country(lines):
    assert collect_sorted_rows(
        sales_gold.sales_by(silver_sales(lines), sales_gold.BY_COUNTRY)
    ) == [
        (None, 6.0, 1, 2),
        ("France", 30.5, 1, 6),
        ("UK", 44.505, 7, 21),
    ]


def test_top_products_use_gross_sales(lines):
    assert collect_sorted_rows(product_gold.top_products(silver_product(lines))) == [
        ("10A", "MUG", 25, 62.5, 2, 1, 1),
        ("20B", "PAD", 5, 0.01, 1, 3, 2),
        ("30C", "Unknown Product", 2, 6.0, 1, 2, 3),
    ]


def test_cancellation_rates_divide_by_sold_plus_cancelled(lines):
    assert collect_sorted_rows(
        product_gold.product_cancellation_rate(silver_product(lines))
    ) == [
        ("10A", "MUG", 25, 5, 2, 2, 30, 0.1667, 16.67),
        ("10A", "Unknown Product", 0, 0, 1, 0, 0, 0.0, 0.0),
        ("20B", "PAD", 5, 2, 1, 1, 7, 0.2857, 28.57),
        ("30C", "Unknown Product", 2, 0, 1, 0, 2, 0.0, 0.0),
    ]


def test_customers_are_scored_on_positive_purchases(lines):
    assert collect_sorted_rows(customer_rfm(silver_customer(lines))) == [
        (1, 34, 1, 50.0, 4, 5, 1, "145", "At Risk"),
        (2, 7, 1, 30.5, 3, 4, 2, "234", "Others"),
        (3, 2, 2, 2.01, 5, 2, 3, "352", "Others"),
        (4, 1, 0, 1.0, 1, 1, 4, "411", "Others"),
        (5, 0, 1, 6.0, 2, 3, 5, "523", "New Customers"),
    ]


def test_anchor_date_and_segment_rules_are_configurable(lines):
    rules = [SegmentRule("Lost", r=(1, 1))]
    rfm = customer_rfm(silver_customer(lines), anchor=date(2010, 3, 1), rules=rules)
    assert collect_sorted_rows(rfm.select("customer_id", "recency", "segment"))[:2] == [
        (1, 55, "Lost"),
        (2, 28, "Others"),
    ]


@pytest.mark.parametrize("year", [2009, 2011])
def test_no_segment_migration_when_cutoff_is_outside_purchase_date_range(lines, year):
    migrations = segment_migration(silver_customer(lines), since=date(year, 1, 1))
    assert collect_sorted_rows(migrations) == [
        (segment if year == 2011 else "Not Scored", segment, customer_count)
        for segment, customer_count in [
            ("At Risk", 1),
            ("New Customers", 1),
            ("Others", 3),
        ]
    ]


def test_standard_rules_classify_all_score_combinations(spark):
    scores = create_df(
        spark, product(range(1, 6), repeat=3), "r_score int, f_score int, m_score int"
    )
    assert Counter(name for (name,) in scores.select(segment_name()).collect()) == {
        "Champions": 4,
        "Loyal Customers": 16,
        "New Customers": 10,
        "At Risk": 20,
        "Big Spenders": 15,
        "Others": 60,
    }
