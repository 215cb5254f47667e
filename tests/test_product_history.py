"""Tests for product version history (SCD Type 2) against hand-computed results."""

from datetime import date

import pytest

from tests.support import create_df, make_line, collect_sorted_rows
from tillhouse.incremental.keyed_table import KeyedTable
from tillhouse.incremental.product_history import ProductHistory
from tillhouse.products.silver import goods_lines
from tillhouse.schemas import INVOICE_FEED

JANUARY, FEBRUARY, APRIL = (date(2023, month, 1) for month in (1, 2, 4))
UNCHANGED_VERSION = ("B", 1, 1, "Unknown Product", JANUARY, None, 0)


def make_sale(month, price, **overrides):
    return make_line(
        **{"stock_code": "A", **overrides}, invoice_date=f"{month} 00:00", price=price
    )


def delivery(spark, *line_ids):
    late_lines = [make_sale(FEBRUARY, "2", line_id=line_id) for line_id in line_ids]
    return goods_lines(create_df(spark, late_lines, INVOICE_FEED), keep=["line_id"])


@pytest.fixture
def history(spark, lake):
    lines = [
        make_sale(JANUARY, "2"),
        *[make_sale(FEBRUARY, "3")] * 2,
        make_sale(APRIL, "2"),
    ]
    lines += [
        make_sale(APRIL, "1", invoice="c7"),
        make_sale(APRIL, "0"),
        make_sale(APRIL, "1", stock_code="post"),
    ]
    lines += [
        make_sale(month, "1", stock_code=" b", description=" ")
        for month in (JANUARY, APRIL)
    ]
    product_history = ProductHistory(lake)
    product_history.load(goods_lines(create_df(spark, lines)))
    return product_history


def test_refresh_deduplicates_late_lines_and_merges_only_affected_versions(
    spark, history
):
    assert history.refresh(delivery(spark, 1, 1))
    assert not history.refresh(delivery(spark, 1))
    assert collect_sorted_rows(history.table.read()) == [
        ("A", 1, 2, "MUG", JANUARY, FEBRUARY, 1),
        ("A", 2, 3, "MUG", FEBRUARY, APRIL, 1),
        ("A", 3, 2, "MUG", APRIL, None, 1),
        UNCHANGED_VERSION,
    ]
    assert history.refresh(delivery(spark, 1, 2))
    assert collect_sorted_rows(history.table.read()) == [
        ("A", 1, 2, "MUG", JANUARY, None, 2),
        UNCHANGED_VERSION,
    ]


def test_retrying_interrupted_refresh_does_not_double_count(
    spark, history, monkeypatch
):
    def raise_interrupted(*_, **__):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(KeyedTable, "upsert", raise_interrupted)
        history.refresh(delivery(spark, 1))
    assert history.refresh(delivery(spark, 1))
    assert history.table.read().where("stock_code = 'A'").count() == 3
