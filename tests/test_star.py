"""Tests for the star schema's fact and dimension tables."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import (
    FORCE_SHUFFLE_CONF,
    assert_results_equal,
    create_df,
    make_line,
    collect_sorted_rows,
    run_sql,
    settings,
)
from tillhouse.sales import star
from tillhouse.sales.queries import sales_star_schema
from tillhouse.sources.lakehouse import CALENDAR, COUNTRY_DIMENSION, SALES_FACTS

DIMENSION_COLUMNS = {
    "product_key": ["stock_code", "description"],
    "customer_key": ["customer_id"],
    "country_key": ["country"],
    "day_key": ["sales_day"],
}

LINES = [
    make_line(invoice_date="2024-02-28 23:30"),
    make_line(invoice_date="2024-03-01 00:10", country="NORTHLAND", customer_id=2),
    make_line(invoice_date=None, country=None, customer_id=None, stock_code=None),
]


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir", "empty_dir"])
def test_facts_match_source_lines_with_one_surrogate_key_per_member(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    joined_df = sales_star_schema(spark, data_dir)
    assert_results_equal(
        joined_df.drop(*DIMENSION_COLUMNS),
        run_sql("FROM ${sales/lines_with_dimensions}", data_dir),
    )
    for surrogate_key, natural_key_cols in DIMENSION_COLUMNS.items():
        pairs = collect_sorted_rows(
            joined_df.select(surrogate_key, *natural_key_cols).distinct()
        )
        keys = {pair[0] for pair in pairs} - {None}
        members = {pair[1:] for pair in pairs}
        assert len(pairs) == len(keys) == len(members)


def test_calendar_has_no_gaps_and_keys_are_stable_across_session_configs(spark, lake):
    star.publish_star_schema(lake, create_df(spark, LINES))
    assert collect_sorted_rows(lake.read(CALENDAR)) == [
        (0, None, None, None),
        (20240228, date(2024, 2, 28), 2024, 2),
        (20240229, date(2024, 2, 29), 2024, 2),
        (20240301, date(2024, 3, 1), 2024, 3),
    ]
    assert lake.read(SALES_FACTS).columns == [
        *DIMENSION_COLUMNS,
        "invoice",
        "quantity",
        "total_amount",
    ]
    before = collect_sorted_rows(star.read_star_schema(lake))
    with settings(
        spark, {**FORCE_SHUFFLE_CONF, "spark.sql.session.timeZone": "Pacific/Auckland"}
    ):
        star.publish_star_schema(lake, create_df(spark, LINES[::-1]))
        assert collect_sorted_rows(star.read_star_schema(lake)) == before


def test_hash_collision_is_retried_with_new_seed(spark, lake, monkeypatch):
    def hash_with_initial_collision(natural_key, seed, original_hash=star.member_hash):
        return original_hash(natural_key, seed) * min(seed, 1)

    monkeypatch.setattr(star, "member_hash", hash_with_initial_collision)
    star.publish_star_schema(lake, create_df(spark, LINES))
    assert lake.read(SALES_FACTS).select("country_key").distinct().count() == 3


def test_validation_detects_missing_or_duplicate_members_and_sales_mismatch(
    spark, lake
):
    lines_df = create_df(spark, LINES)
    star.publish_star_schema(lake, lines_df)
    with pytest.raises(star.StarSchemaError, match="net sales"):
        star.validate_star_schema(lake, lines_df.withColumn("quantity", F.lit(2)))
    countries_df = spark.createDataFrame(lake.read(COUNTRY_DIMENSION).toArrow())
    for invalid_df in (countries_df.dropna(), countries_df.union(countries_df)):
        lake.write(COUNTRY_DIMENSION, invalid_df)
        with pytest.raises(star.StarSchemaError, match="country_key"):
            star.validate_star_schema(lake, lines_df)
