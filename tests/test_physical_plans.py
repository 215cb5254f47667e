"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import (
    create_df,
    make_line,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)
from tillhouse.cli import QUERIES
from tillhouse.operators import joins
from tillhouse.operators.joins import Lookup, join_lookup, join_null_safe


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("monthly_sales_trend", {"quantity", "invoice_date", "price"}),
        ("sales_cube", {"invoice", "quantity", "invoice_date", "price", "country"}),
        ("sales_kpis", {"invoice", "quantity", "price", "country"}),
        ("non_product_codes", {"stock_code", "quantity", "price"}),
        ("top_returned_products", {"invoice", "stock_code", "description", "quantity"}),
    ],
)
def test_lines_are_scanned_once_with_column_pruning(spark, sample_dir, name, columns):
    plan = get_physical_plan(QUERIES[name](spark, sample_dir))
    (scanned_cols,) = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert set(re.findall(r"(\w+)#", scanned_cols)) == columns


@pytest.mark.parametrize(
    ("name", "filters"),
    [
        (
            "sales_slice",
            ["In(country", "OrEqual(invoice_date,2023-10", "Than(invoice_date,2024"],
        ),
        ("country_growth", ["GreaterThanOrEqual(invoice_date,20"]),
    ],
)
def test_country_and_date_filters_are_pushed_down(spark, sample_dir, name, filters):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_physical_plan(QUERIES[name](spark, sample_dir))
    assert all(
        predicate in plan.partition("PushedFilters:")[2] for predicate in filters
    )


@pytest.mark.parametrize("name", ["customer_line_counts", "split_invoices"])
def test_lines_are_aggregated_before_count_distinct_expand(spark, sample_dir, name):
    below_expand = get_physical_plan(QUERIES[name](spark, sample_dir)).rpartition(
        "Expand"
    )[2]
    assert "HashAggregate" in below_expand


@pytest.mark.parametrize(
    ("name", "hot_keys"),
    [
        ("product_recommendations", {"label", "item", "b", "stock_code", "rank"}),
        ("return_risk", {"customer_id", "stock_code"}),
        ("segment_top_products", {"customer_id"}),
    ],
)
def test_skewed_product_and_customer_keys_are_salted(
    spark, tmp_path, monkeypatch, name, hot_keys
):
    def make_basket(invoice_no, codes):
        invoice_fields = {
            "invoice": str(invoice_no),
            "customer_id": invoice_no % 3 and invoice_no,
        }
        day = "2023-12-20" if invoice_no > 800 else "2023-06-01"
        return [
            make_line(stock_code=str(code), invoice_date=day, **invoice_fields)
            for code in codes
        ]

    lines = make_basket(0, ["BEST", "MATE", *range(70)])
    for invoice_no in range(1, 900):
        lines += make_basket(
            invoice_no,
            [invoice_no % 70] if invoice_no % 4 else ["BEST", "MATE", invoice_no % 70],
        )
    create_df(spark, lines).write.parquet(f"{tmp_path}/invoice_lines.parquet")
    expected = collect_sorted_rows(QUERIES[name](spark, tmp_path))
    salted_keys = set()
    join_salted = joins.join_salted

    def spy_join_salted(df, lookup, keys, *options):
        joined_df = join_salted(df, lookup, keys, *options)
        salted_keys.update(
            key
            for key in keys
            if re.search(rf"\[{key}#\w+, _salt#", get_physical_plan(joined_df))
        )
        return joined_df

    monkeypatch.setattr(joins, "join_salted", spy_join_salted)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "_HOT_KEY_SAMPLE", 1.0)
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        assert collect_sorted_rows(QUERIES[name](spark, tmp_path)) == expected != []
    assert salted_keys >= hot_keys


def test_top_n_per_group_is_limited_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(QUERIES["market_top_products"](spark, sample_dir))
    assert re.search("WindowGroupLimit .*Partial", plan)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_optimization_applies_between_aggregations(
    spark, as_on_a_cluster, how
):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    df = spark.range(0, 60_000, 1, 8).select(key, F.xxhash64("id").alias("value"))
    joined_df = join_null_safe(
        df, df.groupBy("key").count().where("count > 0"), ["key"], how
    )
    low_threshold_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, low_threshold_conf):
        result_df = joined_df.groupBy("key").max()
        result_df.collect()
    assert "skew=true" in get_physical_plan(result_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_duplicate_rows_span_partitions_when_lookup_is_not_broadcast(
    spark, as_on_a_cluster, how
):
    key = (
        F.when(F.col("id") % 3 == 0, 0).when(F.col("id") > 9, F.col("id")).alias("key")
    )
    lines_df = spark.range(0, 30_000, 1, 16).select(key)
    lookup_df = spark.range(20_000).selectExpr("id AS key", "-id AS value")
    joined_df = join_lookup(lines_df, Lookup.store(lookup_df, "lookup"), ["key"], how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        lines_df.join(lookup_df, "key", how)
    )
    partition_ids_df = (
        joined_df.withColumn("task", F.spark_partition_id())
        .where("key = 0")
        .select("task")
    )
    assert partition_ids_df.distinct().count() > 1


def test_broadcast_threshold_uses_uncompressed_lookup_size(spark):
    ids_df = spark.range(10_000)
    long_text = F.repeat(F.lit("x"), 10_000)
    assert Lookup.store(ids_df, "ids").fits_broadcast()
    assert not Lookup.store(
        ids_df.withColumn("text", long_text), "texts"
    ).fits_broadcast()
    nested_df = ids_df.withColumn("texts", F.array(F.struct(long_text.alias("text"))))
    assert not Lookup.store(nested_df, "nested").fits_broadcast()
    assert Lookup.store(ids_df.where("id < 0").distinct(), "none").n_rows == 0
