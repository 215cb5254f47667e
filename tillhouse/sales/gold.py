"""Net sales, distinct invoices and units at any grain of year, month and country.

An invoice can span months and countries, so invoice counts are non-additive and must be computed
separately at each grain. Null dates and null countries form their own groups.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import cast_decimals_to_double
from tillhouse.functions.periods import year_and_month
from tillhouse.operators.totals import InvoiceTotals
from tillhouse.sources.lakehouse import (
    COUNTRY_SALES,
    MONTHLY_COUNTRY_SALES,
    MONTHLY_SALES,
    Dataset,
)
from tillhouse.sources.scratch import materialize

Grain = tuple[str, ...]

BY_MONTH_AND_COUNTRY: Grain = ("year", "month", "country")
BY_MONTH: Grain = ("year", "month")
BY_COUNTRY: Grain = ("country",)
OVERALL: Grain = ()

GOLD_GRAINS = {
    MONTHLY_SALES: BY_MONTH,
    COUNTRY_SALES: BY_COUNTRY,
    MONTHLY_COUNTRY_SALES: BY_MONTH_AND_COUNTRY,
}

MEASURES = ("net_sales", "total_invoice", "total_quantity")


def grain_name(grain: Grain) -> str:
    """Return the label that identifies a grain in multi-grain tables."""
    return "_".join(grain) or "all"


def _sales_facts(silver: DataFrame) -> DataFrame:
    measures = {"net_sales": F.col("total_amount"), "total_quantity": F.col("quantity")}
    return silver.withColumns({**year_and_month(), **measures})


def sales_totals(grain: Grain) -> InvoiceTotals:
    """Return the aggregation spec for Silver sales at the given grain."""
    return InvoiceTotals(
        grain, _sales_facts, "total_invoice", ("net_sales", "total_quantity")
    )


def format_gold_sales(
    totals_df: DataFrame, grain: Grain, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Select the Gold table columns from exact totals and cast decimals to double."""
    return cast_decimals_to_double(totals_df.select(*grain, *MEASURES, *extra_columns))


def sales_by(silver: DataFrame, grain: Grain) -> DataFrame:
    """Build the Gold sales table at the given grain."""
    return format_gold_sales(sales_totals(grain).of(silver), grain)


def _finest_grain(grains: Sequence[Grain]) -> Grain:
    return tuple(
        key for key in BY_MONTH_AND_COUNTRY if any(key in grain for grain in grains)
    )


def explode_by_grain(df: DataFrame, grains: Sequence[Grain]) -> DataFrame:
    """Replicate each row once per ``grain``, setting the keys outside that grain to null."""
    grouping_keys = {
        key: F.when(
            F.col("grain").isin([grain_name(g) for g in grains if key in g]), F.col(key)
        )
        for key in _finest_grain(grains)
    }
    grain_names = [grain_name(grain) for grain in grains]
    return df.withColumn("grain", F.explode(F.lit(grain_names))).withColumns(
        grouping_keys
    )


def sales_at_grains(silver: DataFrame, grains: Sequence[Grain]) -> DataFrame:
    """Compute exact totals at several grains in one scan. Keys outside a row's ``grain`` are null.

    Lines are pre-aggregated per invoice at the finest grain. Nearly all invoices fall in a single
    group, so their counts are additive. Only the few multi-group invoices need a distinct count at
    each grain, which makes additional grains cheap. Window partition size is bounded by the number
    of groups, even for a very large invoice.
    """
    base_agg = sales_totals(_finest_grain(grains))
    sum_exprs = base_agg.merged_measures()
    spans_groups = F.count("*").over(Window.partitionBy("invoice")) > 1
    partial_totals_df = (
        base_agg.per_invoice(silver)
        .withColumn("spanning", F.when(spans_groups, F.col("invoice")))
        .groupBy("spanning", *base_agg.keys)
        .agg(*sum_exprs, (F.count("invoice") - F.count("spanning")).alias("contained"))
    )
    invoice_count = F.sum("contained") + F.count_distinct("spanning")
    return (
        explode_by_grain(partial_totals_df, grains)
        .groupBy("grain", *base_agg.keys)
        .agg(*sum_exprs, invoice_count.alias(base_agg.invoice_count))
        .select("grain", *base_agg.keys, *MEASURES)
    )


def gold_sales_tables(silver: DataFrame) -> dict[Dataset, DataFrame]:
    """Build the monthly, country and month-country tables in a single pass over Silver."""
    totals_df = materialize(
        sales_at_grains(silver, list(GOLD_GRAINS.values())), "sales-totals"
    )
    return {
        dataset: format_gold_sales(
            totals_df.where(F.col("grain") == grain_name(grain)), grain
        )
        for dataset, grain in GOLD_GRAINS.items()
    }


def sales_cube(silver: DataFrame) -> DataFrame:
    """Compute totals for all eight grouping sets of year, month and country."""
    dimensions = BY_MONTH_AND_COUNTRY
    grains = [
        grain
        for size in range(len(dimensions) + 1)
        for grain in combinations(dimensions, size)
    ]
    return cast_decimals_to_double(sales_at_grains(silver, grains))
