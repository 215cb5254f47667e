"""Metrics and filters for the sales dashboard."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import cast_decimals_to_double, ratio, sum_or_zero
from tillhouse.functions.periods import within_months, year_and_month
from tillhouse.operators.top import top_lists, top_per_group
from tillhouse.sales.gold import (
    BY_COUNTRY,
    MEASURES,
    OVERALL,
    grain_name,
    sales_at_grains,
)


def top_countries(
    country_sales: DataFrame, k: int = 10, by: Sequence[str] = MEASURES
) -> DataFrame:
    """Return the top ``k`` countries in the stored country table for each measure in ``by``."""
    return top_lists(
        country_sales, k, {measure: [F.desc(measure), "country"] for measure in by}
    )


def sales_kpis(silver: DataFrame) -> DataFrame:
    """Return one row with overall net sales, invoices and units, and the top country by sales."""
    totals_df = sales_at_grains(silver, [OVERALL, BY_COUNTRY])
    top_df = top_per_group(totals_df, ["grain"], 1, [F.desc("net_sales"), "country"])
    is_overall = F.col("grain") == grain_name(OVERALL)
    overall = {name: F.when(is_overall, F.col(name)) for name in MEASURES}
    return cast_decimals_to_double(
        top_df.agg(
            F.sum(overall["net_sales"]).alias("net_sales"),
            sum_or_zero(overall["total_invoice"]).alias("total_invoice"),
            F.sum(overall["total_quantity"]).alias("total_quantity"),
            F.max("country").alias("top_country"),
            F.sum(F.when(~is_overall, F.col("net_sales"))).alias("top_country_sales"),
        )
    )


def filter_lines_by_period(
    lines: DataFrame, years: Sequence[int] | None, months: Sequence[int] | None
) -> DataFrame:
    """Filter lines to the selected periods so that the scan can skip the others."""
    if years is None:
        return lines
    months = range(1, 13) if months is None else months
    return lines.where(
        within_months(12 * year + month - 1 for year in years for month in months)
    )


def sales_slice(
    sales_df: DataFrame,
    years: Sequence[int] | None = None,
    months: Sequence[int] | None = None,
    countries: Sequence[str] | None = None,
) -> DataFrame:
    """Filter a sales table by exact match on year, month and country. ``None`` skips a filter."""
    for column, values in {
        "year": years,
        "month": months,
        "country": countries,
    }.items():
        if values is not None:
            sales_df = sales_df.where(F.col(column).isin(list(values)))
    return sales_df


def returns_impact(silver: DataFrame) -> DataFrame:
    """Compute monthly gross sales, cancelled amount, net sales and cancelled share of gross."""
    amount = F.col("total_amount")
    is_cancelled = F.col("is_cancelled")
    gross_sales = sum_or_zero(F.when(~is_cancelled, amount))
    cancelled_amount = sum_or_zero(F.when(is_cancelled, amount))
    return cast_decimals_to_double(
        silver.withColumns(year_and_month())
        .groupBy("year", "month")
        .agg(
            gross_sales.alias("gross_sales"),
            cancelled_amount.alias("cancelled_amount"),
            (gross_sales + cancelled_amount).alias("net_sales"),
            ratio(-cancelled_amount, gross_sales).alias("cancelled_share"),
        )
    )
