"""Sales tables and reports for a data directory.

Queries that write output use the lakehouse at ``root``, or scratch space if ``root`` is not set.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import cast_decimals_to_double
from tillhouse.operators.stacking import union_by_name
from tillhouse.sales import dashboard, estimates, gold, silver, star, trends
from tillhouse.sales.exports import export_sales
from tillhouse.session import run_concurrently
from tillhouse.sources import inputs, lakehouse
from tillhouse.sources.lakehouse import Dataset, Lakehouse
from tillhouse.sources.scratch import materialize


def _load_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.silver_sales(inputs.invoice_lines(spark, data_dir))


def silver_sales(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write and return the Silver sales table, in which returns have negative amounts."""
    return (
        Lakehouse.at(spark, root)
        .write(lakehouse.SILVER_SALES, _load_silver(spark, data_dir))
        .read()
    )


def monthly_sales(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write and return the Gold table of net sales, invoices and units per month."""
    totals_df = gold.sales_by(_load_silver(spark, data_dir), gold.BY_MONTH)
    return Lakehouse.at(spark, root).write(lakehouse.MONTHLY_SALES, totals_df).read()


def country_sales(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write and return the Gold table of net sales, invoices and units per country."""
    totals_df = gold.sales_by(_load_silver(spark, data_dir), gold.BY_COUNTRY)
    return Lakehouse.at(spark, root).write(lakehouse.COUNTRY_SALES, totals_df).read()


def monthly_country_sales(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write and return the Gold table of net sales, invoices and units per month and country."""
    totals_df = gold.sales_by(_load_silver(spark, data_dir), gold.BY_MONTH_AND_COUNTRY)
    return (
        Lakehouse.at(spark, root)
        .write(lakehouse.MONTHLY_COUNTRY_SALES, totals_df)
        .read()
    )


def sales_exports(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the three Gold sales tables and their CSV extracts, and return the exported rows."""
    lake = Lakehouse.at(spark, root)
    silver_df = lake.write(lakehouse.SILVER_SALES, _load_silver(spark, data_dir)).read()

    def publish(dataset: Dataset, totals_df: DataFrame) -> DataFrame:
        lake.write(dataset, totals_df)
        exported_df = export_sales(lake, dataset).read_in_order()
        return exported_df.withColumn("dataset", F.lit(dataset.name))

    tables = gold.gold_sales_tables(silver_df)
    extracts = run_concurrently(
        spark, (partial(publish, *table) for table in tables.items())
    )
    return union_by_name(extracts).select(
        "dataset", "row_no", *gold.BY_MONTH_AND_COUNTRY, *gold.MEASURES
    )


def top_countries_by_sales(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the top ``k`` countries by each of net sales, invoice count and units."""
    country_totals_df = gold.sales_totals(gold.BY_COUNTRY).of(
        _load_silver(spark, data_dir)
    )
    top_df = dashboard.top_countries(
        materialize(country_totals_df, "country-totals"), k
    )
    return cast_decimals_to_double(
        top_df.select("ranked_by", "place", "country", *gold.MEASURES)
    )


def sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sales dashboard KPIs."""
    return dashboard.sales_kpis(_load_silver(spark, data_dir))


def sales_slice(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] | None = (2023,),
    months: Sequence[int] | None = (10, 11, 12),
    countries: Sequence[str] | None = ("Avelmark", "Brenvolt", "Ilvaréne"),
) -> DataFrame:
    """Return filtered sales by month and country. Spark applies the filters before aggregating."""
    lines = dashboard.filter_lines_by_period(
        _load_silver(spark, data_dir), years, months
    )
    totals_df = gold.sales_by(lines, gold.BY_MONTH_AND_COUNTRY)
    return dashboard.sales_slice(totals_df, years, months, countries)


def returns_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the impact of cancellations on monthly sales."""
    return dashboard.returns_impact(_load_silver(spark, data_dir))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales for every combination of dimensions, as invoice counts are non-additive."""
    return gold.sales_cube(_load_silver(spark, data_dir))


def monthly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly net sales, month-over-month and year-over-year growth, and YTD sales."""
    return trends.monthly_sales_trend(_load_silver(spark, data_dir))


def country_growth(
    spark: SparkSession, data_dir: str, period_days: int = 365
) -> DataFrame:
    """Compare each country's latest period with the prior one to identify growing markets."""
    return trends.country_growth(inputs.invoice_lines(spark, data_dir), period_days)


def approx_sales_distincts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write sketches per month and country, then estimate distinct counts from them alone."""
    sketches_df = estimates.build_sales_sketches(inputs.invoice_lines(spark, data_dir))
    stored_df = (
        Lakehouse.at(spark, root).write(lakehouse.SALES_SKETCHES, sketches_df).read()
    )
    return estimates.estimate_distinct_counts(stored_df)


def approx_invoice_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 invoice values for each country."""
    return estimates.invoice_value_quantiles(_load_silver(spark, data_dir))


def sales_star_schema(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the star schema and return facts joined to product, customer, country and calendar."""
    lake = Lakehouse.at(spark, root)
    star.publish_star_schema(lake, inputs.invoice_lines(spark, data_dir))
    return star.read_star_schema(lake)
