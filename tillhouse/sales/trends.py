"""Sales trends and period-over-period growth."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import (
    line_amount,
    cast_decimals_to_double,
    ratio,
    sum_or_zero,
)
from tillhouse.functions.periods import month_number, split_month_number


def monthly_sales_trend(silver: DataFrame) -> DataFrame:
    """Compute monthly net sales, month-over-month and year-over-year growth, and YTD sales.

    Lines with a null date are excluded. Growth is relative to the absolute value of the earlier
    month's sales, and is null if that month is missing or its sales are zero.
    """
    monthly_df = (
        silver.where(F.col("invoice_date").isNotNull())
        .groupBy(month_number().alias("number"))
        .agg(sum_or_zero("total_amount").alias("sales"))
    )
    # Lag by calendar offset rather than row position, so missing months never shift a comparison.
    exploded_df = monthly_df.withColumn("months_back", F.explode(F.lit([0, 1, 12])))

    def lag_sales(months_back: int) -> Column:
        return F.max(F.when(F.col("months_back") == months_back, F.col("sales")))

    def compute_growth(months_back: int) -> Column:
        return ratio(
            lag_sales(0) - lag_sales(months_back), F.abs(lag_sales(months_back))
        )

    measures = {
        "net_sales": lag_sales(0),
        "month_growth": compute_growth(1),
        "year_growth": compute_growth(12),
    }
    trend_df = (
        exploded_df.groupBy((F.col("number") + F.col("months_back")).alias("number"))
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .where(F.col("net_sales").isNotNull())
        .select(*split_month_number(F.col("number")), *measures)
    )
    year_to_date = F.sum("net_sales").over(Window.partitionBy("year").orderBy("month"))
    return cast_decimals_to_double(trend_df.withColumn("year_to_date", year_to_date))


def country_growth(lines: DataFrame, period_days: int = 365) -> DataFrame:
    """Compare sales and customer counts per country between the data's last two periods."""
    latest_date = lines.agg(F.to_date(F.max("invoice_date")).cast("string")).first()[0]

    def is_within_last(days: int) -> Column:
        first_day = F.date_sub(F.lit(latest_date).cast("date"), days - 1)
        return F.col("invoice_date") >= first_day.cast("timestamp_ntz")

    customer_sales_df = (
        lines.where(is_within_last(2 * period_days))
        .groupBy(
            "country", "customer_id", is_within_last(period_days).alias("is_recent")
        )
        .agg(F.sum(line_amount()).alias("sales"))
    )
    is_recent = F.col("is_recent")
    sales = F.col("sales")
    customer_id = F.col("customer_id")
    recent_sales = sum_or_zero(F.when(is_recent, sales))
    prior_sales = sum_or_zero(F.when(~is_recent, sales))
    return cast_decimals_to_double(
        customer_sales_df.groupBy("country").agg(
            recent_sales.alias("recent_sales"),
            prior_sales.alias("prior_sales"),
            F.count(F.when(is_recent, customer_id)).alias("recent_customers"),
            F.count(F.when(~is_recent, customer_id)).alias("prior_customers"),
            ratio(recent_sales - prior_sales, prior_sales).alias("growth"),
        )
    )
