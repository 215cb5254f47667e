"""Cohort retention, overdue customers and customer return rates.

Purchases are pre-aggregated to one row per customer and month or day before any window function,
so window partition size is bounded by the date range regardless of a customer's purchase volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.customers.silver import is_purchase
from tillhouse.functions.lines import is_cancellation
from tillhouse.functions.money import (
    cast_decimals_to_double,
    rounded_line_amount,
    rounded_share,
    sum_or_zero,
)
from tillhouse.functions.periods import (
    days_before_latest,
    month_number,
    split_month_number,
)
from tillhouse.sources.scratch import materialize


def cohort_retention(purchases: DataFrame) -> DataFrame:
    """Compute retention and revenue by first-purchase month cohort and months elapsed."""
    first_month = F.min("month").over(Window.partitionBy("customer_id"))
    cohort_activity = (
        purchases.where(F.col("invoice_date").isNotNull())
        .groupBy("customer_id", month_number().alias("month"))
        .agg(F.sum("total_amount").alias("revenue"))
        .withColumn("cohort", first_month)
        .groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_since"))
        .agg(F.count("*").alias("active_customers"), F.sum("revenue").alias("revenue"))
        .withColumn(
            "cohort_size", F.max("active_customers").over(Window.partitionBy("cohort"))
        )
    )
    return cast_decimals_to_double(
        cohort_activity.select(
            *split_month_number(F.col("cohort"), prefix="cohort_"),
            "months_since",
            "cohort_size",
            "active_customers",
            (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
            "revenue",
        )
    )


def overdue_customers(
    purchases: DataFrame, min_purchase_days: int = 3, gap_multiplier: float = 2.0
) -> DataFrame:
    """Return purchase gap statistics and an overdue flag for each repeat customer.

    A customer is overdue when their recency exceeds ``gap_multiplier`` times their median gap.
    """
    previous_day = F.lag("day").over(Window.partitionBy("customer_id").orderBy("day"))
    gap_stats = materialize(
        purchases.where(F.col("invoice_date").isNotNull())
        .select("customer_id", F.to_date("invoice_date").alias("day"))
        .distinct()
        .withColumn("gap", F.datediff("day", previous_day))
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("purchase_days"),
            F.median("gap").alias("median_gap"),
            F.max("gap").alias("longest_gap"),
            F.max("day").alias("last_day"),
        ),
        "buying-rhythms",
    )
    return (
        gap_stats.withColumn("recency", days_before_latest(gap_stats, "last_day"))
        .withColumn(
            "is_overdue", F.col("recency") > gap_multiplier * F.col("median_gap")
        )
        .where(F.col("purchase_days") >= min_purchase_days)
        .drop("last_day")
    )


def customer_return_rates(lines: DataFrame) -> DataFrame:
    """Compare each customer's returned amount with the gross spend used for RFM scoring."""
    is_return = (
        F.col("customer_id").isNotNull()
        & is_cancellation(F.col("invoice"))
        & (F.col("quantity") < 0)
        & (F.col("price") > 0)
    )
    lines_with_value = lines.where(is_purchase() | is_return).withColumn(
        "value", rounded_line_amount()
    )
    has_negative_quantity = F.col("quantity") < 0
    gross_spend = sum_or_zero(F.when(~has_negative_quantity, F.col("value")))
    returned_amount = sum_or_zero(F.when(has_negative_quantity, -F.col("value")))
    return cast_decimals_to_double(
        lines_with_value.groupBy("customer_id").agg(
            gross_spend.alias("monetary"),
            returned_amount.alias("returned_amount"),
            (gross_spend - returned_amount).alias("net_spend"),
            F.count_distinct(F.when(has_negative_quantity, F.col("invoice"))).alias(
                "return_invoices"
            ),
            rounded_share(returned_amount, gross_spend + returned_amount, 4).alias(
                "return_rate"
            ),
        )
    )
