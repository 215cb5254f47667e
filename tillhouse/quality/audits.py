"""Audits of the cleaning rules applied to Bronze lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.customers.silver import is_purchase, purchase_conditions
from tillhouse.functions.labels import first_matching_label
from tillhouse.functions.lines import (
    FEE_CODES,
    clean_stock_code,
    is_cancellation,
    is_product_code,
)
from tillhouse.functions.money import (
    line_amount,
    cast_decimals_to_double,
    ratio,
    rounded_line_amount,
    sum_or_zero,
)
from tillhouse.functions.periods import month_number, year_and_month
from tillhouse.operators.joins import Lookup, join_lookup
from tillhouse.quality.profiles import distinct_values
from tillhouse.schemas import LINE_COLUMNS


def customer_line_counts(lines: DataFrame) -> DataFrame:
    """Return one row of input and retained counts for the Silver customer stage."""
    is_retained = F.col("kept")
    is_cancelled = is_cancellation(F.col("invoice"))

    def count_lines_where(condition: Column) -> Column:
        return sum_or_zero(F.when(condition, F.col("count")))

    # Pre-aggregate by invoice, because two distinct counts expand their input threefold.
    per_invoice = lines.groupBy(
        "customer_id", "invoice", is_purchase().alias("kept")
    ).count()
    return per_invoice.agg(
        sum_or_zero("count").alias("source_rows"),
        count_lines_where(is_retained).alias("kept_rows"),
        distinct_values("customer_id", among=is_retained).alias("customers"),
        distinct_values("invoice", among=is_retained).alias("invoices"),
        count_lines_where(is_retained & is_cancelled).alias("cancelled_lines"),
        count_lines_where(is_retained & is_cancelled.isNull()).alias("unflagged_lines"),
        count_lines_where(is_retained & ~is_cancelled).alias("normal_lines"),
    )


def reconcile_revenue(
    lines: DataFrame, fee_codes: Sequence[str] = FEE_CODES
) -> DataFrame:
    """Return line counts and amounts by ``subject`` and the ``reason`` lines are dropped or kept.

    Each subject's amounts sum to net sales, and its ``kept`` rounded amount is the total
    product revenue or customer spend, so the result reconciles the three KPIs.
    """
    conditions_by_subject = {
        "product": {
            "fee_code": is_product_code(
                clean_stock_code(F.col("stock_code")), fee_codes
            ),
            "no_invoice": F.col("invoice").isNotNull(),
            "cancelled": ~is_cancellation(F.col("invoice"), any_case=True),
            "quantity": F.col("quantity") > 0,
        },
        "customer": purchase_conditions(),
    }
    reason_cols = [
        first_matching_label(
            (
                (reason, ~condition.eqNullSafe(True))
                for reason, condition in conditions.items()
            ),
            default="kept",
        ).alias(subject)
        for subject, conditions in conditions_by_subject.items()
    ]
    measures = ["line_count", "amount", "rounded_amount"]
    return cast_decimals_to_double(
        lines.groupBy(*reason_cols)
        .agg(
            F.count("*").alias("line_count"),
            sum_or_zero(line_amount()).alias("amount"),
            sum_or_zero(rounded_line_amount()).alias("rounded_amount"),
        )
        .unpivot(measures, list(conditions_by_subject), "subject", "reason")
        .groupBy("subject", "reason")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )


def measure_duplicate_impact(lines: DataFrame) -> DataFrame:
    """Return the monthly count of exact duplicate lines and their contribution to net sales.

    Duplicates are aggregated map-side before the shuffle, so large groups do not cause skew.
    """
    occurrences = F.col("count")
    return cast_decimals_to_double(
        lines.groupBy(*LINE_COLUMNS)
        .count()
        .withColumns(year_and_month())
        .groupBy("year", "month")
        .agg(
            F.sum(occurrences).alias("line_count"),
            F.sum(occurrences - 1).alias("surplus_lines"),
            sum_or_zero(occurrences * line_amount()).alias("net_sales"),
            sum_or_zero((occurrences - 1) * line_amount()).alias("surplus_amount"),
            sum_or_zero(line_amount()).alias("distinct_net_sales"),
        )
    )


def split_invoices(lines: DataFrame) -> DataFrame:
    """Return invoices with more than one month, country or customer, counting null as a value.

    These invoices fall into multiple groups, which is why invoice counts are not additive.
    """
    invoice_lines = lines.where(F.col("invoice").isNotNull()).withColumn(
        "month", month_number()
    )
    dimensions = ["month", "country", "customer_id"]
    dimension_hash = F.xxhash64(*dimensions, *map(F.isnull, dimensions))
    inconsistent = invoice_lines.groupBy("invoice").agg(
        (F.min(dimension_hash) != F.max(dimension_hash)).alias("is_split")
    )
    inconsistent = Lookup.store(
        inconsistent.where("is_split").select("invoice"), "split-invoices"
    )
    subtotals = (
        join_lookup(invoice_lines, inconsistent, ["invoice"], "left_semi")
        .groupBy("invoice", *dimensions)
        .agg(F.count("*").alias("lines"), F.sum(line_amount()).alias("amount"))
    )
    return cast_decimals_to_double(
        subtotals.groupBy("invoice").agg(
            distinct_values("month").alias("months"),
            distinct_values("country").alias("countries"),
            distinct_values("customer_id").alias("customers"),
            F.sum("lines").alias("line_count"),
            sum_or_zero("amount").alias("net_sales"),
        )
    )


def country_spellings(lines: DataFrame) -> DataFrame:
    """Return country spellings that differ from the most common only in case or outer whitespace.

    Reports do not normalize countries, so each variant splits sales off from the canonical row.
    """
    normalized_country = F.lower(F.regexp_replace("country", r"(?U)^\s+|\s+$", ""))
    canonical_spelling = F.first("country").over(
        Window.partitionBy(normalized_country).orderBy(F.desc("line_count"), "country")
    )
    return cast_decimals_to_double(
        lines.groupBy("country")
        .agg(
            F.count("*").alias("line_count"),
            sum_or_zero(line_amount()).alias("net_sales"),
        )
        .select(
            "country",
            canonical_spelling.alias("usual_spelling"),
            "line_count",
            "net_sales",
        )
        .where(F.col("country") != F.col("usual_spelling"))
    )


def guest_sales(lines: DataFrame) -> DataFrame:
    """Return monthly line counts and net sales with no customer ID, which customer reports omit."""
    is_guest = F.col("customer_id").isNull()
    net_sales = sum_or_zero(line_amount())
    guest_net_sales = sum_or_zero(F.when(is_guest, line_amount()))
    return cast_decimals_to_double(
        lines.withColumns(year_and_month())
        .groupBy("year", "month")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(is_guest).alias("guest_lines"),
            net_sales.alias("net_sales"),
            guest_net_sales.alias("guest_net_sales"),
            ratio(guest_net_sales, net_sales).alias("guest_share"),
        )
    )
