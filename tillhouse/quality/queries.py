"""Data quality reports for a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.customers.silver import silver_customer
from tillhouse.ingest.bronze import cast_to_bronze_types
from tillhouse.quality import audits, profiles
from tillhouse.sources import inputs


def _load_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver_customer(inputs.invoice_lines(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per column of the raw invoice lines, after casting and before filtering."""
    return profiles.null_profile(
        cast_to_bronze_types(inputs.invoice_text(spark, data_dir))
    )


def customer_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the Silver customer step's input and output rows, customers, invoices and flags."""
    return audits.customer_line_counts(inputs.invoice_lines(spark, data_dir))


def cancelled_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchase lines by cancellation flag."""
    return profiles.value_counts(_load_purchases(spark, data_dir), "is_cancelled")


def country_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchase lines by country."""
    return profiles.value_counts(_load_purchases(spark, data_dir), "country")


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for purchase quantities, prices and amounts."""
    measures = ["quantity", "price", "total_amount"]
    return profiles.numeric_summary(_load_purchases(spark, data_dir), measures)


def customer_lines_preview(
    spark: SparkSession, data_dir: str, count: int = 20
) -> DataFrame:
    """Preview up to ``count`` arbitrary cleaned purchase lines."""
    columns = [
        "invoice",
        "customer_id",
        "quantity",
        "price",
        "is_cancelled",
        "total_amount",
    ]
    return profiles.preview(_load_purchases(spark, data_dir), count, columns)


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile net sales, product revenue and customer spend, with a breakdown by rule."""
    return audits.reconcile_revenue(inputs.invoice_lines(spark, data_dir))


def repeated_lines_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the impact of exact duplicate lines on monthly net sales. No layer removes them."""
    return audits.measure_duplicate_impact(inputs.invoice_lines(spark, data_dir))


def split_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices that span months, countries or customers and so count in multiple groups."""
    return audits.split_invoices(inputs.invoice_lines(spark, data_dir))


def country_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants that split a country across multiple rows in the sales tables."""
    return audits.country_spellings(inputs.invoice_lines(spark, data_dir))


def guest_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly sales with no customer ID, which customer reports exclude."""
    return audits.guest_sales(inputs.invoice_lines(spark, data_dir))
