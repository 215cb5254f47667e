"""Customer tables and reports built from a data directory.

Queries that persist output write to the lakehouse at ``root``, or to scratch space if it is unset.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.customers import dashboard, exports, history, retention, rfm, silver
from tillhouse.customers.segments import apply_rule_table
from tillhouse.functions.money import cast_decimals_to_double
from tillhouse.ingest.bronze import cast_to_bronze_types
from tillhouse.sources import inputs, lakehouse
from tillhouse.sources.lakehouse import Lakehouse


def _load_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.silver_customer(inputs.invoice_lines(spark, data_dir))


def _compute_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.customer_rfm(_load_purchases(spark, data_dir))


def silver_customer(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Cast raw string columns, then write and return the purchases of known customers."""
    lake = Lakehouse.at(spark, root)
    silver.store_silver_customer(
        lake, cast_to_bronze_types(inputs.invoice_text(spark, data_dir))
    )
    return lake.read(lakehouse.SILVER_CUSTOMER)


def customer_metrics(
    spark: SparkSession, data_dir: str, anchor: date | None = None
) -> DataFrame:
    """Return each customer's unscored metrics as of ``anchor`` or the latest purchase date."""
    return cast_decimals_to_double(
        rfm.rfm_metrics(_load_purchases(spark, data_dir), anchor)
    )


def customer_rfm(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    anchor: date | None = None,
) -> DataFrame:
    """Write and return the Gold table of customer metrics, scores and segments."""
    scored = rfm.customer_rfm(_load_purchases(spark, data_dir), anchor)
    return Lakehouse.at(spark, root).write(lakehouse.CUSTOMER_RFM, scored).read()


def customer_rfm_export(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the Gold customer table, export it as CSV and return the exported rows."""
    lake = Lakehouse.at(spark, root)
    lake.write(lakehouse.CUSTOMER_RFM, _compute_rfm(spark, data_dir))
    return exports.export_customer_rfm(lake).read()


def customer_segments(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write, export and return the table of each customer's RFM code and segment."""
    lake = Lakehouse.at(spark, root)
    lake.write(lakehouse.CUSTOMER_RFM, _compute_rfm(spark, data_dir))
    exports.publish_customer_segments(lake)
    return lake.read(lakehouse.CUSTOMER_SEGMENTS)


def customer_rfm_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scores and segments including returns, so that monetary value is net spend."""
    lines = silver.customer_lines_with_returns(inputs.invoice_lines(spark, data_dir))
    return rfm.customer_rfm(lines)


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers by approximate quintiles without sorting; equal values get equal scores."""
    return rfm.score_by_thresholds(rfm.rfm_metrics(_load_purchases(spark, data_dir)))


def segments_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every customer's segment under each rule set in the ``segment_rules`` table."""
    return apply_rule_table(
        _compute_rfm(spark, data_dir), inputs.segment_rules(spark, data_dir)
    )


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count and value range for each metric and score."""
    return dashboard.score_distribution(_compute_rfm(spark, data_dir))


def segment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's customer count and share for the bar and pie charts."""
    return dashboard.segment_share(_compute_rfm(spark, data_dir))


def rfm_histograms(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Compute histograms of recency, frequency and monetary value."""
    return dashboard.rfm_histograms(
        rfm.rfm_metrics(_load_purchases(spark, data_dir)), bins
    )


def top_customers(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the top ``k`` customers by spend, scored against all customers."""
    return dashboard.top_customers(_compute_rfm(spark, data_dir), k)


def customer_extremes(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the most frequent and the longest-inactive customers."""
    return dashboard.customer_extremes(
        rfm.rfm_metrics(_load_purchases(spark, data_dir)), k
    )


def customer_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer dashboard's KPIs."""
    return dashboard.customer_kpis(_compute_rfm(spark, data_dir))


def frequency_monetary_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points for the scatter plot of frequency against spend, coloured by segment."""
    return dashboard.frequency_monetary_points(_compute_rfm(spark, data_dir))


def segment_slice(
    spark: SparkSession,
    data_dir: str,
    segments: Sequence[str] = ("At Risk", "Big Spenders"),
) -> DataFrame:
    """Return the customers in the given segments, for the dashboard filter or a campaign."""
    return dashboard.filter_by_segments(_compute_rfm(spark, data_dir), segments)


def segment_top_products(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return each segment's top ``k`` stock codes by revenue."""
    return dashboard.segment_top_products(
        _load_purchases(spark, data_dir), _compute_rfm(spark, data_dir), k
    )


def segment_migration(
    spark: SparkSession, data_dir: str, since: date = date(2023, 9, 1)
) -> DataFrame:
    """Count customers per segment transition since an earlier scoring date."""
    return history.segment_migration(_load_purchases(spark, data_dir), since)


def segment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's size and lifetime spend at every month end."""
    return history.segment_history(_load_purchases(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first purchase month."""
    return retention.cohort_retention(_load_purchases(spark, data_dir))


def overdue_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag repeat customers inactive for much longer than their usual purchase interval."""
    return retention.overdue_customers(_load_purchases(spark, data_dir))


def customer_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each customer's returned amount with the gross spend used for RFM scoring."""
    return retention.customer_return_rates(inputs.invoice_lines(spark, data_dir))
