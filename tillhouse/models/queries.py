"""Entry points that train and apply the models on a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.customers.rfm import rfm_metrics
from tillhouse.customers.silver import silver_customer
from tillhouse.models import clusters, customer_outlook, forecasts, recommendations
from tillhouse.models import return_risk as returns
from tillhouse.products.silver import goods_lines
from tillhouse.sales.silver import silver_sales
from tillhouse.sources.inputs import invoice_lines

DEFAULT_CUTOFF = date(2023, 12, 14)
DEFAULT_MONTH_CUTOFF = date(2023, 12, 1)


def rfm_clusters(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    """Cluster customers by recency, frequency and monetary value."""
    return clusters.rfm_clusters(
        rfm_metrics(silver_customer(invoice_lines(spark, data_dir))), k
    )


def churn_risk(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict each customer's probability of making no purchase in the 90 days from the cutoff."""
    return customer_outlook.churn_risk(
        silver_customer(invoice_lines(spark, data_dir)), cutoff
    )


def customer_spend_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Forecast each customer's spend in the 90 days from the cutoff."""
    purchases = silver_customer(invoice_lines(spark, data_dir))
    return customer_outlook.customer_spend_forecast(purchases, cutoff)


def product_demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_MONTH_CUTOFF
) -> DataFrame:
    """Forecast units sold per stock code for the three months from the cutoff."""
    return forecasts.product_demand_forecast(
        goods_lines(invoice_lines(spark, data_dir)), cutoff
    )


def country_sales_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_MONTH_CUTOFF
) -> DataFrame:
    """Forecast net sales per country for the three months from the cutoff."""
    return forecasts.country_sales_forecast(
        silver_sales(invoice_lines(spark, data_dir)), cutoff
    )


def return_risk(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the 30-day return probability of each sale in the 60 days from the cutoff."""
    return returns.return_risk(goods_lines(invoice_lines(spark, data_dir)), cutoff)


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF, k: int = 10
) -> DataFrame:
    """Recommend the top ``k`` products that each customer had not purchased before the cutoff."""
    goods = goods_lines(invoice_lines(spark, data_dir))
    return recommendations.product_recommendations(goods, cutoff, k)
