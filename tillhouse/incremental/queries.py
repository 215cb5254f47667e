"""Gold tables initialised from a data directory's ``invoice_lines`` and refreshed from its feed.

Rerunning a query with the same ``root`` skips the initial load and merges only new feed lines.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.customers.rfm import CUSTOMER_TOTALS, rfm_from_totals
from tillhouse.customers.silver import silver_customer
from tillhouse.incremental.product_history import ProductHistory
from tillhouse.incremental.stored_totals import StoredTotals
from tillhouse.products.gold import PRODUCT_TOTALS, rank_products
from tillhouse.products.silver import goods_lines, silver_product
from tillhouse.sales.gold import BY_MONTH_AND_COUNTRY, format_gold_sales, sales_totals
from tillhouse.sales.silver import silver_sales
from tillhouse.sources import inputs, lakehouse
from tillhouse.sources.lakehouse import Lakehouse


def _refresh_and_read(
    target: StoredTotals | ProductHistory,
    data_dir: str,
    to_silver: Callable[..., DataFrame],
) -> DataFrame:
    spark = target.table.spark
    if target.table.next_batch() == 0:
        target.load(to_silver(inputs.invoice_lines(spark, data_dir)))
    target.refresh(to_silver(inputs.invoice_feed(spark, data_dir), keep=["line_id"]))
    return target.table.read()


def sales_incremental_refresh(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert the feed into sales by month and country; ``refreshed`` flags the affected groups."""
    grain = BY_MONTH_AND_COUNTRY
    target = StoredTotals(
        Lakehouse.at(spark, root), "sales_totals", sales_totals(grain)
    )
    totals_df = _refresh_and_read(target, data_dir, silver_sales)
    return format_gold_sales(
        totals_df.withColumn("refreshed", F.col("batch") > 0), grain, ["refreshed"]
    )


def top_products_incremental(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert the feed into the product totals, then rank all products and write the Gold table."""
    lake = Lakehouse.at(spark, root)
    target = StoredTotals(lake, "product_totals", PRODUCT_TOTALS)
    ranked_df = rank_products(_refresh_and_read(target, data_dir, silver_product))
    return lake.write(lakehouse.TOP_PRODUCTS, ranked_df).read()


def customer_rfm_incremental(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert the feed into the customer totals, then score all customers and write the Gold table."""
    lake = Lakehouse.at(spark, root)
    target = StoredTotals(lake, "customer_totals", CUSTOMER_TOTALS)
    scores_df = rfm_from_totals(_refresh_and_read(target, data_dir, silver_customer))
    return lake.write(lakehouse.CUSTOMER_RFM, scores_df).read()


def product_version_history(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Merge the feed and return each stock code's most frequent price and name by validity period."""
    history = ProductHistory(Lakehouse.at(spark, root))
    return _refresh_and_read(history, data_dir, goods_lines).drop("batch")
