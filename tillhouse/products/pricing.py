"""Detect price outliers, such as mistyped prices, that distort revenue rankings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import Lookup, join_lookup
from tillhouse.operators.running import compute_exact_medians
from tillhouse.products.silver import is_sale


def find_price_outliers(product_lines: DataFrame, factor: int = 10) -> DataFrame:
    """Return paid sale lines priced at least ``factor`` times above or below their code's median.

    Only the few codes whose minimum or maximum price is an outlier are joined back to the lines.
    """
    sales = product_lines.where(is_sale() & (F.col("price") > 0))
    median = F.col("median")

    def is_outlier(price_col: str) -> Column:
        return (F.col(price_col) >= median * factor) | (
            F.col(price_col) * factor <= median
        )

    medians = compute_exact_medians(sales, ["stock_code"], "price")
    outlier_codes = Lookup.store(
        medians.where(is_outlier("lowest") | is_outlier("highest")), "suspect-codes"
    )
    return (
        join_lookup(sales, outlier_codes.select("stock_code", median), ["stock_code"])
        .where(is_outlier("price"))
        .withColumn("median_price", median.cast("double"))
        .select(
            "invoice", "stock_code", "invoice_date", "quantity", "price", "median_price"
        )
    )
