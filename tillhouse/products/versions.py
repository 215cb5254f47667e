"""SCD Type 2 history of each stock code's most frequent monthly price and description."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.products.catalogue import most_frequent_name
from tillhouse.products.silver import is_sale

_CODE_MONTH_KEYS = ["stock_code", "month"]
_OBSERVATION_KEYS = [*_CODE_MONTH_KEYS, "price", "written_name"]


def extract_observations(product_lines: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one (stock code, month, price, name) observation per dated, paid sale line."""
    paid_sales = product_lines.where(
        is_sale() & (F.col("price") > 0) & F.isnotnull("invoice_date")
    )
    month = F.trunc(F.to_date("invoice_date"), "month")
    return paid_sales.withColumn("month", month).select(*extra_cols, *_OBSERVATION_KEYS)


def count_observations(observations: DataFrame) -> DataFrame:
    """Count the ``lines`` per distinct observation. Partial counts can be unioned and summed."""
    return observations.groupBy(_OBSERVATION_KEYS).agg(F.count("*").alias("lines"))


def build_product_versions(observation_counts: DataFrame) -> DataFrame:
    """Start a new ``version`` whenever a code's most frequent monthly price or name changes.

    Price and name are chosen independently, with ties going to the lowest value. A month without
    sales does not end a version. ``valid_to`` is exclusive, and null for the current version.
    """

    def count_lines_by(column: str) -> DataFrame:
        return observation_counts.groupBy(*_CODE_MONTH_KEYS, column).agg(
            F.sum("lines").alias("lines")
        )

    modal_price = F.min(F.struct(-F.col("lines"), "price"))["price"].alias("price")
    modal_name = most_frequent_name(F.col("lines")).alias("description")
    prices = count_lines_by("price").groupBy(_CODE_MONTH_KEYS).agg(modal_price)
    names = count_lines_by("written_name").groupBy(_CODE_MONTH_KEYS).agg(modal_name)

    # Each window partition has one row per month, regardless of the code's line count.
    code_window = Window.partitionBy("stock_code").orderBy("month")
    attributes = F.struct("price", "description")
    return (
        prices.join(names, _CODE_MONTH_KEYS)
        .withColumn(
            "changed", ~attributes.eqNullSafe(F.lag(attributes).over(code_window))
        )
        .where("changed")
        .select(
            "stock_code",
            F.row_number().over(code_window).alias("version"),
            "price",
            "description",
            F.col("month").alias("valid_from"),
            F.lead("month").over(code_window).alias("valid_to"),
        )
    )
