"""The Silver sales table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.lines import is_cancellation
from tillhouse.functions.money import line_amount


def silver_sales(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return every line with its exact signed amount, so that returns offset sales.

    Only an uppercase invoice prefix marks a cancellation here, and a null invoice is treated as
    not cancelled. ``keep`` lists additional columns to pass through.
    """
    return lines.select(
        *keep,
        "invoice",
        "quantity",
        "price",
        "invoice_date",
        "country",
        F.coalesce(is_cancellation(F.col("invoice")), F.lit(False)).alias(
            "is_cancelled"
        ),
        line_amount().alias("total_amount"),
    )
