"""The Silver product table and the base views for product analyses."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.lines import (
    FEE_CODES,
    clean_description,
    clean_stock_code,
    fill_description,
    is_cancellation,
    is_product_code,
)
from tillhouse.functions.money import rounded_line_amount


def silver_product(
    lines: DataFrame,
    fee_codes: Sequence[str] = FEE_CODES,
    keep: Sequence[Column | str] = (),
) -> DataFrame:
    """Clean each line's code and description, and add flags and a signed amount rounded to cents.

    The cancellation prefix is case-insensitive here, and a null invoice gives a null flag.
    ``keep`` lists additional columns to pass through.
    """
    stock_code = clean_stock_code(F.col("stock_code"))
    return lines.select(
        *keep,
        "invoice",
        stock_code.alias("stock_code"),
        fill_description(F.col("description")).alias("description"),
        "quantity",
        "price",
        is_cancellation(F.col("invoice"), any_case=True).alias("is_cancelled"),
        rounded_line_amount().alias("total_amount"),
        is_product_code(stock_code, fee_codes).alias("is_product_code"),
    )


def goods_lines(
    lines: DataFrame, fee_codes: Sequence[str] = FEE_CODES, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the Silver rows for physical products, with invoice date, customer and country.

    ``written_name`` is the cleaned description before missing values are filled. ``keep`` lists
    additional columns to pass through.
    """
    written_name = clean_description(F.col("description")).alias("written_name")
    extra_cols = [*keep, "invoice_date", "customer_id", "country", written_name]
    return silver_product(lines, fee_codes, extra_cols).where("is_product_code")


def is_sale() -> Column:
    """Return whether a row has a positive product quantity on a non-null, uncancelled invoice."""
    return F.col("is_product_code") & ~F.col("is_cancelled") & (F.col("quantity") > 0)


def units() -> Column:
    """Return the absolute value of the row's quantity."""
    return F.abs(F.col("quantity").cast("bigint"))
