"""Exact arithmetic on amounts and rates.

Monetary values use decimals in all sums and comparisons, so results do not depend on partition
aggregation order. They are cast to double only in final tables and reports.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

EXACT_AMOUNT = DecimalType(28, 4)
CENT_AMOUNT = DecimalType(28, 2)

# Enough precision for any quantity or monetary total, with headroom to scale it without rounding.
_RATIO_OPERAND_TYPE = DecimalType(30, 4)


def line_amount() -> Column:
    """Return the signed, unrounded line amount, ``quantity * price``."""
    return (F.col("quantity") * F.col("price")).cast(EXACT_AMOUNT)


def rounded_line_amount() -> Column:
    """Return the line amount rounded to cents, with ties rounded away from zero."""
    return F.round(F.col("quantity") * F.col("price"), 2).cast(CENT_AMOUNT)


def sum_or_zero(column: Column | str) -> Column:
    """Sum the non-null values, returning zero if there are none."""
    return F.coalesce(F.sum(column), F.lit(0))


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Divide integers or decimals exactly and truncate the fractional part."""
    return F.call_function("div", dividend, divisor)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as an unrounded double if ``denominator`` is positive, otherwise null."""
    return F.when(
        denominator > 0, numerator.cast("double") / denominator.cast("double")
    )


def rounded_share(
    numerator: Column, denominator: Column, scale: int, percent: bool = False
) -> Column:
    """Round a non-negative ratio half-up to ``scale`` decimal places.

    Returns zero unless ``denominator`` is positive. Rounding uses exact arithmetic: 57 / 800
    rounds to 0.0713, whereas floating-point division could fall just below the midpoint.
    """
    multiplier = 10 ** (scale + 2 if percent else scale)
    exact_numerator = numerator.cast(_RATIO_OPERAND_TYPE)
    exact_denominator = denominator.cast(_RATIO_OPERAND_TYPE)
    scaled_ratio = integer_divide(
        exact_numerator * (2 * multiplier) + exact_denominator, exact_denominator * 2
    )
    return F.when(denominator > 0, scaled_ratio / 10**scale).otherwise(0.0)


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double. Use as the last step before publishing totals."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns(
        {name: F.col(name).cast("double") for name in decimal_columns}
    )
