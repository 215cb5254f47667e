"""Calendar keys derived from timezone-naive timestamps."""

from collections.abc import Iterable
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def year_and_month(timestamp_col: Column | str = "invoice_date") -> dict[str, Column]:
    """Extract ``year`` and ``month`` columns. Both are null if the timestamp is null."""
    return {"year": F.year(timestamp_col), "month": F.month(timestamp_col)}


def month_number(timestamp_col: Column | str = "invoice_date") -> Column:
    """Return the months since January of year 0, so consecutive months differ by one."""
    return F.year(timestamp_col) * 12 + F.month(timestamp_col) - 1


def date_to_month_number(day: date) -> int:
    """Convert a Python date to its :func:`month_number`."""
    return day.year * 12 + day.month - 1


def split_month_number(month_index: Column, prefix: str = "") -> list[Column]:
    """Split a :func:`month_number` into year and month columns."""
    return [
        F.floor(month_index / 12).cast("int").alias(f"{prefix}year"),
        (F.pmod(month_index, F.lit(12)) + 1).alias(f"{prefix}month"),
    ]


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a date (at midnight) or datetime to a timezone-independent literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def within_months(
    month_numbers: Iterable[int], timestamp_col: str = "invoice_date"
) -> Column:
    """Build a filter for the given months, using range predicates to enable data skipping."""
    months = set(month_numbers)
    starts = sorted(month for month in months if month - 1 not in months)
    ends = sorted(month + 1 for month in months if month + 1 not in months)

    def is_on_or_after(month: int) -> Column:
        return F.col(timestamp_col) >= timestamp_ntz_literal(
            date(month // 12, month % 12 + 1, 1)
        )

    return reduce(
        or_,
        (
            is_on_or_after(start) & ~is_on_or_after(end)
            for start, end in zip(starts, ends)
        ),
        F.lit(False),
    )


def days_before_latest(df: DataFrame, timestamp_col: str) -> Column:
    """Return the calendar days from ``timestamp_col`` to its maximum value in ``df``.

    The maximum is a scalar subquery that rescans ``df``, so pass a materialized table.
    """
    return F.datediff(df.agg(F.max(timestamp_col)).scalar(), F.col(timestamp_col))
