"""The Silver customer table: purchases by known customers."""

import logging
import operator
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillhouse.functions.lines import is_cancellation
from tillhouse.functions.money import rounded_line_amount, sum_or_zero
from tillhouse.quality.profiles import distinct_values, null_counts
from tillhouse.schemas import LINE_COLUMNS
from tillhouse.sources.lakehouse import SILVER_CUSTOMER, Lakehouse

log = logging.getLogger(__name__)


class CleaningReport(NamedTuple):
    """Input null counts, plus row, customer and invoice counts for the output table."""

    nulls_before_filter: dict[str, int]
    rows: int
    customers: int
    invoices: int


def purchase_conditions() -> dict[str, Column]:
    """Return the conditions a purchase must satisfy, keyed by rejection reason."""
    return {
        "no_customer": F.col("customer_id").isNotNull(),
        "no_description": F.col("description").isNotNull(),
        "quantity": F.col("quantity") > 0,
        "price": F.col("price") > 0,
    }


def is_purchase() -> Column:
    """Return whether a line is a purchase. Fees and positive cancellation lines can qualify."""
    return reduce(operator.and_, purchase_conditions().values())


def _with_derived_columns(lines: DataFrame) -> DataFrame:
    return lines.withColumns(
        {
            "is_cancelled": is_cancellation(F.col("invoice")),
            "total_amount": rounded_line_amount(),
        }
    )


def silver_customer(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Filter typed lines to purchases, adding a cancellation flag and an amount rounded to cents.

    ``keep`` lists additional columns to pass through.
    """
    return _with_derived_columns(
        lines.select(*keep, *LINE_COLUMNS).where(is_purchase())
    )


def customer_lines_with_returns(lines: DataFrame) -> DataFrame:
    """Select all lines for known customers, including returns, so amounts sum to net spend."""
    return _with_derived_columns(
        lines.select(*LINE_COLUMNS).where(F.col("customer_id").isNotNull())
    )


def store_silver_customer(lake: Lakehouse, lines: DataFrame) -> CleaningReport:
    """Overwrite the Silver customer table, counting nulls in ``lines`` in the same pass."""
    null_observation = Observation()
    observed_df = lines.observe(null_observation, *null_counts(LINE_COLUMNS))
    silver_df = lake.write(SILVER_CUSTOMER, silver_customer(observed_df)).read()
    keys = ["customer_id", "invoice"]
    counts_df = (
        silver_df.groupBy(keys)
        .count()
        .agg(sum_or_zero("count"), *map(distinct_values, keys))
    )
    report = CleaningReport(null_observation.get, *counts_df.first())
    log.info("Silver customer table: %s", report)
    return report
