"""Deduplication of deliveries against existing data without a full table scan."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillhouse.operators.joins import anti_join_history
from tillhouse.sources.scratch import materialize

# Number of trailing characters dropped when grouping invoice numbers into blocks by prefix.
_BLOCK_DIGITS = 3

# Maximum number of ranges in a filter. Blocks are merged until they fit within this limit.
_MAX_RANGES = 64


def get_new_lines(delivery_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Deduplicate a delivery by ``line_id`` and drop IDs already in ``existing_df``.

    Only existing IDs within the delivery's ID range are checked. Parquet statistics let the scan
    skip the initial load and, provided IDs increase over time, most earlier deliveries.
    """
    min_id, max_id = delivery_df.agg(F.min("line_id"), F.max("line_id")).first()
    candidates_df = existing_df.where(
        F.col("line_id").between(F.lit(min_id), F.lit(max_id))
    )
    return anti_join_history(
        delivery_df.dropDuplicates(["line_id"]), candidates_df, ["line_id"]
    )


def get_new_invoices(delivery_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return distinct combinations of keys and non-null ``invoice`` not in ``existing_df``."""
    invoices_df = delivery_df.where(F.col("invoice").isNotNull())
    candidates_df = filter_by_invoice_ranges(invoices_df, existing_df)
    return anti_join_history(invoices_df.distinct(), candidates_df, delivery_df.columns)


def filter_by_invoice_ranges(
    invoices_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Filter ``existing_df`` to the ``invoice`` ranges covering a delivery's non-null invoices.

    Invoice numbers are sequential, so even a large delivery spans few ranges. The ranges are
    pushed down to the scan, which skips files and pages outside them.
    """
    return existing_df.where(
        _build_range_predicate(_compute_invoice_ranges(invoices_df))
    )


def _compute_invoice_ranges(invoices_df: DataFrame) -> list[Row]:
    """Return at most ``_MAX_RANGES`` sorted ``(low, high)`` ranges covering all invoices."""
    blocks_df = invoices_df.selectExpr(
        "invoice AS block", "invoice AS low", "invoice AS high"
    )
    suffix_length = F.lit(_BLOCK_DIGITS)
    while True:
        prefix = F.left("block", F.length("block") - suffix_length).alias("block")
        blocks_df = blocks_df.groupBy(prefix).agg(
            F.min("low").alias("low"), F.max("high").alias("high")
        )
        ranges = blocks_df.select("low", "high").take(_MAX_RANGES + 1)
        if len(ranges) <= _MAX_RANGES:
            return sorted(ranges)
        blocks_df = materialize(blocks_df, "invoice-blocks")
        suffix_length = F.ceil(F.length("block") / 8).cast("int")


def _build_range_predicate(ranges: list[Row]) -> Column:
    """Build a binary search predicate over sorted ranges to limit comparisons per row or file."""
    if not ranges:
        return F.lit(False)
    in_bounds = F.col("invoice").between(ranges[0].low, max(high for _, high in ranges))
    mid = len(ranges) // 2
    return (
        in_bounds
        & (_build_range_predicate(ranges[:mid]) | _build_range_predicate(ranges[mid:]))
        if mid
        else in_bounds
    )
