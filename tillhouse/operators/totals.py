"""Per-key totals with an exact distinct invoice count, as used by the main Gold tables.

A single definition keeps the full build, the incremental refresh and the stream consistent.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class InvoiceTotals:
    """Specification for aggregating Silver rows.

    ``facts`` filters the rows and adds the ``keys`` and one column for each of the ``sums`` and
    ``maxima``, keeping the other columns. ``invoice_count`` names the distinct invoice count column.
    """

    keys: tuple[str, ...]
    facts: Callable[[DataFrame], DataFrame]
    invoice_count: str
    sums: tuple[str, ...]
    maxima: tuple[str, ...] = ()

    @property
    def measures(self) -> tuple[str, ...]:
        """The columns that can be merged from partial totals. The distinct invoice count cannot."""
        return (*self.sums, *self.maxima)

    def merged_measures(self) -> list[Column]:
        """Return aggregate expressions that merge the measures of facts or partial totals."""
        return [
            *(F.sum(name).alias(name) for name in self.sums),
            *(F.max(name).alias(name) for name in self.maxima),
        ]

    def per_invoice(self, silver_df: DataFrame) -> DataFrame:
        """Aggregate the measures by key and invoice."""
        return (
            self.facts(silver_df)
            .groupBy(*self.keys, "invoice")
            .agg(*self.merged_measures())
        )

    def of(self, silver_df: DataFrame) -> DataFrame:
        """Aggregate the measures and count distinct invoices per key.

        Spark first shuffles by key and invoice after map-side aggregation, so a hot key is
        distributed across its invoices and reaches the second shuffle as one row per task.
        """
        invoice_count = F.count_distinct("invoice").alias(self.invoice_count)
        return (
            self.facts(silver_df)
            .groupBy(*self.keys)
            .agg(*self.merged_measures(), invoice_count)
        )
