"""Incrementally maintained aggregates that exactly match a full rebuild.

Sums are additive, but distinct invoice counts are not. Two ledgers therefore track the lines and
the invoices per key that have already been counted. Each refresh looks up only the delivery's line
IDs and invoices, and writes only the affected keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import sum_or_zero
from tillhouse.incremental.deliveries import get_new_invoices, get_new_lines
from tillhouse.incremental.keyed_table import KeyedTable
from tillhouse.incremental.ledger import Ledger
from tillhouse.operators.joins import join_null_safe
from tillhouse.operators.stacking import union_by_name
from tillhouse.operators.totals import InvoiceTotals
from tillhouse.sources import files
from tillhouse.sources.lakehouse import Lakehouse


class StoredTotals:
    """The Gold table ``name``, holding exact ``totals`` over all processed lines.

    A batch commits when its totals are written, after its ledger entries. If a refresh fails
    before committing, the next one reuses the batch number and overwrites the partial output.
    """

    def __init__(self, lake: Lakehouse, name: str, totals: InvoiceTotals) -> None:
        self.table = KeyedTable(lake.spark, lake.path("gold", name), totals.keys)
        self._totals = totals
        self._invoices = Ledger(
            lake.path("_ledgers", name, "invoices"), "invoice", first_batch=0
        )
        self._lines = Ledger(
            lake.path("_ledgers", name, "lines"), "line_id", first_batch=1
        )

    def load(self, history_df: DataFrame) -> None:
        """Compute and write the initial totals from historical Silver rows."""
        if self.table.next_batch() > 0:
            raise FileExistsError(f"{self.table.path} has already been loaded")
        invoices_df = self._invoices.record(
            self._totals.per_invoice(history_df), batch=0
        )
        self._store(0, invoices_df)

    def refresh(self, delivery_df: DataFrame) -> bool:
        """Merge delivered Silver rows with ``line_id``. Return False if none are new."""
        totals = self._totals
        batch = self.table.next_batch()
        current_df = self.table.read()
        facts_df = totals.facts(delivery_df).select(
            "line_id", *totals.keys, "invoice", *totals.measures
        )
        seen_lines_df = self._lines.before(batch, like=facts_df.select("line_id"))
        new_lines_df = self._lines.record(get_new_lines(facts_df, seen_lines_df), batch)
        if new_lines_df.isEmpty():
            return False

        invoices_df = new_lines_df.select(*totals.keys, "invoice")
        seen_invoices_df = self._invoices.before(batch, like=invoices_df)
        new_invoices_df = self._invoices.record(
            get_new_invoices(invoices_df, seen_invoices_df), batch
        )
        affected_keys_df = new_lines_df.select(*totals.keys).distinct()
        previous_totals_df = join_null_safe(
            current_df, affected_keys_df, totals.keys, "left_semi"
        )
        self._store(batch, new_invoices_df, new_lines_df, previous_totals_df)
        return True

    def superseded_folders(self) -> list[str]:
        """List folders replaced by compaction, which a retention job may delete between refreshes."""
        folders = self.table.superseded_folders()
        batch = self.table.next_batch()
        for ledger in (self._invoices, self._lines):
            names = files.list_visible_names(self.table.spark, ledger.path)
            ledger_folders = {f"{ledger.path}/{name}" for name in names}
            folders += sorted(ledger_folders.difference(ledger.folders_before(batch)))
        return folders

    def _store(
        self, batch: int, new_invoices_df: DataFrame, *other_dfs: DataFrame
    ) -> None:
        """Aggregate all inputs and upsert the totals. Measures missing from an input add nothing."""
        totals = self._totals
        invoice_counts_df = new_invoices_df.withColumn(
            totals.invoice_count, F.isnotnull("invoice").cast("int")
        )
        combined_df = union_by_name([invoice_counts_df, *other_dfs])
        invoice_count = sum_or_zero(totals.invoice_count).alias(totals.invoice_count)
        merged_df = combined_df.groupBy(*totals.keys).agg(
            *totals.merged_measures(), invoice_count
        )
        self.table.upsert(merged_df, batch)
