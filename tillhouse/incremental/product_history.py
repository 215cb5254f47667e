"""Incrementally maintained product history (SCD Type 2) that exactly matches a full rebuild.

A late-arriving line can change a past month's most frequent values, which may split, merge or
renumber versions. A ledger stores the underlying observation counts so that versions can be
recomputed for the stock codes in a delivery. Earlier invoice lines are not reread, and unaffected
codes are not rewritten.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.incremental.deliveries import get_new_lines
from tillhouse.incremental.keyed_table import KeyedTable
from tillhouse.incremental.ledger import Ledger
from tillhouse.operators.joins import Lookup, join_lookup
from tillhouse.products.versions import (
    build_product_versions,
    count_observations,
    extract_observations,
)
from tillhouse.sources.lakehouse import Lakehouse

_VERSION_KEYS = ("stock_code", "version")


class ProductHistory:
    """The Gold table ``name``, holding the effective-dated versions of each stock code.

    A batch commits when its versions are written, after its ledger entries. If a refresh fails
    before committing, the next one reuses the batch number and overwrites the partial output.
    """

    def __init__(self, lake: Lakehouse, name: str = "product_versions") -> None:
        self.table = KeyedTable(lake.spark, lake.path("gold", name), _VERSION_KEYS)
        self._tallies = Ledger(
            lake.path("_ledgers", name, "tallies"), "stock_code", first_batch=0
        )
        self._lines = Ledger(
            lake.path("_ledgers", name, "lines"), "line_id", first_batch=1
        )

    def load(self, history_df: DataFrame) -> None:
        """Build and write the initial versions from historical product invoice lines."""
        if self.table.next_batch() > 0:
            raise FileExistsError(f"{self.table.path} has already been loaded")
        counts_df = self._tallies.record(
            count_observations(extract_observations(history_df)), batch=0
        )
        self.table.upsert(build_product_versions(counts_df), batch=0)

    def refresh(self, delivery_df: DataFrame) -> bool:
        """Merge delivered product lines with ``line_id``. Return False if none are new."""
        batch = self.table.next_batch()
        current_df = self.table.read()
        observations_df = extract_observations(delivery_df, "line_id")
        seen_lines_df = self._lines.before(
            batch, like=observations_df.select("line_id")
        )
        new_lines_df = self._lines.record(
            get_new_lines(observations_df, seen_lines_df), batch
        )
        if new_lines_df.isEmpty():
            return False

        new_counts_df = self._tallies.record(count_observations(new_lines_df), batch)
        affected_codes = Lookup.store(
            new_counts_df.select("stock_code").distinct(), "touched-codes"
        )
        previous_counts_df, existing_keys_df = (
            join_lookup(df, affected_codes, ["stock_code"], "left_semi")
            for df in (
                self._tallies.before(batch, like=new_counts_df),
                current_df.select(*_VERSION_KEYS),
            )
        )
        changes_df = build_product_versions(
            previous_counts_df.unionByName(new_counts_df)
        ).join(existing_keys_df, list(_VERSION_KEYS), "full")
        self.table.upsert(changes_df, batch, delete=F.isnull("valid_from"))
        return True
