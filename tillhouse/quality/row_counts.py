"""Row count reconciliation between a job's source and its target table."""

import logging
from typing import NamedTuple

log = logging.getLogger(__name__)


class RowCountError(RuntimeError):
    """Raised when a table's row count differs from the expected count."""


class RowCounts(NamedTuple):
    """The row count expected from the source and the actual row count of the table."""

    source_rows: int
    table_rows: int

    @property
    def match(self) -> bool:
        """Whether the source and table row counts are equal."""
        return self.source_rows == self.table_rows


def reconcile_counts(
    step: str, source_rows: int, table_rows: int, strict: bool = False
) -> RowCounts:
    """Log and return both counts. On a mismatch, log a warning, or raise if ``strict`` is set."""
    counts = RowCounts(source_rows, table_rows)
    summary = f"{step}: {source_rows} source rows, {table_rows} table rows"
    if counts.match:
        log.info("%s", summary)
    elif strict:
        raise RowCountError(summary)
    else:
        log.warning("%s; the counts differ", summary)
    return counts
