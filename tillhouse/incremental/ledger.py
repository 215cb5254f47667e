"""A ledger of entries processed by earlier batches, laid out for data skipping on lookups."""

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillhouse.sources import files


class Ledger(NamedTuple):
    """Entries for batches numbered from ``first_batch``, stored in files sorted by ``key``.

    Sorting lets range filters on the key skip most files using their statistics. Compaction is
    tiered: every ``fold`` batches are merged into one folder, as are every ``fold`` such folders,
    and so on. The number of folders to read grows logarithmically with the batch count, and
    batch 0 is never rewritten.
    """

    path: str
    key: str
    first_batch: int
    fold: int = 8

    def record(self, entries_df: DataFrame, batch: int) -> DataFrame:
        """Write a batch's entries, overwriting any failed attempt, and read them back."""
        batch_span = range(batch, batch + 1)
        # Only the initial load justifies a global sort; later batches get one during compaction.
        sort_by = entries_df.sortWithinPartitions if batch else entries_df.orderBy
        self._write(sort_by(self.key), batch_span)
        if len(compaction_span := self._span_ending_at(batch)) > 1:
            previous_spans = [
                span
                for span in self._spans_before(batch)
                if span.start in compaction_span
            ]
            self._write(
                self._read([*previous_spans, batch_span], entries_df).orderBy(self.key),
                compaction_span,
            )
        return self._read([batch_span], entries_df)

    def before(self, batch: int, like: DataFrame) -> DataFrame:
        """Read the entries of all batches before ``batch``, using the schema of ``like``."""
        return self._read(list(self._spans_before(batch)), like)

    def folders_before(self, batch: int) -> list[str]:
        """List the folders that :meth:`before` reads."""
        return [self._folder(span) for span in self._spans_before(batch)]

    def _span_ending_at(self, batch: int) -> range:
        size = 1
        while batch and batch % (size * self.fold) == 0:
            size *= self.fold
        return range(batch + 1 - size, batch + 1)

    def _spans_before(self, batch: int) -> Iterator[range]:
        while batch > self.first_batch:
            span = self._span_ending_at(batch - 1)
            yield span
            batch = span.start

    def _folder(self, span: range) -> str:
        return f"{self.path}/{span[0]}" + (f"-{span[-1]}" if len(span) > 1 else "")

    def _write(self, entries_df: DataFrame, span: range) -> None:
        with files.retry_safe_write(self._folder(span), entries_df) as folder:
            entries_df.write.parquet(folder)

    def _read(self, spans: list[range], like: DataFrame) -> DataFrame:
        if not spans:
            return like.limit(0)
        return like.sparkSession.read.schema(like.schema).parquet(
            *map(self._folder, spans)
        )
