"""Merge-on-read upserts for plain Parquet, which does not support MERGE.

Each numbered batch writes only its changed rows to a separate folder, and reads return the latest
row per key. Upserts are therefore idempotent, their cost is proportional to the changes, and a
crash cannot corrupt earlier batches.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_null_safe
from tillhouse.sources import files

_COMMIT_MARKER = "_COMPLETE"


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer, batch-updated table that is unique on ``keys``, which may be null.

    When a read would need more than ``max_folders`` folders, they are compacted into a snapshot.
    """

    spark: SparkSession
    path: str
    keys: tuple[str, ...]
    max_folders: int = 16

    def next_batch(self) -> int:
        """Return the last committed batch number plus one, or 0 for a new table."""
        live_folders = self._live_folders()
        return int(live_folders[0].partition("-")[0]) + 1 if live_folders else 0

    def read(self) -> DataFrame:
        """Return the current rows, each with the ``batch`` number that last modified it.

        The oldest folder holds most of the rows and is scanned without a shuffle as long as the
        change set is small.
        """
        folders = [f"{self.path}/{name}" for name in self._live_folders()]
        if not folders:
            raise files.SourceMissingError(
                f"The table {self.path} has not been written"
            )
        df = self.spark.read.parquet(folders.pop())
        if folders:
            changes_df = self.spark.read.schema(df.schema).parquet(*folders)
            latest_df = changes_df.groupBy(*self.keys).agg(
                *(
                    F.max_by(name, "batch").alias(name)
                    for name in df.drop(*self.keys).columns
                )
            )
            df = join_null_safe(df, changes_df, self.keys, "left_anti").unionByName(
                latest_df
            )
        return df.where(~F.col("_deleted")).drop("_deleted")

    def upsert(
        self, changes_df: DataFrame, batch: int, delete: Column | None = None
    ) -> None:
        """Upsert one row per key, writing tombstones for rows that match ``delete``."""
        if batch < self.next_batch() - 1:
            raise ValueError(f"{self.path} is already past batch {batch}")
        is_deleted = F.lit(False) if delete is None else delete.eqNullSafe(True)
        batch_df = changes_df.withColumns(
            {"batch": F.lit(batch), "_deleted": is_deleted}
        )
        self._write_folder(batch_df, batch, "changes")
        if len(self._live_folders()) > self.max_folders:
            self._write_folder(
                self.read().withColumn("_deleted", F.lit(False)), batch, "snapshot"
            )

    def superseded_folders(self) -> list[str]:
        """List folders that precede the latest snapshot, which a retention job may delete."""
        oldest_live = min(self._live_folders(), default="")
        names = files.list_visible_names(self.spark, self.path)
        return [f"{self.path}/{name}" for name in names if name < oldest_live]

    def _write_folder(self, df: DataFrame, batch: int, folder_type: str) -> None:
        with files.retry_safe_write(
            f"{self.path}/{batch:010d}-{folder_type}", df
        ) as folder:
            df.write.parquet(folder)
            files.write_text_file(self.spark, f"{folder}/{_COMMIT_MARKER}")

    def _live_folders(self) -> list[str]:
        """List committed folders, newest first, back to and including the latest snapshot."""
        live_folders = []
        for name in reversed(files.list_visible_names(self.spark, self.path)):
            if files.exists(self.spark, f"{self.path}/{name}/{_COMMIT_MARKER}"):
                live_folders.append(name)
                if name.endswith("snapshot"):
                    break
        return live_folders
