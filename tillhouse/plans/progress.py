"""Completion records for tables and extracts, persisted in the lakehouse.

An output's record is written only after its write has committed. It holds fingerprints of the
output and its source, plus the rules applied. The record is therefore invalidated when a rule
changes, or when the output or source is overwritten, partially written or corrupted.
"""

import json

from tillhouse.sources import files
from tillhouse.sources.lakehouse import Dataset, Lakehouse


def start_run(lake: Lakehouse) -> int:
    """Register a new run and return its sequential ID, starting from 1."""
    runs_dir = lake.path("_progress", "runs")
    run_id = 1 + max(
        map(int, files.list_visible_names(lake.spark, runs_dir)), default=0
    )
    files.write_text_file(lake.spark, f"{runs_dir}/{run_id}")
    return run_id


def get_dataset_version(lake: Lakehouse, dataset: Dataset) -> str | None:
    """Return the current fingerprint of the dataset's files."""
    return files.fingerprint(lake.spark, lake.table(dataset).path)


def mark_complete(
    lake: Lakehouse, dataset: Dataset, source_version: str, run_id: int
) -> None:
    """Record that ``run_id`` has finished writing the dataset from ``source_version``."""
    record = {
        "run": run_id,
        "version": get_dataset_version(lake, dataset),
        "source_version": source_version,
    }
    files.write_text_file(
        lake.spark, _progress_record_path(lake, dataset), json.dumps(record)
    )


def get_completed_run(
    lake: Lakehouse, dataset: Dataset, source_version: str | None
) -> int | None:
    """Return the run that built the dataset from ``source_version``, or None if it needs building."""
    try:
        record = json.loads(
            files.read_text_file(lake.spark, _progress_record_path(lake, dataset)) or ""
        )
    except json.JSONDecodeError:
        return None
    recorded_versions = (record["version"], record["source_version"])
    return (
        record["run"]
        if recorded_versions == (get_dataset_version(lake, dataset), source_version)
        else None
    )


def _progress_record_path(lake: Lakehouse, dataset: Dataset) -> str:
    suffix = ".extract" if dataset == dataset.extract else ""
    return lake.path("_progress", f"{dataset.name}{suffix}.json")
