"""Validation queries for the source files stored line by line in ``invoice_csv``."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.ingest.preflight import validate_file_structure, infer_column_types
from tillhouse.ingest.quarantine import quarantine_records
from tillhouse.sources import inputs
from tillhouse.sources.lakehouse import QUARANTINED_RECORDS, Lakehouse


def source_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every record and report each file's structure. Raises if the source is missing."""
    return validate_file_structure(inputs.invoice_csv(spark, data_dir))


def source_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types per file to help identify files with dirty data."""
    return infer_column_types(inputs.invoice_csv(spark, data_dir))


def source_quarantine(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write valid and invalid records separately; return the invalid ones with their reasons."""
    lake = Lakehouse.at(spark, root)
    quarantine_records(lake, inputs.invoice_csv(spark, data_dir))
    return lake.read(QUARANTINED_RECORDS)
