"""Readers for input tables, each stored as ``<name>.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse import schemas
from tillhouse.sources import files


def input_path(data_dir: str, name: str) -> str:
    """Return the path of the input table ``name`` in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_input(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | str
) -> DataFrame:
    """Read the table ``name`` with ``schema``, raising ``SourceMissingError`` if it is missing."""
    path = input_path(data_dir, name)
    if not files.exists(spark, path):
        raise files.SourceMissingError(f"The source {path} does not exist")
    return spark.read.schema(schema).parquet(path)


def invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the Bronze invoice lines, which are typed but not cleaned."""
    return read_input(spark, data_dir, "invoice_lines", schemas.INVOICE_LINES)


def invoice_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read invoice lines with all columns as strings."""
    return read_input(spark, data_dir, "invoice_text", schemas.INVOICE_TEXT)


def invoice_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw, unmodified source file contents, one row per physical line."""
    return read_input(spark, data_dir, "invoice_csv", schemas.SOURCE_LINES)


def invoice_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read invoice lines received after the initial load, with at-least-once delivery."""
    return read_input(spark, data_dir, "invoice_feed", schemas.INVOICE_FEED)


def segment_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manually maintained rule sets that map customer scores to segments."""
    return read_input(spark, data_dir, "segment_rules", schemas.SEGMENT_RULES)
