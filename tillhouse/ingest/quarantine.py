"""Quarantine for invalid records that the permissive Bronze load would silently corrupt."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.labels import first_matching_label
from tillhouse.functions.parsing import typed_line_columns
from tillhouse.ingest.records import parse_lines
from tillhouse.quality.row_counts import RowCounts, reconcile_counts
from tillhouse.schemas import LINE_COLUMNS
from tillhouse.sources.lakehouse import ACCEPTED_RECORDS, QUARANTINED_RECORDS, Lakehouse
from tillhouse.sources.scratch import materialize


def validate_records(source_df: DataFrame) -> DataFrame:
    """Parse all records, adding a rejection ``reason`` and the raw ``record`` to invalid ones.

    The reason is ``field_count`` for a malformed record, otherwise the name of the first column
    whose non-empty value failed to parse.
    """
    typed_columns = typed_line_columns()
    typed_df = (
        parse_lines(source_df)
        .where("is_record")
        .withColumns({"written": F.struct(*typed_columns), **typed_columns})
    )
    parse_failures = (
        (name, F.col("written")[name].isNotNull() & F.col(name).isNull())
        for name in typed_columns
    )
    reason = first_matching_label(
        [("field_count", ~F.col("is_well_formed")), *parse_failures]
    )
    return typed_df.withColumn("reason", reason).select(
        "file_name",
        "line_no",
        "reason",
        F.when(F.col("reason").isNotNull(), F.col("text")).alias("record"),
        *LINE_COLUMNS,
    )


def quarantine_records(lake: Lakehouse, source_df: DataFrame) -> RowCounts:
    """Route records to the quarantine and accepted tables, failing on a row count mismatch."""
    validated_df = materialize(validate_records(source_df), "judged-records")
    is_invalid = F.col("reason").isNotNull()
    quarantine_table = lake.write(
        QUARANTINED_RECORDS, validated_df.where(is_invalid).drop(*LINE_COLUMNS)
    )
    accepted_table = lake.write(
        ACCEPTED_RECORDS, validated_df.where(~is_invalid).drop("reason", "record")
    )
    source_count = parse_lines(source_df).where("is_record").count()
    written_count = accepted_table.read().count() + quarantine_table.read().count()
    return reconcile_counts(
        "Accepted plus quarantined", source_count, written_count, strict=True
    )
