"""Parse raw source lines into records, preserving their file name and line number."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.schemas import INVOICE_TEXT, LINE_COLUMNS
from tillhouse.sources.csv_source import DIALECT, ENCODING, VISIBLE_CHARACTER

# Matches a quoted field up to its closing quote, or to the end of the line if unterminated.
_QUOTED_FIELD = r'(?<![^,])"(?:[^"]++|"")*+"?'


def field_count(line: Column) -> Column:
    """Count the comma-separated fields in a line, ignoring commas inside quotes."""
    return F.regexp_count(F.regexp_replace(line, _QUOTED_FIELD, ""), F.lit(",")) + 1


def parse_lines(source_lines: DataFrame) -> DataFrame:
    """Decode and parse each physical line with the same CSV parser and dialect as the loader.

    Returns ``file_name``, ``line_no``, the decoded ``text``, ``is_record`` (neither header nor
    blank), ``is_well_formed`` (exactly eight fields) and the eight string columns.
    """
    options = {**DIALECT, "columnNameOfCorruptRecord": "malformed"}
    schema = f"{INVOICE_TEXT.toDDL()}, malformed string"
    decoded = source_lines.withColumn("text", F.decode("line_bytes", ENCODING))
    return decoded.withColumn("fields", F.from_csv("text", schema, options)).select(
        "file_name",
        "line_no",
        "text",
        ((F.col("line_no") != 1) & F.col("text").rlike(VISIBLE_CHARACTER)).alias(
            "is_record"
        ),
        F.col("fields.malformed").isNull().alias("is_well_formed"),
        *(f"fields.{name}" for name in LINE_COLUMNS),
    )
