"""Read-only validation of source files, run before loading."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.labels import first_matching_label
from tillhouse.functions.parsing import parse_iso_timestamp, typed_line_columns
from tillhouse.ingest.records import field_count, parse_lines
from tillhouse.schemas import LINE_COLUMNS
from tillhouse.sources.csv_source import HEADER

# Bit flags for the candidate types, narrowest first.
_TYPE_BITS = {"int": 1, "bigint": 2, "double": 4, "timestamp": 8}


def validate_file_structure(
    source_df: DataFrame, expected_header: str = HEADER
) -> DataFrame:
    """Report whether each file has the expected header and eight fields in every record."""
    is_malformed = F.col("is_record") & ~F.col("is_well_formed")
    header = F.when(F.col("line_no") == 1, F.nullif(F.col("text"), F.lit("")))
    file_stats_df = (
        parse_lines(source_df)
        .groupBy("file_name")
        .agg(
            F.bool_or(header.eqNullSafe(expected_header)).alias("header_ok"),
            F.coalesce(F.max(field_count(header)), F.lit(0)).alias("column_count"),
            F.count_if("is_record").alias("record_count"),
            F.count_if(is_malformed).alias("malformed_count"),
            F.min(F.when(is_malformed, F.col("line_no"))).alias("first_malformed_line"),
        )
    )
    return file_stats_df.withColumn(
        "is_valid", F.col("header_ok") & (F.col("malformed_count") == 0)
    )


def infer_column_types(source_df: DataFrame) -> DataFrame:
    """Infer the narrowest compatible type per file and column from the well-formed records.

    Each value maps to a bitmask of compatible types. The masks are intersected per file in a single
    aggregation before being unpivoted to one row per column.
    """
    is_well_formed_record = F.col("is_record") & F.col("is_well_formed")
    type_masks_df = parse_lines(source_df).select(
        "file_name",
        *(
            F.when(is_well_formed_record, _compatible_type_bits(F.col(name))).alias(
                name
            )
            for name in LINE_COLUMNS
        ),
    )
    column_summaries = [
        F.struct(
            F.lit(position).alias("column_no"),
            F.count(name).alias("value_count"),
            F.bit_and(name).alias("shared_types"),
        )
        for position, name in enumerate(LINE_COLUMNS, start=1)
    ]
    inferred_type = _narrowest_type(F.col("shared_types"))
    return (
        type_masks_df.groupBy("file_name")
        .agg(F.array(*column_summaries).alias("columns"))
        .select("file_name", F.inline("columns"))
        .select(
            "file_name",
            "column_no",
            "value_count",
            inferred_type.alias("inferred_type"),
        )
    )


def get_clean_files(source_df: DataFrame) -> DataFrame:
    """Return each valid ``file_name`` with no numeric or date column inferred as string."""
    typed_positions = [LINE_COLUMNS.index(name) + 1 for name in typed_line_columns()]
    is_type_mismatch = F.col("column_no").isin(typed_positions) & (
        F.col("inferred_type") == "string"
    )
    mismatches_df = infer_column_types(source_df).where(is_type_mismatch)
    valid_files_df = (
        validate_file_structure(source_df).where("is_valid").select("file_name")
    )
    return valid_files_df.join(mismatches_df, "file_name", "left_anti")


def infer_common_type(column: Column) -> Column:
    """Aggregate to the name of the narrowest type that fits all values, defaulting to string."""
    return _narrowest_type(F.bit_and(_compatible_type_bits(column)))


def _narrowest_type(type_mask: Column) -> Column:
    conditions = (
        (dtype, type_mask.bitwiseAND(bit) > 0) for dtype, bit in _TYPE_BITS.items()
    )
    return first_matching_label(conditions, default="string")


def _compatible_type_bits(value: Column) -> Column:
    """Return a bitmask of types compatible with the untrimmed value, or null for null input."""

    def to_bitmask(*dtypes: str) -> int:
        return sum(_TYPE_BITS[dtype] for dtype in dtypes)

    # Use range checks because each failed try_cast to an integer incurs a Java exception.
    number = value.try_cast("decimal(20,0)")
    integer_mask = (
        F.when(
            number.between(-(2**31), 2**31 - 1), to_bitmask("int", "bigint", "double")
        )
        .when(number.between(-(2**63), 2**63 - 1), to_bitmask("bigint", "double"))
        .otherwise(to_bitmask("double"))
    )
    return (
        F.when(value.rlike(r"\A[+-]?[0-9]++\z"), integer_mask)
        .when(value.rlike(r"\A[+-]?[0-9]++\.[0-9]++\z"), to_bitmask("double"))
        .when(parse_iso_timestamp(value).isNotNull(), to_bitmask("timestamp"))
        .when(value.isNotNull(), to_bitmask())
    )
