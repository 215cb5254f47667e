"""Bronze ingestion: casts source data to typed columns without filters or business rules."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillhouse.functions.money import sum_or_zero
from tillhouse.functions.parsing import typed_line_columns
from tillhouse.ingest.preflight import infer_common_type
from tillhouse.operators.stacking import union_by_name
from tillhouse.quality.row_counts import RowCounts, reconcile_counts
from tillhouse.schemas import INVOICE_LINES, LINE_COLUMNS
from tillhouse.sources import csv_source
from tillhouse.sources.lakehouse import BRONZE, Lakehouse

# Store inferred timestamps without a time zone so the session time zone never shifts them.
_STORAGE_TYPE_OVERRIDES = {"timestamp": "timestamp_ntz"}


def cast_to_bronze_types(
    raw_df: DataFrame, extra_date_format: str | None = None
) -> DataFrame:
    """Cast string columns to their Bronze types. All rows are kept; invalid values become null."""
    return raw_df.withColumns(typed_line_columns(extra_date_format))


def with_declared_types(
    lines_df: DataFrame, extra_date_format: str | None = None
) -> DataFrame:
    """Cast the eight invoice line columns to their declared types.

    Supports tables whose schema was inferred from the source, where IDs and prices are doubles and
    any column containing an invalid value is still a string.
    """
    dtypes = dict(lines_df.dtypes)
    parse_exprs = typed_line_columns(extra_date_format)
    parsed_columns = {
        name: expr for name, expr in parse_exprs.items() if dtypes[name] == "string"
    }
    cast_columns = {
        field.name: F.col(field.name).try_cast(field.dataType)
        for field in INVOICE_LINES
    }
    return lines_df.withColumns(parsed_columns).withColumns(cast_columns)


def conform_lines(
    lines_df: DataFrame, extra_date_format: str | None = None
) -> DataFrame:
    """Rename and cast eight columns by position to match the Bronze schema."""
    return with_declared_types(lines_df.toDF(*LINE_COLUMNS), extra_date_format)


def load_bronze(
    lake: Lakehouse, source: str, extra_date_format: str | None = None
) -> RowCounts:
    """Overwrite Bronze with all records from the CSV ``source`` and reconcile row counts.

    An observation counts the records before parsing, so the source is read only once.
    """
    count_observation = Observation()
    records_df = csv_source.read_records(lake.spark, source).select("record")
    records_df = records_df.observe(count_observation, F.count("*").alias("records"))
    lines_df = cast_to_bronze_types(
        csv_source.parse_records(records_df), extra_date_format
    )
    bronze_df = lake.write(BRONZE, lines_df).read()
    return reconcile_counts(
        "Bronze load", count_observation.get["records"], bronze_df.count()
    )


def load_bronze_inferred(lake: Lakehouse, source: str) -> RowCounts:
    """Load Bronze like :func:`load_bronze`, using each column's narrowest compatible type.

    No values become null: a single invalid value keeps its column a string. Type inference takes
    an extra pass over all records. The load fails if the types differ from the existing table's.
    """
    raw_df = csv_source.read_as_text(lake.spark, source)
    type_exprs = (infer_common_type(F.col(name)) for name in LINE_COLUMNS)
    record_count, *inferred_types = raw_df.agg(F.count("*"), *type_exprs).first()
    column_types = zip(map(F.col, LINE_COLUMNS), inferred_types, strict=True)
    typed_columns = (
        column.cast(_STORAGE_TYPE_OVERRIDES.get(dtype, dtype))
        for column, dtype in column_types
    )
    bronze_df = lake.write(BRONZE, raw_df.select(*typed_columns)).read()
    return reconcile_counts("Bronze load", record_count, bronze_df.count())


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile a stored table's columns: position, type, and row, non-null and distinct counts."""
    storage_to_inferred_type = {
        storage_type: dtype for dtype, storage_type in _STORAGE_TYPE_OVERRIDES.items()
    }
    return union_by_name(
        df.groupBy(F.col(name).alias("value"))
        .count()
        .agg(
            F.lit(position).alias("column_no"),
            F.lit(storage_to_inferred_type.get(dtype, dtype)).alias("stored_type"),
            sum_or_zero("count").alias("row_count"),
            sum_or_zero(F.when(F.isnotnull("value"), F.col("count"))).alias(
                "value_count"
            ),
            F.count("value").alias("distinct_count"),
        )
        for position, (name, dtype) in enumerate(df.dtypes, start=1)
    )
