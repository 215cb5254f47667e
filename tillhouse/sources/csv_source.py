"""Readers for the Latin-1 source CSVs: a header, then one invoice line per physical line."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampNTZType, TimestampType

from tillhouse.schemas import INVOICE_TEXT
from tillhouse.sources import files
from tillhouse.sources.scratch import materialize

# Encoding and standard header of the source files.
ENCODING = "ISO-8859-1"
HEADER = "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country"

# Quotes are escaped by doubling, so a backslash is a literal character. Records with too few or
# too many fields are padded with nulls or truncated instead of failing the read.
DIALECT = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}

# A line with no match is blank: it contains only spaces and control characters.
VISIBLE_CHARACTER = r"[^\x00-\x20]"


def read_records(
    spark: SparkSession, source: str, encoding: str = ENCODING
) -> DataFrame:
    """Read lines as ``file_name`` and unparsed ``record``, skipping headers and blank lines."""
    files.require_source(spark, source)
    return _extract_records(spark.read.text(source, recursiveFileLookup=True), encoding)


def get_source_version(spark: SparkSession, source: str) -> str:
    """Return a metadata-only fingerprint that changes if a file is added, removed or rewritten."""
    files.require_source(spark, source)
    listing_df = spark.read.load(source, "binaryFile", recursiveFileLookup=True)
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return listing_df.agg(F.concat_ws(":", F.count("*"), digest)).first()[0]


def parse_records(
    records_df: DataFrame, *extra_columns: str, schema: StructType = INVOICE_TEXT
) -> DataFrame:
    """Return ``extra_columns``, then the CSV fields parsed by position. Empty fields are null."""
    parsed_df = records_df.select(
        *extra_columns, F.from_csv("record", schema.toDDL(), DIALECT).alias("fields")
    )
    return parsed_df.select(*extra_columns, "fields.*")


def read_as_text(
    spark: SparkSession, source: str, encoding: str = ENCODING
) -> DataFrame:
    """Read a file or directory as eight string columns, ignoring header names."""
    return parse_records(read_records(spark, source, encoding))


def infer_schema(
    spark: SparkSession, source: str, encoding: str = ENCODING
) -> StructType:
    """Infer the schema from the header and all records. Timestamps have no time zone."""
    files.require_source(spark, source)
    reader = spark.read.options(**DIALECT, header=True, recursiveFileLookup=True)
    return StructType(
        [
            (
                StructField(f.name, TimestampNTZType())
                if f.dataType == TimestampType()
                else f
            )
            for f in reader.csv(source, inferSchema=True, encoding=encoding).schema
        ]
    )


def read_inferred(
    spark: SparkSession, source: str, encoding: str = ENCODING
) -> DataFrame:
    """Read records with column names from the header and types inferred in an extra pass.

    Useful for exploring a new source. One malformed value can change an inferred type, so regular
    loads use :func:`read_as_text` and an explicit schema.
    """
    schema = infer_schema(spark, source, encoding)
    return parse_records(read_records(spark, source, encoding), schema=schema)


def read_physical_lines(spark: SparkSession, source: str) -> DataFrame:
    """Read every line of every file as ``file_name``, ``line_no`` and raw ``line_bytes``.

    Large files are read in multiple splits. Rows get consecutive IDs as they are read, and a
    per-split offset converts those to line numbers. This avoids sorting the lines or processing
    a whole file in one task.
    """
    files.require_source(spark, source)
    lines = materialize(
        spark.read.text(source, recursiveFileLookup=True).select(
            _file_name(),
            "_metadata.file_path",
            "_metadata.file_block_start",
            F.monotonically_increasing_id().alias("id"),
            F.col("value").cast("binary").alias("line_bytes"),
        ),
        "source-lines",
    )
    split_keys = ["file_path", "file_block_start"]
    last_line_no = F.sum(F.count("*")).over(
        Window.partitionBy(split_keys[0]).orderBy(split_keys[1])
    )
    offsets_df = lines.groupBy(*split_keys).agg(
        (last_line_no - F.max("id")).alias("shift")
    )
    return lines.join(materialize(offsets_df, "split-shifts"), split_keys).select(
        "file_name", (F.col("id") + F.col("shift")).alias("line_no"), "line_bytes"
    )


def stream_as_text(
    spark: SparkSession, source_dir: str, files_per_batch: int
) -> DataFrame:
    """Stream incoming files like :func:`read_as_text`, adding each record's ``file_name``."""
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    )
    return parse_records(
        _extract_records(reader.text(source_dir), ENCODING), "file_name"
    )


def _extract_records(lines: DataFrame, encoding: str) -> DataFrame:
    """Drop each file's first line and all blank lines. ``lines`` must be a direct text file scan.

    Spark's header option drops the first non-blank line, which may be a data record. A task reads
    its splits sequentially, so the header is the first row of a file's first split. Only one hash
    per row is sent to Python to detect split boundaries; the lines stay in the JVM.
    """

    @F.arrow_udf("boolean")
    def flag_split_starts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous_id = 0
        for batch in batches:
            split_ids = np.append(previous_id, batch.to_numpy())
            previous_id = split_ids[-1]
            yield pa.array(split_ids[1:] != split_ids[:-1])

    block_start = F.col("_metadata.file_block_start")
    is_split_start = flag_split_starts.asNondeterministic()(
        F.xxhash64("_metadata.file_path", block_start)
    )
    return (
        lines.select(
            _file_name(),
            F.decode(F.col("value").cast("binary"), encoding).alias("record"),
            (is_split_start & (block_start == 0)).alias("is_header"),
        )
        .where(~F.col("is_header") & F.col("record").rlike(VISIBLE_CHARACTER))
        .drop("is_header")
    )


def _file_name() -> Column:
    """Return a row's source file name, with Spark's percent-encoding decoded."""
    encoded = F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    return F.url_decode(encoded).alias("file_name")
