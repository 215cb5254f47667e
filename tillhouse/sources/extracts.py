"""CSV extracts for BI tools: UTF-8, a header, quotes escaped by doubling, nulls as empty fields."""

import csv
import io
import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from tillhouse.sources import files, scratch

_SINGLE_FILE_NAME = "part-all.csv"

_DIALECT = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "nullValue": "",
}
_PRESERVE_TEXT_OPTIONS = {
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Avoid Spark's scientific notation (e.g. 1.0E7), which some BI tools do not parse as a number.
_PLAIN_NUMBER_FORMAT = "0.0" + "#" * 40


@dataclass(frozen=True)
class Extract:
    """A written CSV extract with its path, schema and row count."""

    spark: SparkSession
    path: str
    schema: StructType
    row_count: int

    def read(self) -> DataFrame:
        """Read the extract with its original schema. Empty strings are read back as null."""
        return read_extract(self.spark, self.path, self.schema)

    def read_in_order(self) -> DataFrame:
        """Like :meth:`read`, but add ``row_no``, each row's 1-based position in the extract.

        A single file is read sequentially. Multiple files are numbered in file name order.
        """
        if len(files.list_visible_names(self.spark, self.path)) == 1:
            return self.read().select(
                (F.monotonically_increasing_id() + 1).alias("row_no"), "*"
            )
        df = self.read().withColumns(
            {
                "_file": F.col("_metadata.file_name"),
                "_id": F.monotonically_increasing_id(),
            }
        )
        file_row_counts = dict(sorted(df.groupBy("_file").count().collect()))
        offsets = dict(
            zip(file_row_counts, accumulate(file_row_counts.values(), initial=0))
        )
        offset = F.from_json(F.lit(json.dumps(offsets)), "map<string, bigint>")[
            F.col("_file")
        ]
        file_row_no = F.row_number().over(Window.partitionBy("_file").orderBy("_id"))
        return df.select((offset + file_row_no).alias("row_no"), *self.schema.names)


def read_extract(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read any extract at ``path``, raising ``SourceMissingError`` if it does not exist."""
    if not files.exists(spark, path):
        raise files.SourceMissingError(f"The extract {path} has not been written")
    return spark.read.options(**_DIALECT).csv(path, schema, multiLine=True)


def write_extract(
    df: DataFrame,
    path: str,
    order_by: Sequence[Column | str] = (),
    rows_per_file: int | None = None,
) -> Extract:
    """Export a stored table to ``path``, replacing an existing extract only if the write succeeds.

    With ``order_by``, the output is one sorted file regardless of size: each task sorts and formats
    its range partition, and the part files are concatenated. Set ``rows_per_file`` to keep numbered
    part files instead. Without ``order_by``, each task writes its own file with no shuffle.
    """
    spark = df.sparkSession
    observation = Observation()
    formatted_doubles = {
        field.name: F.call_function(
            "format_number", F.col(field.name), F.lit(_PLAIN_NUMBER_FORMAT)
        )
        for field in df.schema
        if isinstance(field.dataType, DoubleType)
    }
    formatted_df = (df.orderBy(*order_by) if order_by else df).withColumns(
        formatted_doubles
    )
    writer = formatted_df.observe(observation, F.count("*").alias("rows")).write.mode(
        "append"
    )
    writer = writer.options(
        **_DIALECT, **_PRESERVE_TEXT_OPTIONS, maxRecordsPerFile=rows_per_file or 0
    )
    with files.replacing(path, df) as output_dir:
        if order_by and not rows_per_file:
            parts_dir = scratch.new_path(spark, "extract-parts")
            writer.csv(parts_dir, header=False)
            part_paths = (
                f"{parts_dir}/{name}"
                for name in files.list_visible_names(spark, parts_dir)
            )
            files.concatenate_files(
                spark,
                _format_header(df.columns),
                part_paths,
                f"{output_dir}/{_SINGLE_FILE_NAME}",
            )
            files.write_text_file(spark, f"{output_dir}/_SUCCESS")
            files.remove_working_folder(spark, parts_dir)
        else:
            writer.csv(output_dir)
    return Extract(spark, path, df.schema, observation.get["rows"])


def _format_header(columns: Sequence[str]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=_DIALECT["lineSep"]).writerow(columns)
    return buffer.getvalue()
