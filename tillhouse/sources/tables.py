"""Path-based tables with schema enforcement, which plain Parquet lacks."""

from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from tillhouse.sources import files

# Spark error conditions for partial output from an interrupted write, with no schema to enforce.
_NO_SCHEMA_CONDITIONS = ("UNABLE_TO_INFER_SCHEMA", "CANNOT_READ_FILE_FOOTER")

# Formats without a transaction log, where overwrite mode deletes existing data before writing.
_PLAIN_FILE_FORMATS = ("parquet", "orc", "avro", "json")


class SchemaChangedError(ValueError):
    """Raised when the incoming schema does not match the stored table's schema."""


def diff_schemas(stored_schema: StructType, incoming_schema: StructType) -> list[str]:
    """Describe dropped, retyped and added columns, ignoring column order and nullability."""
    old_types = {field.name: field.dataType.simpleString() for field in stored_schema}
    new_types = {field.name: field.dataType.simpleString() for field in incoming_schema}
    return [
        *(f"column {name} is missing" for name in old_types if name not in new_types),
        *(
            f"column {name} changes from {dtype} to {new_types[name]}"
            for name, dtype in old_types.items()
            if new_types.get(name, dtype) != dtype
        ),
        *(
            f"column {name} ({dtype}) is new"
            for name, dtype in new_types.items()
            if name not in old_types
        ),
    ]


@dataclass(frozen=True)
class Table:
    """A table in any self-describing format that the session can load, Parquet by default."""

    spark: SparkSession
    path: str
    format: str = "parquet"
    partition_by: tuple[str, ...] = ()

    def exists(self) -> bool:
        """Return whether the table's path has any entries visible to Spark."""
        return bool(files.list_visible_names(self.spark, self.path))

    def read(self) -> DataFrame:
        """Read the table's current rows."""
        if not files.exists(self.spark, self.path):
            raise files.SourceMissingError(
                f"The table {self.path} has not been written"
            )
        return self.spark.read.format(self.format).load(self.path)

    def overwrite(self, rows: DataFrame) -> None:
        """Replace all rows. A schema mismatch or failed write leaves the table unchanged."""
        self._require_same_schema(rows)
        self.replace(rows)

    def replace(self, rows: DataFrame) -> None:
        """Replace all rows and the schema. A failed write leaves the table unchanged."""
        if self.format in _PLAIN_FILE_FORMATS:
            with files.replacing(self.path, rows) as staging_path:
                self._writer(rows).mode("append").save(staging_path)
        else:
            files.require_replaceable(self.path, rows)
            options = {"overwriteSchema": True, "partitionOverwriteMode": "static"}
            self._writer(rows).mode("overwrite").options(**options).save(self.path)

    def append(self, rows: DataFrame) -> None:
        """Append rows, raising ``SchemaChangedError`` on a schema mismatch."""
        self._require_same_schema(rows)
        self._writer(rows).mode("append").save(self.path)

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        writer = rows.write.format(self.format)
        return writer.partitionBy(*self.partition_by) if self.partition_by else writer

    def _require_same_schema(self, rows: DataFrame) -> None:
        stored_schema = self._stored_schema()
        if stored_schema is not None and (
            differences := diff_schemas(stored_schema, rows.schema)
        ):
            raise SchemaChangedError(
                f"Refusing to write {self.path}: {'; '.join(differences)}"
            )

    def _stored_schema(self) -> StructType | None:
        try:
            return self.read().schema if self.exists() else None
        except (PySparkException, Py4JJavaError) as error:
            if any(condition in str(error) for condition in _NO_SCHEMA_CONDITIONS):
                return None
            raise
