"""Lakehouse dataset definitions and their storage paths."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources import scratch
from tillhouse.sources.extracts import read_extract
from tillhouse.sources.inputs import input_path
from tillhouse.sources.tables import Table


@dataclass(frozen=True)
class Dataset:
    """A table in a lakehouse layer. Writes enforce its schema unless ``schema_may_change``."""

    layer: str
    name: str
    schema_may_change: bool = False

    @property
    def extract(self) -> "Dataset":
        """The table's CSV extract, as a separate dataset."""
        return Dataset("export", self.name)


BRONZE = Dataset("bronze", "bronze")
ACCEPTED_RECORDS = Dataset("bronze", "accepted_records")
QUARANTINED_RECORDS = Dataset("bronze", "quarantined_records")

SILVER_PRODUCT = Dataset("silver", "silver_product", schema_may_change=True)
SILVER_SALES = Dataset("silver", "silver_sales")
SILVER_CUSTOMER = Dataset("silver", "silver_customer", schema_may_change=True)

TOP_PRODUCTS = Dataset("gold", "top_products", schema_may_change=True)
CANCELLATION_RATE = Dataset("gold", "product_cancellation_rate", schema_may_change=True)
MONTHLY_SALES = Dataset("gold", "monthly_sales")
COUNTRY_SALES = Dataset("gold", "country_sales")
MONTHLY_COUNTRY_SALES = Dataset("gold", "monthly_country_sales")
CUSTOMER_RFM = Dataset("gold", "customer_rfm", schema_may_change=True)
CUSTOMER_SEGMENTS = Dataset("gold", "customer_segments", schema_may_change=True)
SALES_SKETCHES = Dataset("gold", "sales_sketches")

SALES_FACTS = Dataset("gold", "fact_sales")
PRODUCT_DIMENSION = Dataset("gold", "dim_product")
CUSTOMER_DIMENSION = Dataset("gold", "dim_customer")
COUNTRY_DIMENSION = Dataset("gold", "dim_country")
CALENDAR = Dataset("gold", "dim_calendar")


@dataclass(frozen=True)
class Lakehouse:
    """Tables and extracts under a root directory. ``bronze_path`` overrides the Bronze path."""

    spark: SparkSession
    root: str
    format: str = "parquet"
    bronze_path: str | None = None

    @classmethod
    def at(cls, spark: SparkSession, root: str | None = None) -> "Lakehouse":
        """Return the lakehouse at ``root``, defaulting to a new scratch directory."""
        return cls(spark, root or scratch.new_path(spark, "lakehouse"))

    def path(self, *parts: str) -> str:
        """Join ``parts`` onto the root path."""
        return "/".join((self.root.rstrip("/"), *parts))

    def extract_path(self, dataset: Dataset) -> str:
        """Return the directory of the dataset's CSV extract."""
        return self.path(dataset.extract.layer, dataset.name)

    def table(self, dataset: Dataset) -> Table:
        """Return the dataset's table. The Bronze directory is also a ``data_dir`` for queries."""
        if dataset == BRONZE:
            path = self.bronze_path or input_path(
                self.path(dataset.layer), "invoice_lines"
            )
        else:
            path = self.path(dataset.layer, dataset.name)
        return Table(self.spark, path, self.format)

    def read(self, dataset: Dataset) -> DataFrame:
        """Read the dataset's table."""
        return self.table(dataset).read()

    def read_extract(self, dataset: Dataset) -> DataFrame:
        """Read the dataset's CSV extract using the schema of its table."""
        return read_extract(
            self.spark, self.extract_path(dataset), self.read(dataset).schema
        )

    def write(self, dataset: Dataset, rows: DataFrame) -> Table:
        """Overwrite the dataset according to its schema policy and return its table."""
        table = self.table(dataset)
        if dataset.schema_may_change:
            table.replace(rows)
        else:
            table.overwrite(rows)
        return table
