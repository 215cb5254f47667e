"""CSV extracts of the Gold sales tables."""

from pyspark.sql import functions as F

from tillhouse.sources.extracts import Extract, write_extract
from tillhouse.sources.lakehouse import (
    COUNTRY_SALES,
    MONTHLY_COUNTRY_SALES,
    MONTHLY_SALES,
    Dataset,
    Lakehouse,
)


def export_sales(lake: Lakehouse, dataset: Dataset) -> Extract:
    """Export a sales table as one CSV, sorted by month, or by net sales for the country table."""
    sort_keys = {
        MONTHLY_SALES: ["year", "month"],
        COUNTRY_SALES: [F.desc("net_sales"), "country"],
        MONTHLY_COUNTRY_SALES: ["year", "month", "country"],
    }
    return write_extract(
        lake.read(dataset), lake.extract_path(dataset), sort_keys[dataset]
    )
