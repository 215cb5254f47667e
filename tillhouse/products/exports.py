"""CSV exports of the Gold product tables."""

from pyspark.sql import functions as F

from tillhouse.products.dashboard import cancellation_rate_order
from tillhouse.products.gold import MIN_RELATED, MIN_SOLD, PRODUCT_KEYS, has_min_volume
from tillhouse.sources.extracts import Extract, write_extract
from tillhouse.sources.lakehouse import CANCELLATION_RATE, TOP_PRODUCTS, Lakehouse

# Maximum revenue rank to export, inclusive.
RANK_LIMIT = 1000


def export_top_products(lake: Lakehouse, rank_limit: int = RANK_LIMIT) -> Extract:
    """Export the top products by revenue as a sorted CSV. Ties can add rows beyond the limit."""
    top_products = lake.read(TOP_PRODUCTS).where(F.col("revenue_rank") <= rank_limit)
    sort_keys = ["revenue_rank", "quantity_rank", *PRODUCT_KEYS]
    return write_extract(top_products, lake.extract_path(TOP_PRODUCTS), sort_keys)


def export_cancellation_rates(
    lake: Lakehouse, min_sold: int = MIN_SOLD, min_related: int = MIN_RELATED
) -> Extract:
    """Export products meeting the minimum volume as a CSV, highest cancellation rate first."""
    rates = lake.read(CANCELLATION_RATE).where(has_min_volume(min_sold, min_related))
    return write_extract(
        rates, lake.extract_path(CANCELLATION_RATE), cancellation_rate_order()
    )
