"""Publish the product, sales and customer dashboards from the stored tables."""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillhouse.customers import dashboard as customers
from tillhouse.products import dashboard as products
from tillhouse.sales import dashboard as sales
from tillhouse.sales.gold import sales_cube
from tillhouse.session import run_concurrently
from tillhouse.sources.extracts import Extract, write_extract
from tillhouse.sources.lakehouse import (
    CANCELLATION_RATE,
    COUNTRY_SALES,
    CUSTOMER_RFM,
    SILVER_PRODUCT,
    SILVER_SALES,
    TOP_PRODUCTS,
    Dataset,
    Lakehouse,
)
from tillhouse.sources.scratch import materialize


class Tile(NamedTuple):
    """A dashboard chart or KPI, defined by its source table, transformation and sort order."""

    source: Dataset
    build: Callable[[DataFrame], DataFrame]
    order: Sequence[str] = ()


TILES = {
    "products/product_kpis": Tile(TOP_PRODUCTS, products.product_kpis),
    "products/top_products_by_revenue": Tile(
        TOP_PRODUCTS, products.best_sellers, ["place"]
    ),
    "products/top_products_by_quantity": Tile(
        TOP_PRODUCTS, partial(products.best_sellers, by=products.BY_QUANTITY), ["place"]
    ),
    "products/top_returned_products": Tile(
        CANCELLATION_RATE, products.top_returned, ["place"]
    ),
    "products/non_product_codes": Tile(
        SILVER_PRODUCT, products.non_product_codes, ["stock_code"]
    ),
    "sales/sales_kpis": Tile(SILVER_SALES, sales.sales_kpis),
    "sales/top_countries_by_sales": Tile(
        COUNTRY_SALES, sales.top_countries, ["ranked_by", "place"]
    ),
    "sales/returns_impact": Tile(SILVER_SALES, sales.returns_impact, ["year", "month"]),
    "sales/sales_cube": Tile(
        SILVER_SALES, sales_cube, ["grain", "year", "month", "country"]
    ),
    "customers/customer_kpis": Tile(CUSTOMER_RFM, customers.customer_kpis),
    "customers/segment_share": Tile(CUSTOMER_RFM, customers.segment_share, ["place"]),
    "customers/score_distribution": Tile(
        CUSTOMER_RFM, customers.score_distribution, ["metric", "score"]
    ),
    "customers/rfm_histograms": Tile(
        CUSTOMER_RFM, customers.rfm_histograms, ["metric", "bin"]
    ),
    "customers/top_customers": Tile(CUSTOMER_RFM, customers.top_customers, ["place"]),
    "customers/customer_extremes": Tile(
        CUSTOMER_RFM, customers.customer_extremes, ["ranked_by", "place"]
    ),
    "customers/frequency_monetary_points": Tile(
        CUSTOMER_RFM, customers.frequency_monetary_points
    ),
}


def publish_dashboards(lake: Lakehouse) -> dict[str, Extract]:
    """Overwrite one CSV extract per tile under ``dashboards``, reusing stored ranks and scores."""

    def publish_tile(name: str, tile: Tile) -> Extract:
        tile_df = materialize(tile.build(lake.read(tile.source)), "tile")
        return write_extract(tile_df, lake.path("dashboards", name), tile.order)

    extracts = run_concurrently(
        lake.spark, (partial(publish_tile, *tile) for tile in TILES.items())
    )
    return dict(zip(TILES, extracts, strict=True))
