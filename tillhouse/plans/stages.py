"""Pipeline stages from Bronze to Gold. Each reads one stored table and can run independently."""

from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillhouse.customers.rfm import customer_rfm
from tillhouse.customers.silver import silver_customer
from tillhouse.ingest.bronze import with_declared_types
from tillhouse.plans.rules import Rules
from tillhouse.products.gold import gold_product_tables
from tillhouse.products.silver import silver_product
from tillhouse.sales.gold import GOLD_GRAINS, gold_sales_tables
from tillhouse.sales.silver import silver_sales
from tillhouse.sources.lakehouse import (
    BRONZE,
    CANCELLATION_RATE,
    CUSTOMER_RFM,
    SILVER_CUSTOMER,
    SILVER_PRODUCT,
    SILVER_SALES,
    TOP_PRODUCTS,
    Dataset,
)


class Stage(NamedTuple):
    """A pipeline stage in which ``build`` derives all ``outputs`` from one pass over ``source``.

    ``settings`` is the serialized configuration of ``build``, used to detect rule changes.
    """

    source: Dataset
    outputs: tuple[Dataset, ...]
    build: Callable[[DataFrame], Mapping[Dataset, DataFrame]]
    settings: str = ""


def _single_output_stage(
    source: Dataset,
    output: Dataset,
    build: Callable[..., DataFrame],
    **settings: object
) -> Stage:
    def build_output(df: DataFrame) -> dict[Dataset, DataFrame]:
        return {
            output: build(
                with_declared_types(df) if source == BRONZE else df, **settings
            )
        }

    return Stage(source, (output,), build_output, repr(settings) if settings else "")


def build_stages(rules: Rules = Rules()) -> dict[str, Stage]:
    """Return all stages, keyed by name and configured with the given rules."""
    from_bronze = partial(_single_output_stage, BRONZE)
    fee_codes = tuple(sorted(set(rules.fee_codes)))
    product_tables = TOP_PRODUCTS, CANCELLATION_RATE
    return {
        "silver_product": from_bronze(
            SILVER_PRODUCT, silver_product, fee_codes=fee_codes
        ),
        "silver_sales": from_bronze(SILVER_SALES, silver_sales),
        "silver_customer": from_bronze(SILVER_CUSTOMER, silver_customer),
        "gold_product": Stage(SILVER_PRODUCT, product_tables, gold_product_tables),
        "gold_sales": Stage(SILVER_SALES, tuple(GOLD_GRAINS), gold_sales_tables),
        "gold_customer": _single_output_stage(
            SILVER_CUSTOMER, CUSTOMER_RFM, customer_rfm, rules=rules.segments
        ),
    }
