"""Sales star schema with four shared dimensions, so one BI filter works across all dashboards.

Surrogate keys are derived from natural keys alone. The fact table is therefore written in one pass
with no join or shuffle, and keys stay stable as other dimension members are added or removed.
"""

from collections.abc import Sequence
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.customers.rfm import customer_rfm
from tillhouse.customers.segments import STANDARD_RULES, SegmentRule
from tillhouse.customers.silver import silver_customer
from tillhouse.functions.lines import (
    FEE_CODES,
    clean_stock_code,
    fill_description,
    is_product_code,
)
from tillhouse.functions.money import line_amount
from tillhouse.functions.periods import year_and_month
from tillhouse.operators.joins import Lookup, join_lookup
from tillhouse.quality.row_counts import reconcile_counts
from tillhouse.session import run_concurrently
from tillhouse.sources.lakehouse import (
    CALENDAR,
    COUNTRY_DIMENSION,
    CUSTOMER_DIMENSION,
    PRODUCT_DIMENSION,
    SALES_FACTS,
    Dataset,
    Lakehouse,
)
from tillhouse.sources.scratch import materialize

SURROGATE_KEYS = {
    PRODUCT_DIMENSION: "product_key",
    CUSTOMER_DIMENSION: "customer_key",
    COUNTRY_DIMENSION: "country_key",
    CALENDAR: "day_key",
}

# Calendar dimension key for lines with a null date.
UNDATED = 0


class StarSchemaError(RuntimeError):
    """Raised when the fact table is inconsistent with its dimensions or source lines."""


def publish_star_schema(
    lake: Lakehouse,
    lines: DataFrame,
    fee_codes: Sequence[str] = FEE_CODES,
    segment_rules: Sequence[SegmentRule] = STANDARD_RULES,
) -> None:
    """Overwrite the dimension and fact tables from Bronze ``lines``, then validate them.

    Each line produces one fact row, including duplicates. A null customer, country or date gets
    its own dimension row.
    """
    cleaned_df = lines.withColumns(
        {
            "stock_code": clean_stock_code(F.col("stock_code")),
            "description": fill_description(F.col("description")),
            "sales_day": F.to_date("invoice_date"),
            "total_amount": line_amount(),
        }
    )
    product_columns = ["stock_code", "description"]
    is_product = is_product_code(F.col("stock_code"), fee_codes)
    products_df = (
        cleaned_df.select(product_columns)
        .distinct()
        .withColumn("is_product_code", is_product)
    )
    segments_df = customer_rfm(silver_customer(lines), rules=segment_rules).select(
        "customer_id", "segment"
    )
    customers_df = (
        lines.select("customer_id").distinct().join(segments_df, "customer_id", "left")
    )
    countries_df = lines.select("country").distinct()
    dimension_jobs = [
        partial(
            _publish_dimension, lake, PRODUCT_DIMENSION, products_df, product_columns
        ),
        partial(
            _publish_dimension, lake, CUSTOMER_DIMENSION, customers_df, ["customer_id"]
        ),
        partial(_publish_dimension, lake, COUNTRY_DIMENSION, countries_df, ["country"]),
        partial(_publish_calendar, lake, cleaned_df),
    ]
    key_exprs = run_concurrently(lake.spark, dimension_jobs)
    lake.write(
        SALES_FACTS,
        cleaned_df.select(*key_exprs, "invoice", "quantity", "total_amount"),
    )
    validate_star_schema(lake, lines)


def member_hash(identity: Sequence[str], seed: int) -> Column:
    """Hash the natural key columns, with null flags so that null positions affect the hash."""
    return F.xxhash64(F.lit(seed), *map(F.isnull, identity), *identity)


def _publish_dimension(
    lake: Lakehouse, dimension: Dataset, members: DataFrame, identity: Sequence[str]
) -> Column:
    """Write a dimension using the first collision-free hash seed and return its key expression."""
    members = materialize(members, dimension.name)
    hashes = (
        member_hash(identity, seed).alias(SURROGATE_KEYS[dimension]) for seed in count()
    )
    key = next(
        key
        for key in hashes
        if members.groupBy(key).count().where("count > 1").isEmpty()
    )
    lake.write(dimension, members.select(key, "*"))
    return key


def _publish_calendar(lake: Lakehouse, lines: DataFrame) -> Column:
    """Write one row per day in the ``sales_day`` range and return the yyyyMMdd key expression."""
    day = F.col("sales_day")
    yyyymmdd = (
        F.year(day).cast("bigint") * 10_000 + F.month(day) * 100 + F.dayofmonth(day)
    )
    key = F.coalesce(yyyymmdd, F.lit(UNDATED)).alias(SURROGATE_KEYS[CALENDAR])
    epoch_day = F.unix_date(day)
    first_day, last_day, has_null_dates = lines.agg(
        F.min(epoch_day), F.max(epoch_day), F.some(day.isNull())
    ).first()
    epoch_days_df = (
        lake.spark.range(0)
        if first_day is None
        else lake.spark.range(first_day, last_day + 1, 1, 1)
    )
    if has_null_dates:
        epoch_days_df = epoch_days_df.union(lake.spark.sql("SELECT NULL"))
    days_df = epoch_days_df.select(
        F.date_from_unix_date(F.col("id").cast("int")).alias("sales_day")
    )
    lake.write(CALENDAR, days_df.select(key, day).withColumns(year_and_month(day)))
    return key


def validate_star_schema(lake: Lakehouse, lines: DataFrame) -> None:
    """Raise unless each fact matches exactly one row per dimension and totals match ``lines``."""
    facts_df = lake.read(SALES_FACTS)

    def check_foreign_keys(dimension: Dataset, key: str) -> None:
        # Avoid an anti join: Spark would push it below the aggregate and shuffle every fact row.
        key_counts_df = lake.read(dimension).groupBy(key).count()
        fact_keys_df = facts_df.select(key).distinct().join(key_counts_df, key, "left")
        if invalid_row := fact_keys_df.where("count IS DISTINCT FROM 1").first():
            raise StarSchemaError(
                f"{key} {invalid_row[key]} has no single row in {dimension.name}"
            )

    def check_totals() -> None:
        n_lines, net_sales = lines.agg(F.count("*"), F.sum(line_amount())).first()
        n_facts, stored_sales = facts_df.agg(
            F.count("*"), F.sum("total_amount")
        ).first()
        reconcile_counts("Sales facts", n_lines, n_facts, strict=True)
        if stored_sales != net_sales:
            raise StarSchemaError(
                f"The facts hold net sales of {stored_sales}, not {net_sales}"
            )

    run_concurrently(
        lake.spark,
        [
            check_totals,
            *(partial(check_foreign_keys, *item) for item in SURROGATE_KEYS.items()),
        ],
    )


def read_star_schema(lake: Lakehouse) -> DataFrame:
    """Read the fact table joined to the product, customer, country and calendar dimensions."""
    result_df = facts_df = lake.read(SALES_FACTS)
    for dimension, key in SURROGATE_KEYS.items():
        lookup = Lookup.measure(lake.read(dimension))
        joined_df = join_lookup(
            result_df, lookup, [key], key_counts=facts_df.groupBy(key).count()
        )
        result_df = joined_df.select(*result_df.columns, *lookup.rows.drop(key).columns)
    return result_df
