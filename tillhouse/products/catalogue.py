"""Product catalogue and entity resolution for renamed or renumbered products."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.lines import UNKNOWN_PRODUCT
from tillhouse.functions.periods import days_before_latest
from tillhouse.operators.components import find_connected_components
from tillhouse.operators.joins import join_null_safe
from tillhouse.products.silver import is_sale
from tillhouse.sources.scratch import materialize


def most_frequent_name(line_count: Column) -> Column:
    """Aggregate to the ``written_name`` with the highest ``line_count``, breaking ties by name."""
    name = F.col("written_name")
    most_frequent = F.min(F.when(name.isNotNull(), F.struct(-line_count, name)))
    return F.coalesce(most_frequent["written_name"], F.lit(UNKNOWN_PRODUCT))


def build_product_catalogue(product_lines: DataFrame) -> DataFrame:
    """Return each sold code's most frequent name, units, first and last sale, and idle days."""
    name = F.col("written_name")
    catalogue = materialize(
        product_lines.where(is_sale())
        .groupBy("stock_code", name)
        .agg(
            F.count("*").alias("lines"),
            F.sum("quantity").alias("quantity"),
            F.min("invoice_date").alias("first_sold"),
            F.max("invoice_date").alias("last_sold"),
        )
        .groupBy("stock_code")
        .agg(
            most_frequent_name(F.col("lines")).alias("description"),
            F.count(name).alias("description_count"),
            F.sum("quantity").alias("total_quantity_sold"),
            F.min("first_sold").alias("first_sold"),
            F.max("last_sold").alias("last_sold"),
        ),
        "catalogue",
    )
    return catalogue.withColumn("idle_days", days_before_latest(catalogue, "last_sold"))


def resolve_product_identities(product_lines: DataFrame) -> DataFrame:
    """Group codes transitively linked by shared names, labelling each group with its lowest code.

    Only paid sales are used. Zero-price lines hold stock notes that would link unrelated products.
    """
    code_names = materialize(
        product_lines.where(is_sale() & (F.col("price") > 0))
        .groupBy("stock_code", "written_name")
        .agg(F.sum("quantity").alias("quantity")),
        "code-names",
    )
    code_groups = (
        code_names.groupBy("stock_code")
        .agg(F.sum("quantity").alias("quantity"))
        .join(
            find_connected_components(code_names, "stock_code", "written_name"),
            "stock_code",
            "left",
        )
        .select(
            "stock_code",
            F.coalesce("root", "stock_code").alias("group_code"),
            "quantity",
        )
    )
    group_totals = code_groups.groupBy("group_code").agg(
        F.count("*").alias("group_size"), F.sum("quantity").alias("group_quantity")
    )
    return join_null_safe(code_groups.drop("quantity"), group_totals, ["group_code"])
