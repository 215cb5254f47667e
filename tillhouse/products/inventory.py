"""Stock outflow and ABC inventory classification."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.labels import first_matching_label
from tillhouse.functions.money import cast_decimals_to_double, ratio, sum_or_zero
from tillhouse.functions.periods import year_and_month
from tillhouse.operators.running import with_running_aggregates
from tillhouse.products.gold import PRODUCT_KEYS
from tillhouse.products.silver import is_sale, units


def compute_stock_outflow(product_lines: DataFrame) -> DataFrame:
    """Compute units sold, returned and written off, and running net outflow, per code and month.

    A negative quantity on an invoice that is not a cancellation is a write-off.
    """
    is_cancelled = F.col("is_cancelled")
    monthly_totals = (
        product_lines.dropna(subset=["invoice", "quantity", "invoice_date"])
        .withColumns(year_and_month())
        .groupBy("stock_code", "year", "month")
        .agg(
            sum_or_zero(F.when(is_sale(), units())).alias("sold_quantity"),
            sum_or_zero(F.when(is_cancelled, units())).alias("returned_quantity"),
            sum_or_zero(F.when(~is_cancelled & ~is_sale(), units())).alias(
                "written_off_quantity"
            ),
            F.sum(F.when(is_cancelled, -units()).otherwise(units())).alias(
                "net_outflow"
            ),
        )
    )
    code_window = Window.partitionBy("stock_code").orderBy("year", "month")
    return monthly_totals.withColumn(
        "running_outflow", F.sum("net_outflow").over(code_window)
    )


def assign_abc_classes(
    products: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive revenue, highest first, and add cumulative share and ABC class.

    A product is in class A if higher-ranked products account for less than ``a_percent`` of
    revenue, in class B if they account for less than ``b_percent``, and in class C otherwise.
    """
    revenue = F.col("total_revenue")
    cumulative_revenue = F.col("cumulative_revenue")
    eligible = products.select(*PRODUCT_KEYS, revenue.cast("decimal(38,2)")).where(
        revenue > 0
    )
    ranked = with_running_aggregates(
        eligible,
        [],
        [-revenue, *PRODUCT_KEYS],
        sums={"place": F.lit(1), "cumulative_revenue": revenue},
    )
    grand_total = F.col("overall")
    class_rules = (
        (label, (cumulative_revenue - revenue) * 100 < grand_total * percent)
        for label, percent in {"A": a_percent, "B": b_percent}.items()
    )
    return cast_decimals_to_double(
        ranked.withColumn("overall", ranked.agg(F.sum(revenue)).scalar()).select(
            *PRODUCT_KEYS,
            revenue,
            "place",
            ratio(cumulative_revenue, grand_total).alias("cumulative_share"),
            first_matching_label(class_rules, default="C").alias("abc_class"),
        )
    )
