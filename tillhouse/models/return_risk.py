"""Return probability model for new sales.

Return rates vary by customer and by stock code. Each rate is estimated from past sales and shrunk
towards the overall rate when data is sparse, and the two effects are added in log-odds space. An
unseen customer or stock code has no effect. Fitting takes two aggregations at any key cardinality.
"""

import math
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.periods import timestamp_ntz_literal
from tillhouse.models.regression import logistic
from tillhouse.operators.joins import Lookup, join_lookup
from tillhouse.products.returns import CUSTOMER_PRODUCT_KEYS, customer_transactions
from tillhouse.sources.scratch import materialize

# Smoothing prior: pseudo-count of sales at the overall return rate for each customer and stock code.
PRIOR_SALES = 40


def return_risk(
    goods_df: DataFrame, cutoff: date, scoring_days: int = 60, return_days: int = 30
) -> DataFrame:
    """Compute return probability and actual outcome per customer, stock code and sale day.

    Scoring starts at the cutoff. Training uses only sales whose return window closed before it.
    """
    sales_df = materialize(_label_sale_days(goods_df, return_days), "sale-days")
    days_after_cutoff = F.datediff("sale_day", timestamp_ntz_literal(cutoff))
    train_df = sales_df.where(days_after_cutoff < -return_days)
    sale_count, return_count = train_df.agg(
        F.count("*"), F.count_if("returned")
    ).first()
    base_rate = (return_count + 1) / (sale_count + 2)
    base_log_odds = math.log(base_rate / (1 - base_rate))

    scoring_df = sales_df.where(days_after_cutoff.between(0, scoring_days - 1))
    log_odds = F.lit(base_log_odds)
    for key in CUSTOMER_PRODUCT_KEYS:
        smoothed_returns = F.count_if("returned") + PRIOR_SALES * base_rate
        smoothed_non_returns = F.count_if(~F.col("returned")) + PRIOR_SALES * (
            1 - base_rate
        )
        effect = (F.log(smoothed_returns / smoothed_non_returns) - base_log_odds).alias(
            f"{key}_effect"
        )
        effects = Lookup.store(train_df.groupBy(key).agg(effect), "effects")
        scoring_df = join_lookup(scoring_df, effects, [key], "left")
        log_odds += F.coalesce(f"{key}_effect", F.lit(0.0))
    probability = logistic(log_odds).alias("return_probability")
    return scoring_df.select(
        *CUSTOMER_PRODUCT_KEYS, "sale_day", probability, "returned"
    )


def _label_sale_days(goods_df: DataFrame, return_days: int) -> DataFrame:
    """Flag each customer, stock code and ``sale_day`` that has a return within ``return_days``.

    Lines are aggregated to daily grain first, so the number of days bounds each window partition.
    """
    is_cancelled = F.col("is_cancelled")
    daily_df = (
        customer_transactions(goods_df)
        .groupBy(*CUSTOMER_PRODUCT_KEYS, F.to_date("invoice_date").alias("sale_day"))
        .agg(
            F.bool_or(~is_cancelled).alias("has_sale"),
            F.bool_or(is_cancelled).alias("has_return"),
        )
    )
    lookahead_window = Window.partitionBy(*CUSTOMER_PRODUCT_KEYS).orderBy(
        F.desc("sale_day")
    )
    next_return = F.min(F.when(F.col("has_return"), F.col("sale_day"))).over(
        lookahead_window
    )
    is_returned = F.coalesce(
        F.datediff(next_return, "sale_day") <= return_days, F.lit(False)
    )
    return (
        daily_df.withColumn("returned", is_returned)
        .where("has_sale")
        .drop("has_sale", "has_return")
    )
