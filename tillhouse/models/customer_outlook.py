"""Predict each customer's churn risk and spend over a horizon following a cutoff.

The models are trained on customer snapshots at earlier cutoffs, whose outcomes are known by the
prediction cutoff. One snapshot is as recent as possible; the other is from the same season a year
earlier.
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import cast_decimals_to_double, sum_or_zero
from tillhouse.functions.periods import timestamp_ntz_literal
from tillhouse.models.regression import fit_poisson_regression, fit_logistic_regression
from tillhouse.sources.scratch import materialize

# Exponential decay time constant: a purchase's weight falls to 1/e after this many days.
DECAY_DAYS = 180

# Smoothing prior: inactive days added per customer so one recent purchase can't imply a high rate.
_PRIOR_DAYS = 90

_YEAR_DAYS = 365


def churn_risk(purchases: DataFrame, cutoff: date, horizon_days: int = 90) -> DataFrame:
    """Return the churn probability and actual outcome for each customer seen before the cutoff.

    Churn is defined as making no purchase within the horizon.
    """
    training_set, scoring_set = _build_snapshots(purchases, cutoff, horizon_days)
    churned = F.col("actual_visits") == 0
    probability = fit_logistic_regression(training_set, _purchase_features(), churned)
    return scoring_set.select(
        "customer_id",
        F.round(probability, 8).alias("churn_probability"),
        churned.alias("churned"),
    )


def customer_spend_forecast(
    purchases: DataFrame, cutoff: date, horizon_days: int = 90
) -> DataFrame:
    """Return previous-period, predicted and actual spend for each customer seen before the cutoff.

    The prediction is the expected number of purchase days times the customer's typical spend per
    purchase day. Typical spend is a geometric mean, so it is robust to a single data entry error.
    """
    training_set, scoring_set = _build_snapshots(purchases, cutoff, horizon_days)
    visits = fit_poisson_regression(
        training_set, _purchase_features(), F.col("actual_visits")
    )
    predicted = F.round(
        F.least(visits, F.lit(horizon_days)) * F.col("typical_spend"), 4
    )
    columns = [
        "customer_id",
        "previous_spend",
        predicted.alias("predicted_spend"),
        "actual_spend",
    ]
    return cast_decimals_to_double(scoring_set.select(*columns))


def _purchase_features() -> list[Column]:
    recency = F.col("silence")
    tenure = F.col("tenure")
    visits = F.col("visits")
    missed_visits = recency * visits / (tenure - recency + _PRIOR_DAYS)
    raw_features = [recency, tenure, visits, F.col("recent_visits"), missed_visits]
    is_same_season = F.col("days_back") % _YEAR_DAYS == 0
    return [*map(F.log1p, raw_features), is_same_season.cast("double")]


def _build_snapshots(
    purchases: DataFrame, cutoff: date, horizon_days: int
) -> tuple[DataFrame, DataFrame]:
    """Return customer features and outcomes as of the training cutoffs and as of ``cutoff``."""
    seasonal_lag_days = math.ceil(horizon_days / _YEAR_DAYS) * _YEAR_DAYS
    daily_spend = (
        purchases.withColumn(
            "age", F.datediff(timestamp_ntz_literal(cutoff), "invoice_date")
        )
        .groupBy("customer_id", "age")
        .agg(F.sum("total_amount").alias("spend"))
        .withColumn(
            "days_back", F.explode(F.lit(sorted({0, horizon_days, seasonal_lag_days})))
        )
        .withColumn("age", F.col("age") - F.col("days_back"))
    )
    age, spend = F.col("age"), F.col("spend")
    past_age = F.when(age > 0, age)
    in_horizon = age.between(1 - horizon_days, 0)
    snapshots = materialize(
        daily_spend.groupBy("customer_id", "days_back")
        .agg(
            F.min(past_age).alias("silence"),
            F.max(past_age).alias("tenure"),
            F.count(past_age).alias("visits"),
            F.sum(F.exp(-past_age / DECAY_DAYS)).alias("recent_visits"),
            F.expm1(F.avg(F.when(age > 0, F.log1p(spend)))).alias("typical_spend"),
            sum_or_zero(F.when(past_age <= horizon_days, spend)).alias(
                "previous_spend"
            ),
            sum_or_zero(F.when(in_horizon, spend)).alias("actual_spend"),
            F.count_if(in_horizon).alias("actual_visits"),
        )
        .where(F.col("visits") > 0),
        "customer-snapshots",
    )
    return snapshots.where(F.col("days_back") > 0), snapshots.where(
        F.col("days_back") == 0
    )
