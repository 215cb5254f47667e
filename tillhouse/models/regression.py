"""Generalised linear models, fitted by MLlib and applied as plain column expressions."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Just enough ridge penalty to keep tiny or collinear training sets solvable.
_REG_PARAM = 1e-3

# Partitions are summed in nondeterministic order. Round coefficients to hide floating-point noise.
_COEFFICIENT_DECIMALS = 6


def logistic(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def fit_logistic_regression(
    train_df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a boolean ``label`` and return its probability (a smoothed constant for a single class)."""
    count, positives = train_df.agg(F.count("*"), F.count_if(label)).first()
    if positives in (0, count):
        return F.lit((positives + 1) / (count + 2))
    return logistic(_fit_glm(train_df, features, label, "binomial"))


def fit_poisson_regression(
    train_df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a count ``label`` and return its expected value (a constant if it has no variance)."""
    min_label, max_label = train_df.agg(F.min(label), F.max(label)).first()
    if min_label == max_label:
        return F.lit(1.0 if max_label is None else float(max_label))
    return F.exp(_fit_glm(train_df, features, label, "poisson"))


def _fit_glm(
    train_df: DataFrame, features: Sequence[Column], label: Column, family: str
) -> Column:
    """Fit a GLM in a few passes over the materialized ``train_df``; return its linear predictor."""
    vector = array_to_vector(F.array(*(feature.cast("double") for feature in features)))
    assembled_df = train_df.select(
        vector.alias("features"), label.cast("double").alias("label")
    )
    model = GeneralizedLinearRegression(
        family=family, regParam=_REG_PARAM, tol=1e-4
    ).fit(assembled_df)
    weights = (
        round(float(weight), _COEFFICIENT_DECIMALS) for weight in model.coefficients
    )
    terms = (
        weight * feature for weight, feature in zip(weights, features, strict=True)
    )
    return sum(terms, F.lit(round(model.intercept, _COEFFICIENT_DECIMALS)))
