"""Recency, frequency and monetary value per customer, and their scores from 5 (best) to 1."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.customers.segments import (
    SCORES,
    STANDARD_RULES,
    TOP_SCORE,
    SegmentRule,
    rfm_code,
    segment_name,
)
from tillhouse.functions.money import cast_decimals_to_double
from tillhouse.functions.periods import days_before_latest, timestamp_ntz_literal
from tillhouse.operators.ranking import SortKey, with_ntiles
from tillhouse.operators.totals import InvoiceTotals
from tillhouse.sources.scratch import materialize

METRICS = ("recency", "frequency", "monetary")
RFM_COLUMNS = (
    "customer_id",
    *METRICS,
    "f_score",
    "m_score",
    "r_score",
    "rfm_score",
    "segment",
)

# Accuracy for percentile_approx: the relative rank error is at most 1 / THRESHOLD_ACCURACY.
THRESHOLD_ACCURACY = 10_000

# Sort best first, breaking ties by customer ID so that scores are deterministic.
_SCORE_SORT_KEYS = {
    "r_score": [SortKey("last_day", descending=True), SortKey("customer_id")],
    "f_score": [SortKey("frequency", descending=True), SortKey("customer_id")],
    "m_score": [SortKey("monetary", descending=True), SortKey("customer_id")],
}


def _purchase_facts(purchases: DataFrame) -> DataFrame:
    return purchases.withColumns(
        {"monetary": F.col("total_amount"), "last_purchase": F.col("invoice_date")}
    )


CUSTOMER_TOTALS = InvoiceTotals(
    ("customer_id",),
    _purchase_facts,
    "frequency",
    sums=("monetary",),
    maxima=("last_purchase",),
)


def with_recency(totals: DataFrame, anchor: date | None = None) -> DataFrame:
    """Add calendar days from the last purchase to ``anchor`` (default: latest purchase overall)."""
    if anchor is None:
        return totals.withColumn("recency", days_before_latest(totals, "last_purchase"))
    return totals.withColumn(
        "recency", F.datediff(timestamp_ntz_literal(anchor), "last_purchase")
    )


def totals_as_of(purchases: DataFrame, anchor: date | None) -> DataFrame:
    """Compute customer totals through the ``anchor`` date, including purchases with a null date."""
    if anchor is not None:
        next_day = timestamp_ntz_literal(date.fromordinal(anchor.toordinal() + 1))
        purchases = purchases.where(
            F.isnull("invoice_date") | (F.col("invoice_date") < next_day)
        )
    return CUSTOMER_TOTALS.of(purchases)


def rfm_metrics(purchases: DataFrame, anchor: date | None = None) -> DataFrame:
    """Compute each customer's exact, unscored RFM metrics as of the ``anchor`` date."""
    totals = materialize(totals_as_of(purchases, anchor), "customer-totals")
    return with_recency(totals, anchor).select("customer_id", *METRICS)


def with_scores(
    totals: DataFrame,
    rules: Sequence[SegmentRule] = STANDARD_RULES,
    snapshot_column: str | None = None,
) -> DataFrame:
    """Add the three scores, the combined RFM code and the segment to customer totals.

    Scores are rank-based quintiles, not value thresholds, so tied values can get different scores.
    If given, ``snapshot_column`` holds snapshot numbers, and each snapshot is scored independently.
    """
    totals_with_day = totals.withColumn("last_day", F.to_date("last_purchase"))
    return (
        with_ntiles(totals_with_day, _SCORE_SORT_KEYS, TOP_SCORE, snapshot_column)
        .withColumns({score: TOP_SCORE + 1 - F.col(score) for score in SCORES})
        .withColumns({"rfm_score": rfm_code(), "segment": segment_name(rules)})
        .drop("last_day")
    )


def rfm_from_totals(
    totals: DataFrame,
    anchor: date | None = None,
    rules: Sequence[SegmentRule] = STANDARD_RULES,
) -> DataFrame:
    """Build the Gold customer table from exact customer totals."""
    return cast_decimals_to_double(
        with_recency(with_scores(totals, rules), anchor).select(*RFM_COLUMNS)
    )


def customer_rfm(
    purchases: DataFrame,
    anchor: date | None = None,
    rules: Sequence[SegmentRule] = STANDARD_RULES,
) -> DataFrame:
    """Build the Gold table of customer metrics, scores and segments as of ``anchor``."""
    return rfm_from_totals(totals_as_of(purchases, anchor), anchor, rules)


def score_by_thresholds(
    metrics: DataFrame, rules: Sequence[SegmentRule] = STANDARD_RULES
) -> DataFrame:
    """Score materialized metrics against approximate quintile thresholds instead of by rank.

    Customer rows are not sorted or shuffled, and equal values always get equal scores: a customer
    loses one point for each threshold that is strictly better than their own value.
    """
    ranking_exprs = {
        "r_score": F.coalesce(F.col("recency").cast("double"), F.lit(float("inf"))),
        "f_score": -F.col("frequency").cast("double"),
        "m_score": -F.col("monetary").cast("double"),
    }
    percentiles = [step / TOP_SCORE for step in range(1, TOP_SCORE)]
    thresholds = metrics.agg(
        *(
            F.percentile_approx(value, percentiles, THRESHOLD_ACCURACY).alias(score)
            for score, value in ranking_exprs.items()
        )
    ).first()
    scores = {
        score: F.lit(TOP_SCORE)
        - sum((value > threshold).cast("int") for threshold in thresholds[score] or ())
        for score, value in ranking_exprs.items()
    }
    return cast_decimals_to_double(
        metrics.withColumns(scores).withColumn("segment", segment_name(rules))
    )
