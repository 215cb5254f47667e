"""Point-in-time snapshots of customer segments.

All snapshots come from one pass over the purchases and are scored in one sort, instead of one
full build per snapshot.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.customers.rfm import CUSTOMER_TOTALS, with_scores
from tillhouse.customers.segments import STANDARD_RULES, SegmentRule
from tillhouse.functions.money import cast_decimals_to_double
from tillhouse.functions.periods import (
    month_number,
    split_month_number,
    timestamp_ntz_literal,
)
from tillhouse.sources.scratch import materialize

NOT_SCORED = "Not Scored"


def totals_by_snapshot(purchases: DataFrame, first_snapshot: Column) -> DataFrame:
    """Compute cumulative customer totals at every ``snapshot``.

    ``first_snapshot`` is the number of the earliest snapshot that includes each purchase.
    An invoice counts from the first snapshot that contains any of its lines. Both windows run over
    rows pre-aggregated by snapshot, so the number of snapshots bounds their partition size.
    """
    measures = CUSTOMER_TOTALS.merged_measures()
    first_invoice_snapshot = F.min("snapshot").over(
        Window.partitionBy("customer_id", "invoice")
    )
    increments = (
        CUSTOMER_TOTALS.facts(purchases)
        .groupBy("customer_id", "invoice", first_snapshot.alias("snapshot"))
        .agg(*measures)
        .withColumn(
            "new_invoice",
            F.when(F.col("snapshot") == first_invoice_snapshot, F.col("invoice")),
        )
        .groupBy("customer_id", "snapshot")
        .agg(*measures, F.count("new_invoice").alias("frequency"))
    )
    cumulative_window = Window.partitionBy("customer_id").orderBy("snapshot")
    running_totals = materialize(
        increments.select(
            "customer_id",
            F.col("snapshot").alias("valid_from"),
            F.lead("snapshot").over(cumulative_window).alias("valid_until"),
            F.max("last_purchase").over(cumulative_window).alias("last_purchase"),
            F.sum("frequency").over(cumulative_window).alias("frequency"),
            F.sum("monetary").over(cumulative_window).alias("monetary"),
        ),
        "customer-steps",
    )
    snapshot = F.col("snapshot")
    is_superseded = F.coalesce(snapshot >= F.col("valid_until"), F.lit(False))
    return (
        running_totals.withColumn(
            "snapshots", running_totals.agg(F.collect_set("valid_from")).scalar()
        )
        .withColumn("snapshot", F.explode("snapshots"))
        .where((snapshot >= F.col("valid_from")) & ~is_superseded)
        .drop("snapshots", "valid_from", "valid_until")
    )


def segment_migration(
    purchases: DataFrame, since: date, rules: Sequence[SegmentRule] = STANDARD_RULES
) -> DataFrame:
    """Count customers by their segment just before ``since`` and their current segment."""
    previous_snapshot, current_snapshot = 0, 1
    first_snapshot = F.when(
        F.col("invoice_date") < timestamp_ntz_literal(since), previous_snapshot
    ).otherwise(current_snapshot)
    scored = with_scores(
        totals_by_snapshot(purchases, first_snapshot), rules, "snapshot"
    )
    previous_segment = F.max(
        F.when(F.col("snapshot") == previous_snapshot, F.col("segment"))
    )
    return (
        scored.groupBy("customer_id")
        .agg(
            F.coalesce(previous_segment, F.lit(NOT_SCORED)).alias("from_segment"),
            F.max_by("segment", "snapshot").alias("to_segment"),
        )
        .groupBy("from_segment", "to_segment")
        .agg(F.count("*").alias("customers"))
    )


def segment_history(
    purchases: DataFrame, rules: Sequence[SegmentRule] = STANDARD_RULES
) -> DataFrame:
    """Return each segment's month-end size and lifetime spend for every month with a purchase."""
    dated_purchases = purchases.where(F.col("invoice_date").isNotNull())
    return cast_decimals_to_double(
        with_scores(
            totals_by_snapshot(dated_purchases, month_number()), rules, "snapshot"
        )
        .groupBy(*split_month_number(F.col("snapshot")), "segment")
        .agg(F.count("*").alias("customers"), F.sum("monetary").alias("total_monetary"))
    )
