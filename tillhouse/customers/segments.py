"""RFM segmentation rules, defined in code or loaded from a rule table."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.labels import first_matching_label
from tillhouse.operators.joins import Lookup, join_lookup

TOP_SCORE = 5
SCORES = ("r_score", "f_score", "m_score")

_FULL_SCORE_RANGE = (1, TOP_SCORE)


class SegmentRule(NamedTuple):
    """A segment and its inclusive bounds on the recency, frequency and monetary scores."""

    segment: str
    r: tuple[int, int] = _FULL_SCORE_RANGE
    f: tuple[int, int] = _FULL_SCORE_RANGE
    m: tuple[int, int] = _FULL_SCORE_RANGE

    def matches(self) -> Column:
        """Return whether the row's scores are within this rule's bounds."""
        bounds = zip(SCORES, (self.r, self.f, self.m), strict=True)
        predicates = (
            f"{score} BETWEEN {low:d} AND {high:d}" for score, (low, high) in bounds
        )
        return F.expr(" AND ".join(predicates))


# Default segmentation rules, evaluated in order. The first match determines the segment.
STANDARD_RULES = (
    SegmentRule("Champions", r=(5, 5), f=(4, 5), m=(4, 5)),
    SegmentRule("Loyal Customers", r=(4, 5), f=(4, 5)),
    SegmentRule("New Customers", r=(5, 5), f=(1, 2)),
    SegmentRule("At Risk", r=(1, 2), f=(4, 5)),
    SegmentRule("Big Spenders", m=(5, 5)),
)
DEFAULT_SEGMENT = "Others"
VIP_SEGMENT = "Champions"


def rfm_code() -> Column:
    """Concatenate the R, F and M scores into a string such as ``543``."""
    return F.concat(*(F.col(score).cast("string") for score in SCORES))


def segment_name(rules: Sequence[SegmentRule] = STANDARD_RULES) -> Column:
    """Return the segment of the first matching rule, or the default segment."""
    return first_matching_label(
        ((rule.segment, rule.matches()) for rule in rules), DEFAULT_SEGMENT
    )


def apply_rule_table(scores_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Assign each customer a segment for every ``rule_set`` in a rule table.

    The lowest priority value takes precedence, with ties broken by the lowest rule ID. Rules are
    first resolved to one row per rule set and score combination, turning a range join into an
    equi-join.
    """
    customers_df = scores_df.select("customer_id", *SCORES)
    segmented_df = join_lookup(
        customers_df, Lookup.store(_resolve_rules(rules_df), "segment-lookup"), SCORES
    )
    return segmented_df.select("rule_set", "customer_id", *SCORES, "rule_id", "segment")


def collect_rule_set(rules_df: DataFrame, rule_set: str) -> tuple[SegmentRule, ...]:
    """Collect one rule set to the driver, in evaluation order.

    Only rules that take precedence for at least one of the 125 score combinations are collected,
    since the others cannot affect the result.
    """

    def score_bounds(score: str) -> Column:
        min_score, max_score = F.lit(1), F.lit(TOP_SCORE)
        return F.array(
            F.coalesce(f"{score}_min", min_score), F.coalesce(f"{score}_max", max_score)
        )

    rule_set_df = rules_df.where(F.col("rule_set") == rule_set)
    effective_rules_df = rule_set_df.join(
        _resolve_rules(rule_set_df), "rule_id", "left_semi"
    ).orderBy("priority", "rule_id")
    rows = effective_rules_df.select("segment", *map(score_bounds, "rfm")).collect()
    return tuple(SegmentRule(segment, *map(tuple, bounds)) for segment, *bounds in rows)


def _resolve_rules(rules_df: DataFrame) -> DataFrame:
    """Return the ``rule_id`` and ``segment`` for each rule set and score combination."""
    default_rules_df = rules_df.select(
        "rule_set", F.lit(DEFAULT_SEGMENT).alias("segment")
    ).distinct()
    expanded_df = rules_df.unionByName(default_rules_df, allowMissingColumns=True)
    for score in SCORES:
        min_score = F.col(f"{score[0]}_min")
        max_score = F.col(f"{score[0]}_max")
        expanded_df = expanded_df.withColumn(
            score, F.explode(F.sequence(F.lit(1), F.lit(TOP_SCORE)))
        )
        expanded_df = expanded_df.where(
            F.col(score).between(
                F.coalesce(min_score, score), F.coalesce(max_score, score)
            )
        )
    precedence = F.struct(F.col("rule_id").isNull(), "priority", "rule_id", "segment")
    return (
        expanded_df.groupBy("rule_set", *SCORES)
        .agg(F.min(precedence).alias("winner"))
        .select("rule_set", *SCORES, "winner.rule_id", "winner.segment")
    )
