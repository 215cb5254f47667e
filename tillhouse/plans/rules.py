"""Configurable business rules for a pipeline run."""

import json
from dataclasses import dataclass

from tillhouse.customers.segments import STANDARD_RULES, SegmentRule
from tillhouse.functions.lines import FEE_CODES
from tillhouse.products.exports import RANK_LIMIT
from tillhouse.products.gold import MIN_RELATED, MIN_SOLD


@dataclass(frozen=True)
class Rules:
    """Non-product stock codes, customer segmentation rules and export thresholds."""

    fee_codes: tuple[str, ...] = tuple(FEE_CODES)
    segments: tuple[SegmentRule, ...] = STANDARD_RULES
    rank_limit: int = RANK_LIMIT
    min_sold: int = MIN_SOLD
    min_related: int = MIN_RELATED

    @classmethod
    def from_json(cls, json_text: str) -> "Rules":
        """Return the default rules with overrides from a JSON object keyed by field name.

        A segment is written as ``{"segment": "Lapsed", "r": [1, 2]}``.
        """
        overrides = json.loads(json_text)
        if "fee_codes" in overrides:
            overrides["fee_codes"] = tuple(overrides["fee_codes"])
        if "segments" in overrides:
            overrides["segments"] = tuple(
                SegmentRule(
                    rule.pop("segment"), **{score: tuple(rule[score]) for score in rule}
                )
                for rule in overrides["segments"]
            )
        return cls(**overrides)
