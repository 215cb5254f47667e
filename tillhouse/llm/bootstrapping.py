"""Expand a seed set of instances by pattern-based bootstrapping.

Patterns and instances form a bipartite graph and are scored alternately, as in Snowball
(Agichtein and Gravano, 2000). Uses only joins and aggregations, with hot keys salted.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import Lookup, join_lookup
from tillhouse.sources.scratch import materialize

# Penalty weight of an unknown instance in a pattern's score. An instance of another kind weighs 1.
_UNKNOWN_WEIGHT = 0.25


class BootstrapResult(NamedTuple):
    """Materialized tables of learned instances and patterns.

    ``instances`` has ``instance``, ``kind``, ``confidence`` and the discovery ``round`` (0 for
    seeds). ``patterns`` has every trusted ``pattern`` with its ``kind`` and ``confidence``.
    """

    instances: Lookup
    patterns: Lookup


def bootstrap(
    edges: DataFrame,
    seeds: DataFrame,
    max_rounds: int = 4,
    min_confidence: float = 0.7,
    min_support: int = 3,
) -> BootstrapResult:
    """Propagate kinds from ``seeds`` (``instance``, ``kind``) over instance-pattern ``edges``.

    A pattern is trusted for a kind when at least ``min_support`` of its distinct instances have
    that kind, and their summed confidence over its weighted instance count reaches
    ``min_confidence``. Duplicate texts therefore add no evidence. A new instance inherits the
    confidence of its best pattern, so confidence decays with distance from the seeds. Ties go to
    the kind that sorts last.
    """
    if max_rounds < 1:
        raise ValueError("Bootstrapping takes at least one round")
    edges = materialize(edges.select("instance", "pattern").distinct(), "pattern-graph")
    degrees = materialize(edges.groupBy("pattern").count(), "pattern-degrees")
    scored_seeds = seeds.withColumn("confidence", F.lit(1.0))
    instances = Lookup.store(_select_best_kind(scored_seeds, found_in=0), "instances")
    for round_number in range(1, max_rounds + 1):
        scored = _score_patterns(
            join_lookup(edges, instances, ["instance"]), degrees, min_support
        )
        patterns = Lookup.store(
            scored.where(F.col("confidence") >= min_confidence), "patterns"
        )
        candidates = join_lookup(edges, patterns, ["pattern"], key_counts=degrees)
        new_instances = _select_best_kind(candidates, round_number).join(
            instances.hinted(), "instance", "left_anti"
        )
        previous = instances
        instances = Lookup.store(instances.rows.unionByName(new_instances), "instances")
        if instances.n_rows == previous.n_rows:
            break
    return BootstrapResult(instances, patterns)


def _select_best_kind(candidates: DataFrame, found_in: int) -> DataFrame:
    best = candidates.groupBy("instance").agg(
        F.max(F.struct("confidence", "kind")).alias("best")
    )
    return best.select(
        "instance", "best.kind", "best.confidence", F.lit(found_in).alias("round")
    )


def _score_patterns(
    labelled_edges: DataFrame, degrees: DataFrame, min_support: int
) -> DataFrame:
    best_kinds = (
        labelled_edges.groupBy("pattern", "kind")
        .agg(
            F.round(F.sum("confidence"), 6).alias("evidence"),
            F.count("*").alias("support"),
        )
        .groupBy("pattern")
        .agg(
            F.max(F.struct("evidence", "support", "kind")).alias("best"),
            F.sum("support").alias("known"),
        )
        .where(F.col("best.support") >= min_support)
    )
    # Smooth with a pseudocount of 1 so that low-support patterns cannot reach full confidence.
    weight = F.col("known") + _UNKNOWN_WEIGHT * (F.col("count") - F.col("known")) + 1
    confidence = (F.col("best.evidence") / weight).alias("confidence")
    return best_kinds.join(degrees, "pattern").select(
        "pattern", "best.kind", confidence
    )
