"""Level-wise (Apriori) mining of frequent itemsets of any size (Agrawal and Srikant, 1994).

Baskets are only tested for candidates whose subsets are frequent, so the candidate count bounds
the cost even for a basket containing every item. Counts are pre-aggregated before each shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.baskets import Baskets
from tillhouse.operators.joins import Lookup, join_lookup
from tillhouse.operators.pairs import frequent_pairs
from tillhouse.operators.stacking import union_by_name
from tillhouse.sources.scratch import materialize


def find_frequent_itemsets(baskets: Baskets) -> DataFrame:
    """Return each sorted array of two or more ``items`` whose basket ``count`` meets minimum support.

    There are at most ``lines / min_count`` items. As long as minimum support is a fraction of all
    baskets, that limit does not grow with the data, and it bounds the size of every array here.
    """
    pairs_df = frequent_pairs(baskets).select(F.array("a", "b").alias("items"), "count")
    levels = [materialize(pairs_df, "frequent-sets")]
    large_baskets_df = (
        baskets.large_members()
        .groupBy("basket")
        .agg(F.sort_array(F.collect_list("item")))
    )
    empty_prefix_cols = [
        F.slice("items", 1, 0).alias("items"),
        F.col("items").alias("rest"),
    ]
    singletons_df = _extend_itemsets(
        baskets.small().union(large_baskets_df).select(*empty_prefix_cols)
    )
    occurrences_df = _extend_itemsets(
        _prune_extensions(
            singletons_df, Lookup.store(_group_by_prefix(levels[0]), "candidates")
        )
    )
    while (
        candidates := Lookup.store(_generate_candidates(levels[-1]), "candidates")
    ).n_rows:
        occurrences_df = _extend_itemsets(
            materialize(_prune_extensions(occurrences_df, candidates), "occurrences")
        )
        frequent_df = (
            occurrences_df.groupBy("items")
            .count()
            .where(F.col("count") >= baskets.min_count)
        )
        levels.append(materialize(frequent_df, "frequent-sets"))
    return union_by_name(levels)


def _extend_itemsets(occurrences_df: DataFrame) -> DataFrame:
    """Extend each ``items`` prefix with each of the basket's remaining items in ``rest``."""
    exploded_df = occurrences_df.select(
        "items", "rest", F.posexplode("rest").alias("index", "item")
    )
    return exploded_df.select(
        F.array_append("items", F.col("item")).alias("items"),
        F.slice("rest", F.col("index") + 2, F.size("rest")).alias("rest"),
    )


def _prune_extensions(occurrences_df: DataFrame, candidates: Lookup) -> DataFrame:
    """Filter each occurrence's ``rest`` to the candidate extensions in ``extended_by``."""
    return (
        join_lookup(occurrences_df.where(F.size("rest") > 0), candidates, ["items"])
        .select("items", F.array_intersect("extended_by", "rest").alias("rest"))
        .where(F.size("rest") > 0)
    )


def _slice_itemset(start: int) -> Column:
    return F.slice("items", start, F.size("items") - 1)


def _group_by_prefix(itemsets_df: DataFrame) -> DataFrame:
    """Group itemsets by prefix (all but the last item) and collect their last items."""
    last_items = F.sort_array(F.collect_list(F.element_at("items", -1)))
    return (
        itemsets_df.groupBy(_slice_itemset(1).alias("stem"))
        .agg(last_items.alias("extended_by"))
        .withColumnRenamed("stem", "items")
    )


def _generate_candidates(itemsets_df: DataFrame) -> DataFrame:
    """For each itemset, find the items that are frequent extensions of both its prefix and suffix."""
    prefixes_df = _group_by_prefix(itemsets_df).toDF("head", "after_head")
    suffixes_df = _group_by_prefix(itemsets_df).toDF("tail", "after_tail")
    return (
        itemsets_df.select(
            "items", _slice_itemset(1).alias("head"), _slice_itemset(2).alias("tail")
        )
        .join(prefixes_df, "head")
        .join(suffixes_df, "tail")
        .select(
            "items", F.array_intersect("after_tail", "after_head").alias("extended_by")
        )
        .where(F.size("extended_by") > 0)
    )
