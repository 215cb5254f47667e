"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
edge count never grows, and a path of length n converges in roughly log(n) iterations. Each step is
a min with map-side aggregation plus a join, so no node's neighbours are collected in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import Lookup, join_null_safe, join_salted


def find_connected_components(
    memberships_df: DataFrame, node_col: str, tag_col: str
) -> DataFrame:
    """Group nodes that are transitively connected by shared non-null tags.

    Returns ``node_col`` and its ``root``, the minimum node of its component, for every non-root
    node. ``memberships_df`` is read twice and should be materialized.
    """
    tagged_df = memberships_df.select(
        F.col(node_col).alias("child"), F.col(tag_col).alias("tag")
    ).dropna()
    min_node_df = tagged_df.groupBy("tag").agg(F.min("child").alias("parent"))
    edges_df = join_salted(tagged_df, min_node_df, ["tag"]).where(
        F.col("child") != F.col("parent")
    )
    return resolve_roots(edges_df).rows.toDF(node_col, "root")


def resolve_roots(edges_df: DataFrame) -> Lookup:
    """Map each ``child`` to its component's minimum node, given edges to a smaller ``parent``."""
    while True:
        checkpoint = Lookup.store(
            edges_df.select("child", "parent").distinct(), "links"
        )
        if _is_star_forest(checkpoint.rows):
            return checkpoint
        edges_df = _small_star(_large_star(checkpoint.rows))


def _min_parents(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("child").agg(F.min("parent").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Reattach each node's children to that node's minimum parent."""
    grandparents_df = _min_parents(edges_df).withColumnRenamed("child", "parent")
    joined_df = join_salted(edges_df, grandparents_df, ["parent"], "left")
    return joined_df.select(
        "child", F.coalesce("lowest", "parent").alias("parent")
    ).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Keep only each node's minimum parent, and attach its other parents to that one."""
    joined_df = join_null_safe(edges_df, _min_parents(edges_df), ["child"])
    child = F.when(F.col("parent") == F.col("lowest"), F.col("child")).otherwise(
        F.col("parent")
    )
    return joined_df.select(child.alias("child"), F.col("lowest").alias("parent"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every child has exactly one parent and no children of its own."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("parent", "child")).alias("is_child", "node")
    )
    is_unresolved = (F.max("is_child") == 1) & (F.count("*") > 1)
    return (
        endpoints_df.groupBy("node")
        .agg(is_unresolved.alias("unsettled"))
        .where("unsettled")
        .isEmpty()
    )
