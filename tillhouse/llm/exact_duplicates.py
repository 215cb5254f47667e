"""Exact deduplication with skew-resistant salted aggregation, using only DataFrame operations.

Duplicates are aggregated in three stages: per task, per digest and salt, and across salts. Every
stage includes the full content in the grouping key, so hash collisions can never merge different
texts. A text whose digest occurs only once is known to be unique, so most texts skip the
aggregation entirely.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import select_kept_documents, select_texts
from tillhouse.llm.expressions import lower_ascii
from tillhouse.operators.joins import Lookup, join_salted
from tillhouse.sources.scratch import materialize


def sha256(content: Column) -> Column:
    """Return the binary SHA-256 digest of a text's UTF-8 bytes."""
    return F.unhex(F.sha2(content, 256))


def exact_duplicate_groups(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = lower_ascii,
    digest: Callable[[Column], Column] = sha256,
    copies_per_salt: int = 256,
) -> DataFrame:
    """Assign each (``doc_id``, ``text``) row to a duplicate group by its normalised text.

    Returns ``doc_id``, ``keep_id`` (the group's largest id), ``group_size``, ``kept`` and the
    text's ``digest``. Null and empty texts form one group. Duplicate input rows are each counted
    and returned; rows with a null id are dropped.
    """

    def add_digest(texts: DataFrame) -> DataFrame:
        normalised = texts.withColumn("content", normalise(F.col("text"))).drop("text")
        return normalised.withColumn("digest", digest(F.col("content")))

    digests = materialize(add_digest(select_texts(docs)).drop("content"), "digests")
    duplicate_digests = materialize(
        digests.groupBy("digest").count().where("count > 1"), "shared-digests"
    )
    candidate_lookup = Lookup.store(
        join_salted(
            digests, duplicate_digests, ["digest"], key_counts=duplicate_digests
        )
        .groupBy("doc_id")
        .agg(F.ceil(F.max("count") / copies_per_salt).alias("salts")),
        "suspects",
    )
    unique_docs = digests.join(
        candidate_lookup.hinted(), "doc_id", "left_anti"
    ).withColumns({"keep_id": F.col("doc_id"), "group_size": F.lit(1)})
    candidates = add_digest(
        select_texts(docs).join(candidate_lookup.hinted(), "doc_id")
    )
    groups = _aggregate_duplicates(candidates).unionByName(unique_docs)
    is_kept = F.col("doc_id") == F.col("keep_id")
    return groups.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest"
    )


def _aggregate_duplicates(candidates: DataFrame) -> DataFrame:
    """Group rows by content, salting the key to spread large groups across tasks."""
    # Salt by partition id so that map-side aggregation shuffles only one row per text and task.
    salt = (F.spark_partition_id() % F.col("salts")).alias("salt")
    partial_groups = materialize(
        candidates.withColumn("salt", salt)
        .groupBy("digest", "salt", "content")
        .agg(F.collect_list("doc_id").alias("members"))
        .select(
            F.monotonically_increasing_id().alias("part"),
            F.array_max("members").alias("winner"),
            F.size("members").alias("size"),
            "digest",
            "content",
            "members",
        ),
        "salt-winners",
    )
    group_stats = (
        partial_groups.groupBy("digest", "content")
        .agg(
            F.max("winner").alias("keep_id"),
            F.sum("size").alias("group_size"),
            F.collect_list("part").alias("parts"),
        )
        .select(F.explode("parts").alias("part"), "keep_id", "group_size", "digest")
    )
    joined = partial_groups.select("part", "members").join(group_stats, "part")
    return joined.select(
        F.explode("members").alias("doc_id"), "keep_id", "group_size", "digest"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` by normalised text, keeping all columns. Identical rows are kept once."""
    return select_kept_documents(docs, exact_duplicate_groups(docs))
