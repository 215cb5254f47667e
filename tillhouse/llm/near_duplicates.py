"""Near-duplicate clustering by weighted Jaccard similarity: LSH banding, then exact verification.

Texts whose BagMinHash signatures match in a band share a bucket. An oversized bucket may hold many
near-duplicates, or many different texts with one passage in common. Its members are therefore
regrouped by their rarest shingles (prefix filtering, Xiao et al., 2008), which immediately
separates the different texts and is guaranteed to keep every similar pair together.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.bag_minhash import compute_band_keys, compute_signatures
from tillhouse.llm.batches import map_slices, to_numpy
from tillhouse.llm.corpus import select_kept_documents, select_texts
from tillhouse.llm.exact_duplicates import sha256
from tillhouse.llm.shingles import build_shingle_bags
from tillhouse.llm.similarity_links import TOLERANCE_FACTOR, SimilarityLinker
from tillhouse.operators.joins import Lookup, join_lookup, join_salted
from tillhouse.sources.scratch import materialize


def near_duplicate_clusters(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 32,
    band_rows: int = 5,
    max_bucket_size: int = 8,
    tile_size: int = 256,
) -> DataFrame:
    """Give each row (``doc_id``, ``text``) a ``class_id`` (lowest id in its cluster) and ``kept``.

    A cluster is a connected component of texts whose shingle multisets have a similarity of at
    least ``threshold``. Every edge is verified on the full texts, so false negatives come only from
    banding: with the defaults, 3 per million pairs exactly at the threshold. ``max_bucket_size``
    (the largest bucket that is not regrouped) and ``tile_size`` only affect performance.

    Texts with no words, including nulls, form one cluster. A text shorter than a shingle matches
    only texts with the same words. Rows that share an id are all returned and are linked as one
    document. Rows with a null id are dropped.
    """
    texts = select_texts(docs)
    sketches = materialize(
        _compute_sketches(texts, shingle_words, bands, band_rows), "sketches"
    )
    exact_duplicates = _find_exact_duplicates(sketches)
    originals = sketches.join(
        exact_duplicates.hinted(), ["doc_id", "digest"], "left_anti"
    )
    entries = originals.select("doc_id", "size", F.explode("buckets").alias("group"))
    counts = materialize(
        entries.groupBy("group").count().where("count > 1"), "shared-buckets"
    )
    banded = materialize(
        join_salted(entries, counts, ["group"], key_counts=counts), "banded"
    )

    is_oversized = F.col("count") > max_bucket_size
    candidates = banded.groupBy("doc_id").agg(F.bool_or(is_oversized).alias("crowded"))
    candidates = texts.join(Lookup.store(candidates, "suspects").hinted(), "doc_id")
    candidates = materialize(candidates.distinct(), "suspect-texts")
    small_buckets = banded.where(~is_oversized).selectExpr(
        "group", "doc_id", "size", "size AS reach"
    )
    regrouped = _group_by_prefix_shingles(
        candidates.where("crowded"), threshold, shingle_words
    )
    linker = SimilarityLinker(
        candidates.select("doc_id", "text"), threshold, shingle_words, tile_size
    )
    roots = linker.roots(
        materialize(small_buckets.unionByName(regrouped), "candidates")
    )

    all_docs = sketches.join(exact_duplicates.hinted(), ["doc_id", "digest"], "left")
    all_docs = all_docs.select(
        "doc_id", F.coalesce("original", "doc_id").alias("child")
    )
    class_id = F.coalesce("parent", "child")
    return join_lookup(all_docs, roots, ["child"], "left").select(
        "doc_id",
        class_id.alias("class_id"),
        (class_id == F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster, with all its columns."""
    return select_kept_documents(docs, near_duplicate_clusters(docs, threshold))


def _compute_sketches(
    texts: DataFrame, shingle_words: int, bands: int, band_rows: int
) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> dict:
        bags = build_shingle_bags(batch["text"], shingle_words)
        keys = compute_band_keys(compute_signatures(bags, bands * band_rows), bands)
        buckets = pa.ListArray.from_arrays(
            np.arange(len(keys) + 1) * bands, keys.ravel()
        )
        return {
            "doc_id": batch["doc_id"],
            "digest": batch["digest"],
            "size": bags.sizes(),
            "buckets": buckets,
        }

    schema = "doc_id bigint, digest binary, size bigint, buckets array<bigint>"
    return map_slices(
        texts.withColumn("digest", sha256(F.col("text"))), sketch_batch, schema
    )


def _find_exact_duplicates(sketches: DataFrame) -> Lookup:
    """Map each exact duplicate to the lowest-id ``original`` that represents it in the search."""
    digests = sketches.select("doc_id", "digest")
    groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("original"), F.count("*").alias("count")
    )
    groups = materialize(groups.where("count > 1"), "copied-texts")
    duplicates = join_salted(digests, groups, ["digest"], key_counts=groups).drop(
        "count"
    )
    return Lookup.store(
        duplicates.where("doc_id != original").distinct(), "exact-copies"
    )


def _group_by_prefix_shingles(
    texts: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Group each text by every shingle that could be the rarest it shares with a near-duplicate.

    A text's shared shingles are ranked from most to least frequent. A shingle's rank, ``reach``, is
    an upper bound on the overlap with any text that shares no rarer shingle.
    """

    def explode_shingles(batch: pa.RecordBatch) -> dict:
        bags = build_shingle_bags(batch["text"], shingle_words)
        text_idx, hashes = bags.occurrences()
        doc_id = to_numpy(batch["doc_id"])[text_idx]
        return {
            "group": hashes.view(np.int64),
            "doc_id": doc_id,
            "size": bags.sizes()[text_idx],
        }

    shingles = map_slices(
        texts, explode_shingles, "group bigint, doc_id bigint, size bigint"
    )
    counts = materialize(
        shingles.groupBy("group").count().where("count > 1"), "shared-shingles"
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(F.desc("count"), "group")
    return (
        join_salted(shingles, counts, ["group"], key_counts=counts)
        .select(
            "group",
            "doc_id",
            "size",
            F.row_number().over(frequency_window).alias("reach"),
        )
        .where(F.col("reach") >= F.col("size") * (TOLERANCE_FACTOR * threshold))
    )
