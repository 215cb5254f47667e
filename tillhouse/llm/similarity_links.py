"""Exact clustering of similar texts within candidate groups of any size.

Two texts only need to be compared while they are in different clusters. Each group is first
compared with an anchor, its most representative member, which resolves a group of near-duplicates
in linear time. Members outside the anchor's cluster are then compared with the rest of the group,
in rounds covering a growing number of tiles, until they join that cluster. Comparisons are not
capped: any two members of a group end up in the same cluster or are known to be dissimilar.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import map_slices, to_numpy
from tillhouse.llm.shingles import build_shingle_bags, weighted_jaccard
from tillhouse.operators.components import resolve_roots
from tillhouse.operators.joins import Lookup, join_lookup, join_salted
from tillhouse.sources.scratch import materialize

# Prevents floating-point error from rejecting a pair that is exactly at the threshold.
TOLERANCE_FACTOR = 1 - 1e-12

_TILE_GROWTH = 16
_LINKS_PER_TASK = 1_000_000
_LINK_SCHEMA = "child bigint, parent bigint"


@dataclass(frozen=True)
class SimilarityLinker:
    """Links materialized ``texts`` whose weighted Jaccard similarity is at least ``threshold``."""

    texts: DataFrame
    threshold: float
    shingle_words: int
    tile_size: int

    def roots(self, candidates: DataFrame) -> Lookup:
        """Map each linked text (``child``) to the lowest id in its cluster (``parent``).

        ``candidates`` is a materialized table of ``group``, ``doc_id``, ``size`` (shingle count)
        and ``reach``: an upper bound on the text's overlap in any pair this group must check.
        """
        members, max_tiles = self._members(candidates)
        anchor_pairs = members.where(self._may_link("member", "anchor"))
        roots = _find_connected_components(
            self._verified(anchor_pairs.select("member.doc_id", "anchor.doc_id"))
        )
        next_tile = 0
        while next_tile < max_tiles:
            tiles = range(next_tile, max(next_tile, 1) * _TILE_GROWTH)
            links = self._verified(self._open_pairs(members, roots, tiles))
            if links.n_rows:
                roots = _find_connected_components(links, roots)
            next_tile = tiles.stop
        return roots

    def _needed(self, combined_size: Column) -> Column:
        """Return the minimum overlap for a pair to link, given its combined shingle count."""
        return combined_size * (
            TOLERANCE_FACTOR * self.threshold / (1 + self.threshold)
        )

    def _may_link(self, left_col: str, right_col: str) -> Column:
        combined_size = F.col(f"{left_col}.size") + F.col(f"{right_col}.size")
        return F.least(f"{left_col}.reach", f"{right_col}.reach") >= self._needed(
            combined_size
        )

    def _members(self, candidates: DataFrame) -> tuple[DataFrame, int]:
        """Return the linkable members with their anchors, and the largest group's tile count."""
        size, max_overlap = F.col("size"), F.col("reach")
        member = F.struct("doc_id", size, max_overlap)
        # The smaller text in a linked pair also meets the overlap bound for a text of equal size.
        min_partner_size = F.min(F.when(max_overlap >= self._needed(2 * size), size))
        groups = materialize(
            candidates.groupBy("group")
            .agg(
                F.count("*").alias("count"),
                F.min_by(member, F.struct(-max_overlap / size, "doc_id")).alias(
                    "anchor"
                ),
                min_partner_size.alias("smallest"),
            )
            .where("count > 1 AND smallest IS NOT NULL"),
            "candidate-groups",
        )
        n_tiles = F.ceil((F.col("count") - 2) / self.tile_size)
        members = (
            join_salted(candidates, groups, ["group"], key_counts=groups)
            .where(max_overlap >= self._needed(size + F.col("smallest")))
            .where(F.col("doc_id") != F.col("anchor.doc_id"))
            .select("group", member.alias("member"), "anchor", n_tiles.alias("tiles"))
        )
        return (
            materialize(members, "members"),
            groups.agg(F.max(n_tiles)).first()[0] or 0,
        )

    def _open_pairs(self, members: DataFrame, roots: Lookup, tiles: range) -> DataFrame:
        """Pair members outside their anchor's cluster with other clusters' members in ``tiles``."""
        members = members.where(F.col("tiles") > tiles.start)
        for role in ("member", "anchor"):
            keyed = members.withColumn("child", F.col(f"{role}.doc_id"))
            members = (
                join_lookup(keyed, roots, ["child"], "left")
                .withColumn(f"{role}_class", F.coalesce("parent", "child"))
                .drop("child", "parent")
            )
        members = materialize(members, "classed-members")
        tile_ids = F.sequence(
            F.lit(tiles.start), F.least("tiles", F.lit(tiles.stop)) - 1
        )
        unmatched_members = members.where("member_class != anchor_class").select(
            "group",
            F.explode(tile_ids).alias("tile"),
            F.col("member").alias("outsider"),
            F.col("member_class").alias("outsider_class"),
        )
        tile = F.pmod(F.xxhash64("member.doc_id"), "tiles")
        tiled_members = members.where(tile.between(tiles.start, tiles.stop - 1))
        tiled_members = tiled_members.select(
            "group", tile.alias("tile"), "member", "member_class"
        )
        id_cols = "outsider.doc_id", "member.doc_id"
        return (
            join_salted(unmatched_members, tiled_members, ["group", "tile"])
            .where(F.col("outsider_class") != F.col("member_class"))
            .where(self._may_link("outsider", "member"))
            .select(F.greatest(*id_cols), F.least(*id_cols))
        )

    def _verified(self, pairs: DataFrame) -> Lookup:
        """Return the distinct id pairs whose full texts meet the similarity threshold."""
        distinct_pairs = Lookup.store(
            pairs.toDF("child", "parent").distinct(), "candidate-pairs"
        )
        if not distinct_pairs.n_rows:
            return distinct_pairs
        # Anchors are on the parent side. Join it last to avoid shuffling their text once per pair.
        with_texts = distinct_pairs.rows
        for side in ("child", "parent"):
            counts = materialize(
                distinct_pairs.rows.groupBy(side).count(), "partner-counts"
            )
            texts = self.texts.toDF(side, f"{side}_text")
            with_texts = join_salted(with_texts, texts, [side], key_counts=counts)
        width = self.shingle_words
        min_similarity = TOLERANCE_FACTOR * self.threshold

        def filter_similar_pairs(batch: pa.RecordBatch) -> dict:
            bags = (
                build_shingle_bags(batch[name], width)
                for name in ("child_text", "parent_text")
            )
            is_similar = weighted_jaccard(*bags) >= min_similarity
            return {
                side: to_numpy(batch[side])[is_similar] for side in ("child", "parent")
            }

        return Lookup.store(
            map_slices(with_texts, filter_similar_pairs, _LINK_SCHEMA), "verified-links"
        )


def _find_connected_components(
    links: Lookup, previous_roots: Lookup | None = None
) -> Lookup:
    """Find connected components, contracting links per partition first to save most iterations."""
    all_links = (
        links.rows.unionByName(previous_roots.rows) if previous_roots else links.rows
    )
    n_links = links.n_rows + (previous_roots.n_rows if previous_roots else 0)
    return resolve_roots(
        all_links.coalesce(1 + n_links // _LINKS_PER_TASK).mapInArrow(
            _contract_links, _LINK_SCHEMA
        )
    )


def _contract_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [to_numpy(column) for column in batch.columns]])
        if buffer.shape[1] >= _LINKS_PER_TASK:
            yield _link_to_roots(buffer)
            buffer = buffer[:, :0]
    yield _link_to_roots(buffer)


def _link_to_roots(links: np.ndarray) -> pa.RecordBatch:
    """Link each non-root node directly to the lowest id in its connected component."""
    nodes, endpoints = np.unique(links.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(links.shape)
    root = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(root, endpoints.max(0), endpoints.min(0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
    is_child = root != np.arange(len(nodes))
    return pa.record_batch({"child": nodes[is_child], "parent": nodes[root[is_child]]})
