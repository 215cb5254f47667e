import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    replace_random_words,
    get_id_text_pairs,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tillhouse.llm.bag_minhash import compute_signatures
from tillhouse.llm.near_duplicates import drop_near_duplicates, near_duplicate_clusters
from tillhouse.llm.shingles import ShingleBags, build_shingle_bags, weighted_jaccard
from tillhouse.llm.similarity_links import SimilarityLinker


def count_shingles(text: str) -> Counter:
    words = text.encode().lower().split()
    return Counter(tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1)))


def similarity(left: Counter, right: Counter) -> float:
    smaller, larger = sorted([left, right], key=len)
    overlap = sum(min(weight, larger[shingle]) for shingle, weight in smaller.items())
    return overlap / (left.total() + right.total() - overlap) if overlap else 0.0


def brute_force_clusters(rows: list[tuple[int, str]]) -> list[tuple]:
    bags = {doc_id: count_shingles(text) for doc_id, text in rows}
    roots = {doc_id: doc_id for doc_id in bags}
    for left_id, right_id in combinations(bags, 2):
        if (
            roots[left_id] != roots[right_id]
            and similarity(bags[left_id], bags[right_id]) >= 0.8
        ):
            min_root, max_root = sorted([roots[left_id], roots[right_id]])
            roots = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in roots.items()
            }
    return sorted(
        (doc_id, roots[doc_id], roots[doc_id] == doc_id) for doc_id, _ in rows
    )


def make_bag_pair(weights: np.ndarray, seed: int) -> ShingleBags:
    bag_idx, shingle_idx = np.nonzero(weights)
    hashes = np.random.default_rng(seed).integers(
        2**64, size=weights.shape[1], dtype=np.uint64
    )
    return ShingleBags(bag_idx, hashes[shingle_idx], weights[bag_idx, shingle_idx], 2)


@pytest.mark.parametrize("largest_weight", [1, 3, 40, 5000])
def test_signature_match_rate_estimates_weighted_jaccard(largest_weight):
    weights = np.random.default_rng(1).integers(largest_weight + 1, size=(2, 12))
    exact = weights.min(0).sum() / weights.max(0).sum()
    estimates = [
        np.equal(*compute_signatures(make_bag_pair(weights, seed), 160)).mean()
        for seed in range(150)
    ]
    expected_std = np.sqrt(exact * (1 - exact) / 160)
    assert np.mean(estimates) == pytest.approx(
        exact, abs=4 * expected_std / np.sqrt(150)
    )
    assert np.std(estimates) == pytest.approx(expected_std, rel=0.25)


def test_signatures_are_independent_of_batching():
    texts = ["", "one", "la " * 700, generate_text(1, 40), generate_text(2, 30_000)]
    batched = compute_signatures(build_shingle_bags(pa.array(texts), 5), 160)
    unbatched = [
        compute_signatures(build_shingle_bags(pa.array([text]), 5), 160)[0]
        for text in texts
    ]
    assert np.isfinite(batched).all() and (batched == unbatched).all()


def test_weighted_jaccard_counts_repeated_shingles():
    rng = random.Random(0)
    left, right = (
        [" ".join(rng.choices("aAb", k=rng.randint(0, 60))) for _ in range(300)]
        for _ in "lr"
    )
    actual = weighted_jaccard(
        build_shingle_bags(pa.array(left), 5), build_shingle_bags(pa.array(right), 5)
    )
    assert actual == pytest.approx(
        [similarity(count_shingles(a), count_shingles(b)) for a, b in zip(left, right)]
    )


def test_clusters_match_brute_force_on_large_buckets_chains_and_edge_cases(
    spark, as_on_a_cluster
):
    base_text = generate_text(1, 150)
    shared_prefix = generate_text(2, 120)
    chain = [generate_text(3, 150)]
    for step in range(25):
        chain.append(replace_random_words(chain[-1], step, 2))
    threshold_case_words = generate_text(4, 44).split()
    texts = [
        *(replace_random_words(base_text, n, 1 + n % 6) for n in range(150)),
        *(f"{shared_prefix} {generate_text(n, 5 + n % 60)}" for n in range(100, 200)),
        *chain,
        *(
            replace_random_words(generate_text(n // 3, 90), n, n % 3)
            for n in range(900, 990)
        ),
        *(" ".join(threshold_case_words[:length]) for length in (44, 36)),
        *(" ".join([generate_text(5, 20)] * n_repeats) for n_repeats in (2, 9, 10)),
        *[base_text] * 20,
        *[
            "Too short",
            "too  short",
            "too short too",
            replace_random_words(LONG_TEXT, 0, 500),
        ],
    ]
    random.Random(0).shuffle(texts)
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    clusters = near_duplicate_clusters(
        with_conflicting_columns(create_documents_df(spark, rows)), tile_size=4
    )
    assert collect_sorted_rows(clusters) == brute_force_clusters(
        get_id_text_pairs(rows)
    )


def test_large_buckets_need_few_comparisons_per_document(spark, monkeypatch):
    pair_counts = []
    original_verify = SimilarityLinker._verified

    def count_and_verify(linker, pairs):
        pair_counts.append(pairs.toDF("one", "other").distinct().count())
        return original_verify(linker, pairs)

    monkeypatch.setattr(SimilarityLinker, "_verified", count_and_verify)
    base_text = generate_text(1, 150)
    shared_prefix = generate_text(2, 100)
    texts = [replace_random_words(base_text, n, 1) for n in range(1500)]
    texts += [f"{shared_prefix} {generate_text(n, 30)}" for n in range(10, 1510)]
    deduplicated_df = drop_near_duplicates(
        create_documents_df(spark, [*enumerate(texts), (0, texts[0])])
    )
    assert collect_sorted_rows(deduplicated_df.select("doc_id")) == [
        (0,),
        *((n,) for n in range(1500, 3000)),
    ]
    assert sum(pair_counts) < 8 * len(texts)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).isEmpty()
