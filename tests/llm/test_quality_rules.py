import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_labelled_rows,
    get_id_text_pairs,
    generate_corrupted_text,
    labels,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tillhouse.llm.chain_crf import ChainCRF
from tillhouse.llm.quality_rules import sample_line_chunks
from tillhouse.llm.queries import train_quality_rules

LABELLED_ROWS = generate_labelled_rows(500)


@pytest.fixture(scope="module")
def rules(spark):
    docs_df = create_documents_df(
        spark, [*(row[:2] for row in LABELLED_ROWS), *EDGE_CASE_ROWS]
    )
    train_labels = [(doc_id, quality) for doc_id, _, quality in LABELLED_ROWS[:250]]
    return train_quality_rules(
        docs_df,
        labels(spark, [*train_labels, (9001, 1), (9005, 1), (7, None), (None, 0)]),
    )


def brute_force_counts(text: str) -> tuple:
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    n_symbols, n_dup_lines = sum(map(text.count, "#*$%&|<>")), len(lines) - len(
        set(lines)
    )
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        failed,
    )


def path_scores(model: ChainCRF, features: np.ndarray) -> dict[tuple, float]:
    emission_scores = features @ model.emission
    return {
        path: emission_scores[range(len(path)), path].sum()
        + model.transition[path[:-1], path[1:]].sum()
        for path in product(range(len(model.transition)), repeat=len(features))
    }


def test_viterbi_finds_best_path_per_sequence():
    rng = np.random.default_rng(0)
    model = ChainCRF(rng.normal(size=(4, 3)), 2 * rng.normal(size=(3, 3)))
    sequence_ids = np.repeat(np.arange(30), rng.integers(0, 7, 30))
    features = rng.normal(size=(len(sequence_ids), 4))
    states = model.decode(features, sequence_ids)
    for sequence_id in set(sequence_ids):
        scores = path_scores(model, features[sequence_ids == sequence_id])
        assert tuple(states[sequence_ids == sequence_id]) == max(scores, key=scores.get)


def test_crf_fit_recovers_true_parameters():
    rng = np.random.default_rng(0)
    true_model = ChainCRF(np.array([[1.0, -1.0]]), np.array([[0.8, -0.8], [-0.8, 0.8]]))
    features = rng.normal(size=(1500, 4, 1))
    states = []
    for sequence in features:
        paths, scores = zip(*path_scores(true_model, sequence).items())
        states += paths[np.argmax(scores + rng.gumbel(size=len(scores)))]
    sequence_ids = np.repeat(np.arange(1500), 4)
    fitted_model = ChainCRF.fit(
        features.reshape(-1, 1), np.array(states), sequence_ids, n_states=2
    )
    assert np.vstack(fitted_model) == pytest.approx(np.vstack(true_model), abs=0.15)


@pytest.mark.parametrize("max_lines", [6, 7, 40])
def test_line_sample_is_bounded_and_includes_first_and_last_lines(max_lines):
    doc_ids = np.repeat(np.arange(300), np.arange(300))
    sample_mask = sample_line_chunks(doc_ids, max_lines)
    for n_lines in range(1, 300):
        line_indices = np.flatnonzero(sample_mask[doc_ids == n_lines])
        assert (line_indices[0], line_indices[-1]) == (0, n_lines - 1)
        assert min(n_lines, max_lines - 4) <= len(line_indices) <= max_lines


def test_counts_match_brute_force(spark, rules):
    rng, alphabet = random.Random(0), [*"    \n\n\t\r\x0b\x0c\x1c\xa0aab#|é😀"]
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 400))) for _ in range(300)]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    result_df = rules.judge(with_conflicting_columns(create_documents_df(spark, rows)))
    expected = sorted(
        (doc_id, *brute_force_counts(text)) for doc_id, text in get_id_text_pairs(rows)
    )
    assert collect_sorted_rows(result_df.select(result_df.columns[:7])) == expected
    assert result_df.where("kept AND base_failed").isEmpty()


def test_keeps_exactly_the_high_quality_held_out_documents(spark, rules):
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark, [*(row[:2] for row in LABELLED_ROWS[250:]), *EDGE_CASE_ROWS]
        )
    )
    filtered_df = rules.keep(docs_df)
    high_quality_ids = [doc_id for doc_id, _, quality in LABELLED_ROWS[250:] if quality]
    assert filtered_df.columns == docs_df.columns
    assert [
        doc_id for (doc_id,) in collect_sorted_rows(filtered_df.select("doc_id"))
    ] == [*high_quality_ids, 9004, 9005, 9005]


def test_filters_documents_by_content_ratio(spark, rules):
    def build_mixed_text(n_content: int, n_boilerplate: int) -> str:
        content_lines = [generate_text(n, 25) for n in range(n_content)]
        return "\n".join(
            [
                *content_lines,
                "",
                *(
                    generate_corrupted_text(4 * n + 100, 25)
                    for n in range(n_boilerplate)
                ),
            ]
        )

    docs_df = create_documents_df(
        spark, [(1, build_mixed_text(14, 6)), (2, build_mixed_text(8, 12))]
    )
    assert collect_sorted_rows(
        rules.judge(docs_df).select("doc_id", "kept", "boilerplate_lines")
    ) == [
        (1, True, list(range(15, 21))),
        (2, False, list(range(9, 21))),
    ]


def test_keeps_short_document_with_repeated_footer(spark, rules):
    footer = generate_text(1, 12)
    paragraph = generate_text(2, 70).replace("\n", " ")
    docs_df = create_documents_df(spark, [(1, f"{footer}\n{paragraph}\n{footer}")])
    assert rules.judge(docs_df).first().kept


def test_applies_only_base_thresholds_without_labels(spark):
    empty_df = create_documents_df(spark, [])
    untrained_rules = train_quality_rules(empty_df, labels(spark, []))
    assert untrained_rules.judge(empty_df).isEmpty()
    docs_df = create_documents_df(
        spark,
        [(1, generate_corrupted_text(0, 50)), (2, generate_text(0, 49)), (3, None)],
    )
    assert collect_sorted_rows(untrained_rules.keep(docs_df).select("doc_id")) == [(1,)]
