import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_labelled_rows,
    labels,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tillhouse.llm import corpus
from tillhouse.llm.cotraining import classify_quality, cotrain, build_view_profiles


def test_held_out_scores_are_accurate_and_calibrated(spark, sample_dir):
    docs = corpus.read_documents(spark, sample_dir)
    labels_df = corpus.labels(spark, sample_dir)
    scores = classify_quality(docs, labels_df.where("doc_id % 3 > 0"))
    held_out = scores.join(labels_df.where("doc_id % 3 = 0"), "doc_id").toPandas()
    assert scores.count() == docs.count()
    assert (held_out.kept == held_out.quality).mean() > 0.95
    assert held_out.score.mean() == pytest.approx(held_out.quality.mean(), abs=0.04)
    for score_col in ("content_score", "metadata_score"):
        assert ((held_out[score_col] > 0.5) == held_out.quality).mean() > 0.9


def test_pseudo_labels_improve_weak_view_when_labels_are_scarce(spark):
    labelled_rows = generate_labelled_rows(1000)
    profiles = build_view_profiles(
        create_documents_df(spark, [row[:2] for row in labelled_rows])
    )
    seed_labels = labels(
        spark, [(doc_id, quality) for doc_id, _, quality in labelled_rows[:100]]
    )

    def count_errors(rounds: int) -> int:
        classifier = cotrain(profiles, seed_labels, rounds=rounds, per_round=400)
        assert classifier.n_pseudo_labels == 2 * 400 * rounds
        scores = classifier.score(profiles).orderBy("doc_id").toPandas()
        return np.sum(
            (scores.metadata_score > 0.5) != [quality for *_, quality in labelled_rows]
        )

    assert count_errors(rounds=2) < count_errors(rounds=0)


def test_scoring_handles_edge_case_rows_and_labels(spark):
    docs = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    labels_df = labels(
        spark, [(9001, 0), (9005, 1), (9005, 0), (9004, None), (None, 1), (1, 1)]
    )
    scores = collect_sorted_rows(
        classify_quality(docs, labels_df, rounds=1).select("doc_id", "score")
    )
    assert [doc_id for doc_id, _ in scores] == [9001, 9002, 9003, 9004, 9005, 9005]
    assert all(0 < score < 1 for _, score in scores)


@pytest.mark.parametrize("rows", [[], [(1, "text")]])
def test_scores_default_to_one_half_without_labels(spark, rows):
    scores = classify_quality(
        create_documents_df(spark, rows), labels(spark, []), rounds=1
    )
    assert collect_sorted_rows(scores) == [(1, 0.5, 0.5, 0.5, True)][: len(rows)]
