import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    create_documents_df,
    replace_random_words,
    generate_corrupted_text,
    labels,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tillhouse.sources.scratch import materialize

LANGUAGES = list(SYLLABLES)


def collect_doc_ids(docs) -> list[int]:
    return [doc_id for (doc_id,) in collect_sorted_rows(docs.select("doc_id"))]


def test_each_stage_drops_expected_documents(spark, tmp_path):
    clean_rows = [
        (n, generate_text(n, 400, LANGUAGES[n % 4]), LANGUAGES[n % 4])
        for n in range(200)
    ]
    corrupted_rows = [(n, generate_corrupted_text(n, 120)) for n in range(200, 260)]
    duplicate_rows = [
        (300, clean_rows[0][1].lower()),
        (301, replace_random_words(clean_rows[4][1], 0, 2)),
    ]
    label_rows = [(n, int(n < 200)) for n in range(100, 240)]
    labels(spark, label_rows).write.parquet(f"{tmp_path}/labels.parquet")
    docs = with_conflicting_columns(
        create_documents_df(
            spark, [*clean_rows, *corrupted_rows, *duplicate_rows, *EDGE_CASE_ROWS]
        )
    )
    columns, outputs = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        outputs[name] = docs = materialize(stage(spark, docs, str(tmp_path)), name)

    assert collect_doc_ids(outputs["quality_rules"]) == [
        *range(200),
        300,
        301,
        9004,
        9005,
        9005,
    ]
    assert collect_doc_ids(outputs["exact_dedup"]) == [
        *range(1, 200),
        300,
        301,
        9004,
        9005,
    ]
    assert collect_doc_ids(outputs["near_dedup"]) == [*range(1, 200), 300, 9004, 9005]
    mixed_ids = collect_doc_ids(outputs["mixing"])
    assert len(set(mixed_ids)) == len(mixed_ids) and set(mixed_ids) < set(
        collect_doc_ids(outputs["near_dedup"])
    )
    assert collect_doc_ids(outputs["packing"].where("start = 0")) == mixed_ids


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["empty", "all rejected"])
def test_corpus_without_usable_text_returns_no_sequences(spark, tmp_path, rows):
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    labels(spark, []).write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.isEmpty() and "sequence_id" in packed.columns
