import random
import re

import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    get_id_text_pairs,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tillhouse.llm import queries
from tillhouse.llm.license_notices import PHRASES
from tillhouse.llm.licenses import scan_licenses


def split_words(text: str) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_containment_join_matches_brute_force(spark, threshold):
    rng = random.Random(0)
    vocabulary = [f"w{n}" for n in range(25)]

    def sample_words(max_words: int) -> list[str]:
        return rng.choices(vocabulary, range(25, 0, -1), k=rng.randint(1, max_words))

    templates = [(f"t{n}", " ".join(sample_words(12))) for n in range(15)]
    texts = [[sample_words(30) for _ in range(rng.randint(1, 5))] for _ in range(200)]
    docs = create_documents_df(
        spark, enumerate(".\n".join(map(" ".join, blocks)) for blocks in texts)
    )
    result_df = scan_licenses(docs, templates, threshold=threshold)
    containment_scores = [
        (
            doc_id,
            block_idx,
            template_idx,
            label,
            len({*text.split()} & {*block_words}) / len({*text.split()}),
        )
        for doc_id, blocks in enumerate(texts)
        for block_idx, block_words in enumerate(blocks)
        for template_idx, (label, text) in enumerate(templates)
    ]
    expected = [match for match in containment_scores if match[-1] >= threshold]
    assert (
        expected
        and collect_sorted_rows(result_df.selectExpr("doc_id", "inline(matches)"))
        == expected
    )


def test_word_counts_and_phrases_match_brute_force(spark, as_on_a_cluster):
    rng = random.Random(0)
    fragments = [
        *"CC cc BY by MIT Apache License license É K".split(),
        "GNU General\nPublic",
    ]
    separators = [" ", " ", "-", ".\n", "\n\n", "_", "", "\xa0"]
    texts = [
        "".join(
            rng.choice(fragments) + rng.choice(separators)
            for _ in range(rng.randint(0, 30))
        )
        for _ in range(400)
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    expected = []
    for doc_id, text in get_id_text_pairs(rows):
        words = split_words(text)
        phrase_matches = [
            (position, label)
            for position in range(len(words))
            for phrase, label in PHRASES.items()
            if words[position : position + phrase.count(" ") + 1] == phrase.split()
        ]
        expected.append((doc_id, len(words), phrase_matches))
    result_rows = scan_licenses(
        with_conflicting_columns(create_documents_df(spark, rows))
    ).collect()
    assert (
        sorted((r.doc_id, r.n_words, list(map(tuple, r.phrases))) for r in result_rows)
        == expected
    )


def test_query_labels_wrapped_and_reworded_notices(spark, tmp_path):
    wrapped_notice = """/*
     * Redistribution and use in source and binary forms, with or without
     * modification, are allowed provided that the following conditions are met:
     */"""
    texts = [
        wrapped_notice,
        "Two words.\nLicensed under CC BY-NC 4.0.\nMIT license",
        generate_text(0, 50),
        None,
    ]
    create_documents_df(spark, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_sorted_rows(queries.license_mentions(spark, str(tmp_path))) == [
        (0, 21, 0, None, None, "", "bsd", 18 / 19),
        (1, 11, 2, 4, 9, "cc-by,mit", "cc-by,cc-by-nc,mit", 1.0),
        (2, 50, 0, None, None, "", "", 0.0),
        (3, 0, 0, None, None, "", "", 0.0),
    ]


def test_empty_documents_or_templates_return_no_matches(spark):
    assert scan_licenses(create_documents_df(spark, [])).isEmpty()
    assert collect_sorted_rows(
        scan_licenses(create_documents_df(spark, [(1, "cc by")]), [], {})
    ) == [(1, 2, [], [])]
