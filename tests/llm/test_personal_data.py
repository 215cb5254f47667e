"""Tests for PII detection and redaction. All addresses, numbers, keys and passwords are fake."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    get_id_text_pairs,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows
from tillhouse.llm import corpus, queries
from tillhouse.llm.personal_data import find_personal_data, redact_spans


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    luhn_terms = [
        sum(divmod(digit * (1 + n % 2), 10))
        for n, digit in enumerate(extract_digits(value)[::-1])
    ]
    return 13 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def brute_force_spans(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def collect_detected_values(docs, **options) -> dict[int, list[tuple[str, str]]]:
    rows = find_personal_data(docs, **options).join(docs, "doc_id").collect()
    return {
        row.doc_id: [(s.kind, row.text[s.start : s.end]) for s in row.spans]
        for row in rows
    }


def test_base_spans_match_reference_rules(spark, as_on_a_cluster):
    fragments = [
        *" . -+@_(\né😀a7",
        *[
            "a@b.c",
            "x.y@mail.example.org",
            "10.0.0.255",
            "1.2.3.256",
            "0001.2.3.00000000000004",
        ],
        *[
            "4111 1111 1111 1111",
            "4111-1111-1111-1112",
            "+1 (200) 555-0100",
            "+49 30",
            "9" * 11,
        ],
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(1500)]
    rows = [*enumerate([*texts, "a@b.c_d@e.f", "é 1.1.1.1 " * 3000]), *EDGE_CASE_ROWS]
    result_rows = find_personal_data(
        with_conflicting_columns(create_documents_df(spark, rows))
    ).collect()
    expected = sorted(
        (doc_id, brute_force_spans(text)) for doc_id, text in get_id_text_pairs(rows)
    )
    assert (
        sorted((row.doc_id, list(map(tuple, row.base_spans))) for row in result_rows)
        == expected
    )
    assert all(set(row.base_spans) <= set(row.spans) for row in result_rows)


def test_long_repetitive_text_does_not_hang_or_overflow(spark):
    texts = ["7" * 300_000, "7 " * 150_000, "a" * 300_000 + "@", "a@b" + ".c" * 100_000]
    spans_df = find_personal_data(create_documents_df(spark, enumerate(texts)))
    assert collect_sorted_rows(spans_df.select("doc_id", F.size("spans"))) == [
        (0, 0),
        (1, 0),
        (2, 0),
        (3, 1),
    ]


def test_patterns_discover_identifiers_over_several_rounds(spark):
    texts = [
        f"{generate_text(n, 9)} Call me at +1 200 555 01{n:02} soon." for n in range(40)
    ]
    texts += [
        f"Or call me at 555-02{n:02}. Their hotline: 555-02{n:02}" for n in range(10)
    ]
    texts += ["The hotline: 0800 555 0300", "It cost 1299.99 in 2021-03-04."]
    docs = create_documents_df(spark, enumerate(texts))
    detected = collect_detected_values(docs)
    assert detected[40] == [("phone", "555-0200")] * 2
    assert detected[50] == [("phone", "0800 555 0300")]
    assert detected[51] == collect_detected_values(docs, max_rounds=1)[50] == []


def test_labelled_seeds_bootstrap_new_pii_type_but_duplicates_add_no_evidence(spark):
    texts = [
        f"{generate_text(n, 5)} EMP-{7000 + n} {generate_text(-n, 5)}" for n in range(8)
    ]
    texts += ["Host 10.0.0.1"] * 50 + ["Host build-2041"]
    seeds = [(f"EMP-{7000 + n}", "employee") for n in range(6)] + [
        (None, "x"),
        ("y", None),
    ]
    seeds = create_df(spark, seeds, "value string, kind string")
    detected = collect_detected_values(
        create_documents_df(spark, enumerate(texts)), seeds=seeds
    )
    assert detected[7] == [("employee", "EMP-7007")]
    assert detected[58] == []


def test_redaction_merges_overlapping_spans(spark):
    docs = create_documents_df(
        spark, [(1, "😀 a@b.org, +10.200.55.100."), (2, "Nothing")]
    )
    spans_df = find_personal_data(docs).join(docs, "doc_id")
    redacted_df = spans_df.select("doc_id", redact_spans(F.col("text"), F.col("spans")))
    assert collect_sorted_rows(redacted_df) == [
        (1, "😀 [EMAIL], [PHONE]."),
        (2, "Nothing"),
    ]


def test_query_reports_counts_and_hash_of_base_spans(spark, sample_dir):
    texts = dict(
        collect_sorted_rows(
            corpus.read_documents(spark, sample_dir).select("doc_id", "text")
        )
    )
    report = queries.personal_data(spark, sample_dir).collect()
    assert len(report) == len(texts)
    for row in report:
        spans = brute_force_spans(texts[row.doc_id])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        )
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row.n_discovered or row.spans == serialized_spans


def test_empty_input_returns_no_spans(spark):
    assert find_personal_data(create_documents_df(spark, [])).isEmpty()
