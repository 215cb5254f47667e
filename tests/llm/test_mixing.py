import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows
from tillhouse.llm.mixing import fit_mixture

LANGUAGES = ["en"] * 5 + ["de"] * 2 + ["fr"] * 2 + ["es"]
MONOLINGUAL_ROWS = [
    (n, generate_text(n, 40 + n % 90, LANGUAGES[n % 10]), LANGUAGES[n % 10])
    for n in range(3000)
]
BILINGUAL_ROW = (5000, generate_text(1, 300, "en") + generate_text(2, 300, "fr"))


def create_examples_df(spark, rows):
    return create_df(spark, rows, "doc_id bigint, domain string")


@pytest.fixture(scope="module")
def known(spark):
    return create_examples_df(
        spark,
        [
            *((n, lang) for n, _, lang in MONOLINGUAL_ROWS[:400]),
            (401, None),
            (None, "en"),
        ],
    )


def test_sample_matches_target_weights_by_true_domain(spark, known):
    docs = with_conflicting_columns(
        create_documents_df(spark, [*MONOLINGUAL_ROWS, BILINGUAL_ROW])
    )
    mixture = fit_mixture(docs, known, {"en": 2, "de": 3, "fr": 5, "unseen": 4})
    rows = mixture.rates.collect()
    rates = mixture.rates.toPandas().set_index("doc_id")
    budget = rates.tokens.sum()
    shares = {"en": 0.2, "de": 0.3, "fr": 0.5, "es": 0.0}
    for lang, share in shares.items():
        expected = sum(
            row.rate * row.tokens * dict(row.posterior)[lang] for row in rows
        )
        assert mixture.target_tokens[lang] == pytest.approx(share * budget)
        assert mixture.expected_tokens[lang] == pytest.approx(expected)
        assert expected == pytest.approx(share * budget, abs=0.002 * budget)
        domain_rates = rates.loc[
            [n for n, _, true_lang in MONOLINGUAL_ROWS if true_lang == lang]
        ]
        assert sum(domain_rates.copies * domain_rates.tokens) == pytest.approx(
            share * budget, abs=0.02 * budget
        )
    assert rates.rate.between(0, 4).all()
    assert rates.rate[0] + 0.1 < rates.rate[5000] < rates.rate[7] - 0.1

    sample = mixture.sample(docs)
    assert sample.columns == docs.columns
    assert dict(collect_sorted_rows(sample.groupBy("doc_id").count())) == dict(
        rates.copies[rates.copies > 0]
    )


def test_scarcest_domain_limits_token_budget_without_upsampling(spark, known):
    mixture = fit_mixture(
        create_documents_df(spark, MONOLINGUAL_ROWS),
        known,
        {"en": 1, "es": 1},
        max_rate=1.0,
    )
    mean_rates = dict(
        collect_sorted_rows(mixture.rates.groupBy("domain").agg(F.avg("rate")))
    )
    assert mean_rates["es"] > 0.95 and max(mean_rates["de"], mean_rates["fr"]) < 0.01
    assert mixture.expected_tokens["en"] == pytest.approx(
        mixture.expected_tokens["es"], rel=0.01
    )
    assert mixture.rates.agg(F.max("copies")).first()[0] == 1


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_mixture_is_unchanged_without_labelled_examples(spark, rows):
    docs = create_documents_df(spark, rows)
    sample = fit_mixture(docs, create_examples_df(spark, []), {"en": 1}).sample(docs)
    assert collect_sorted_rows(sample) == collect_sorted_rows(
        docs.where("doc_id IS NOT NULL")
    )


def test_rejects_negative_weight(spark, known):
    with pytest.raises(ValueError, match="negative"):
        fit_mixture(create_documents_df(spark, []), known, {"en": -1})
