import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_results_equal, collect_sorted_rows, run_sql
from tillhouse.definitions import sql_definition
from tillhouse.llm import queries
from tillhouse.llm.exact_duplicates import (
    drop_exact_duplicates,
    exact_duplicate_groups,
    sha256,
)

SQL = sql_definition("llm/exact_duplicates")
ROWS = [
    *(
        (n, "Many Copies" if n % 3 == 0 else generate_text(n % 170, 12))
        for n in range(300)
    ),
    (400, "many copies"),
    (401, "Émile"),
    (402, "émile"),
    (403, "ÉMILE"),
    (404, LONG_TEXT[:-1] + "!"),
    (405, LONG_TEXT.upper()),
    (405, "another text under the same id"),
    *EDGE_CASE_ROWS,
]


def test_query_matches_reference_sql(spark, sample_dir):
    assert_results_equal(
        queries.exact_duplicates(spark, sample_dir), run_sql(SQL, sample_dir)
    )


@pytest.mark.parametrize("digest", [sha256, lambda text: F.length(text) % 3])
def test_groups_are_exact_even_when_digests_collide(
    spark, as_on_a_cluster, tmp_path, digest
):
    docs = create_documents_df(spark, ROWS, partitions=7)
    groups = exact_duplicate_groups(
        with_conflicting_columns(docs), digest=digest, copies_per_salt=30
    )
    expected = run_sql(SQL, tmp_path, documents=docs.toArrow()).drop_columns(
        "text_sha256"
    )
    assert_results_equal(groups.drop("digest"), expected)


def test_keeps_one_complete_row_per_duplicate_group(spark):
    rows = [(1, "a"), (2, "A"), (3, "b"), (3, "b"), (4, None), (5, ""), (None, "c")]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df.select("doc_id", "text")) == [
        (2, "A"),
        (3, "b"),
        (5, ""),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(create_documents_df(spark, [])).isEmpty()
