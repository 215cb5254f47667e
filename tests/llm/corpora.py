"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df
from tillhouse.llm.corpus import DOCUMENTS_SCHEMA, LABELS_SCHEMA

SYLLABLES = {
    "en": "th he in er an re on at en nd ti es or ing".split(),
    "de": "sch ein ung ber keit zu ver ge ü ä ach lich pf".split(),
    "fr": "eau é è oi que ment aux eux tre ç elle ier".split(),
    "es": "ción ñ os as ue ado rr ll ez ja co mente".split(),
}

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = """
    kept digest content group size count row rate copies n salt salts quality domain label number
    sequence_id offset start length found tokens child parent thread _salt
""".split()


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    """Generate sentences of synthetic words, with a few sentences per line."""
    rng, words = random.Random(seed), []
    for i in range(n_words):
        word = "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        word = word.capitalize() if i % 9 == 0 else word
        words.append(word + (".\n" if i % 27 == 26 else ". " if i % 9 == 8 else " "))
    return "".join(words).rstrip(". \n") + "."


def generate_corrupted_text(seed: int, n_words: int) -> str:
    """Generate text corrupted in one of four ways, selected by the seed."""
    words = generate_text(seed, n_words).split(" ")
    return [
        " ".join(f"{word}###" for word in words),
        " ".join(f"{word.upper()}!!" for word in words),
        " | ".join(words),
        " ".join(words[:3] * (n_words // 3)),
    ][seed % 4]


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return the text with `n_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, lang) tuples."""
    full_rows = [
        (
            doc_id,
            text,
            *(lang or ["en"]),
            *(["web", len(text)] if text else [None, None]),
        )
        for doc_id, text, *lang in rows
    ]
    return create_df(spark, full_rows, DOCUMENTS_SCHEMA).repartition(partitions)


def labels(spark: SparkSession, quality_rows: Iterable[tuple]) -> DataFrame:
    """Create a labels DataFrame from (doc_id, quality) tuples."""
    return create_df(spark, [(*row, None) for row in quality_rows], LABELS_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def generate_labelled_rows(n_docs: int) -> Sequence[tuple[int, str, int]]:
    """Generate (doc_id, text, quality) tuples in which every fifth text is corrupted."""
    word_counts = [random.Random(n).randint(60, 300) for n in range(n_docs)]
    return [
        (
            (n, generate_corrupted_text(n // 5, n_words), 0)
            if n % 5 == 0
            else (n, generate_text(n, n_words), 1)
        )
        for n, n_words in enumerate(word_counts)
    ]


LONG_TEXT = generate_text(999, 200_000)

# Nulls, empty and whitespace-only texts, a very long text and a duplicate row.
EDGE_CASE_ROWS = [
    (9001, None, None),
    (9002, ""),
    (9003, " \n\t\n"),
    (9004, LONG_TEXT),
    (9005, generate_text(9005, 70)),
    (9005, generate_text(9005, 70)),
    (None, generate_text(9006, 70)),
]


def get_id_text_pairs(rows: Iterable[tuple]) -> list[tuple[int, str]]:
    """Return (doc_id, text) pairs as operators read them: null IDs dropped, null text as empty."""
    return [(doc_id, text or "") for doc_id, text, *_ in rows if doc_id is not None]
