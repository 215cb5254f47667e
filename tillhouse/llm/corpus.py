"""Readers for the corpus tables, and helpers for sampling and filtering rows by id."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import Lookup
from tillhouse.sources.inputs import read_input
from tillhouse.sources.scratch import materialize

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
PAGES_SCHEMA = "page_id bigint, url string, html string"
CONVERSATIONS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read plain-text documents with their language, source and declared length."""
    return read_input(spark, data_dir, "documents", DOCUMENTS_SCHEMA)


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read binary quality and toxicity labels, which cover a subset of the documents."""
    return read_input(spark, data_dir, "labels", LABELS_SCHEMA)


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw web pages."""
    return read_input(spark, data_dir, "pages", PAGES_SCHEMA)


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read chat messages, one per row."""
    return read_input(spark, data_dir, "conversations", CONVERSATIONS_SCHEMA)


def null_to_empty(name: str) -> Column:
    """Replace nulls in the column ``name`` with empty strings."""
    return F.coalesce(F.col(name), F.lit("")).alias(name)


def select_texts(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_columns``; drop null ids and fill null text."""
    valid_docs = docs.where(F.col("doc_id").isNotNull())
    return valid_docs.select(
        F.col("doc_id").cast("bigint"), null_to_empty("text"), *extra_columns
    )


def hash_to_unit_interval(key: str, salt: str) -> Column:
    """Hash the column ``key`` to a value in [0, 1), deterministic across runs and retries."""
    return F.shiftrightunsigned(F.xxhash64(key, F.lit(salt)), 11) / 2**53


def sample_by_key(
    df: DataFrame, key: str, max_rows: int, salt: str = "sample"
) -> DataFrame:
    """Materialize a uniform sample of at most ``max_rows`` rows. Intended for narrow tables."""
    key_hash = hash_to_unit_interval(key, salt)
    candidates = df.where(key_hash * df.count() < 2 * max_rows)
    return materialize(
        candidates.orderBy(key_hash, *df.columns).limit(max_rows), "sample"
    )


def sample_labelled_rows(
    df: DataFrame,
    doc_labels: DataFrame,
    label_column: str,
    max_rows: int,
    salt: str = "sample",
) -> DataFrame:
    """Sample at most ``max_rows`` rows with their non-null ``label_column`` from ``doc_labels``.

    A document with multiple labels gets the minimum. ``max_rows`` also caps the broadcast size.
    """
    sampled_labels = sample_by_key(
        doc_labels.select("doc_id", label_column).dropna(), "doc_id", max_rows, salt
    )
    min_labels = sampled_labels.groupBy("doc_id").agg(
        F.min(label_column).alias(label_column)
    )
    return (
        df.join(F.broadcast(min_labels), "doc_id").orderBy(*df.columns).limit(max_rows)
    )


def select_kept_documents(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return one row of ``docs`` per kept id, given one flag (``doc_id``, ``kept``) per row.

    For duplicate ids, the row whose text sorts first is retained. Most ids are kept and unique, so
    the join uses only dropped or duplicate ids. No text is shuffled if those fit in a broadcast.
    """
    id_stats = keep_flags.groupBy("doc_id").agg(
        F.max("kept").alias("kept"), F.count("*").alias("n")
    )
    dropped_or_duplicate = Lookup.store(
        id_stats.where("NOT kept OR n > 1"), "dropped-or-repeated"
    )
    valid_docs = docs.where(F.col("doc_id").isNotNull())
    unique_docs = valid_docs.join(
        dropped_or_duplicate.select("doc_id").hinted(), "doc_id", "left_anti"
    )
    duplicate_ids = Lookup.store(
        dropped_or_duplicate.rows.where("kept").select("doc_id"), "repeated"
    )
    if not duplicate_ids.n_rows:
        return unique_docs
    deduplicated = (
        valid_docs.join(duplicate_ids.hinted(), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.min_by(F.struct("*"), F.coalesce("text", F.lit(""))).alias("row"))
    )
    return unique_docs.unionByName(deduplicated.select("row.*"))
