"""Build packed training sequences from raw documents: filter, deduplicate, mix and pack.

Each stage takes the Spark session, the output of the previous stage, and the data directory.
All stages except the last preserve the input columns. Null text is treated as empty, so the first
stage drops it, along with rows that have a null ID. The second stage removes duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm import corpus
from tillhouse.llm.exact_duplicates import drop_exact_duplicates
from tillhouse.llm.near_duplicates import drop_near_duplicates
from tillhouse.llm.queries import (
    build_domain_mixture,
    build_packing_plan,
    train_quality_rules,
)
from tillhouse.sources.scratch import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or mostly boilerplate."""
    return train_quality_rules(docs, corpus.labels(spark, sf_dir)).keep(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the highest ID."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample domains that exceed their target weight. Documents are never upsampled."""
    return build_domain_mixture(
        docs, corpus.labels(spark, sf_dir), max_rate=1.0
    ).sample(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences, returning one row per chunk with its token IDs."""
    return build_packing_plan(docs, with_ids=True)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result to shared storage."""
    docs = corpus.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
