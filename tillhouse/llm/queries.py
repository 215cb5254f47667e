"""Entry points that run the corpus jobs on a data directory with production settings."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import corpus
from tillhouse.llm.chat_threads import format_threads, link_quotations
from tillhouse.llm.cotraining import classify_quality
from tillhouse.llm.exact_duplicates import exact_duplicate_groups
from tillhouse.llm.html.main_text import extract_main_text, train_extractor
from tillhouse.llm.licenses import scan_licenses
from tillhouse.llm.mixing import Mixture, fit_mixture
from tillhouse.llm.near_duplicates import near_duplicate_clusters
from tillhouse.llm.packing import tokenize_and_chunk, pack_chunks
from tillhouse.llm.personal_data import RULE_KINDS, find_personal_data
from tillhouse.llm.quality_rules import QualityRules, train_line_labeller

# Target share of all training tokens for high-quality text in each language.
DOMAIN_WEIGHTS = {"en": 0.50, "de": 0.19, "fr": 0.19, "es": 0.12}
LOW_QUALITY = "low quality"


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII match count per rule and the spans of all detected PII."""

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("base_spans", lambda span: span["kind"] == kind)
        return F.size(matching_spans).cast("bigint").alias(f"n_{kind}")

    def format_spans(spans_col: str) -> Column:
        entries = F.transform(
            spans_col, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    return find_personal_data(corpus.read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, RULE_KINDS),
        F.sha2(format_spans("base_spans"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
        (F.size("spans") - F.size("base_spans")).cast("bigint").alias("n_discovered"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, excluding navigation, ads and comments."""
    pages = corpus.read_pages(spark, data_dir)
    texts = extract_main_text(pages, train_extractor(pages))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality from text, metadata and both."""
    return classify_quality(
        corpus.read_documents(spark, data_dir), corpus.labels(spark, data_dir)
    )


def chat_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as reply-ordered threads in a chat template, with quotes removed."""
    return format_threads(link_quotations(corpus.read_conversations(spark, data_dir)))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk within packed 2,048-token sequences."""
    return build_packing_plan(corpus.read_documents(spark, data_dir))


def build_packing_plan(docs: DataFrame, with_ids: bool = False) -> DataFrame:
    """Return the packed chunks of ``docs`` with a token id checksum and, optionally, the ids."""
    token_id_cols = ["ids"] if with_ids else []
    chunks = tokenize_and_chunk(docs).withColumn("ids_crc32", F.crc32("ids"))
    metadata_cols = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    packed = pack_chunks(chunks.select(*metadata_cols, *token_id_cols))
    return packed.select(*metadata_cols, "sequence_id", "offset", *token_id_cols)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy retained by exact deduplication, ignoring ASCII case."""
    groups = exact_duplicate_groups(corpus.read_documents(spark, data_dir))
    return groups.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a similarity threshold of 0.8 on five-word shingles."""
    return near_duplicate_clusters(corpus.read_documents(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and repetition counts, boilerplate and keep/drop decision."""
    docs = corpus.read_documents(spark, data_dir)
    return train_quality_rules(docs, corpus.labels(spark, data_dir)).judge(docs)


def train_quality_rules(docs: DataFrame, labels: DataFrame) -> QualityRules:
    """Build the quality rules with a line labeller trained on the labelled subset of ``docs``."""
    return QualityRules(train_line_labeller(docs, labels))


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sampling rates that give each domain its target token share."""
    return build_domain_mixture(
        corpus.read_documents(spark, data_dir), corpus.labels(spark, data_dir)
    ).rates


def build_domain_mixture(
    docs: DataFrame,
    labels: DataFrame,
    weights: Mapping[str, float] = DOMAIN_WEIGHTS,
    max_rate: float = 4.0,
) -> Mixture:
    """Fit a mixture by language, putting text labelled low quality in a zero-weight domain."""
    quality = F.col("quality")
    domain = F.when(quality == 0, LOW_QUALITY).when(quality != 0, F.col("lang"))
    labelled = docs.select("doc_id", "lang").join(
        labels.select("doc_id", quality), "doc_id"
    )
    return fit_mixture(
        docs, labelled.select("doc_id", domain.alias("domain")), weights, max_rate
    )


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license mention positions, matched notices and max containment."""

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return scan_licenses(corpus.read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"),
        F.array_max("phrases.word").alias("last_word"),
        format_labels(F.col("phrases.label")).alias("base_labels"),
        format_labels(F.concat("phrases.label", "matches.label")).alias("labels"),
        F.coalesce(F.array_max("matches.containment"), F.lit(0.0)).alias("score"),
    )
