"""License notice detection with an exact set-similarity join, using only DataFrame operations.

A block of text matches a template when it contains enough of the template's distinct words. The
join follows PPJoin (Xiao et al., 2008). Words are ordered by ascending corpus frequency. Prefix
filtering pairs a block with a template only if it contains one of the template's rarest words.
Candidate pairs must then pass length and positional filters before their overlap is verified.
"""

import json
import math
import re
import string
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import select_texts
from tillhouse.llm.expressions import let, lower_ascii
from tillhouse.llm.license_notices import PHRASES, TEMPLATES
from tillhouse.operators.joins import Lookup
from tillhouse.sources.scratch import materialize

# Matches runs of a-z, digits and non-ASCII characters. Expects lowercased text.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Split only after a sentence-ending line or before a blank one, so wrapped lines stay in one block.
_BLOCK_END = r"\n(?:(?<=[.!?]\n|[.!?][ \r]\n)|[ \t\r#*/;-]*+\n)"

_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_POSTINGS_TYPE = """
    array<struct<token: int, template: int, label: string, wanted: array<int>, needed: int>>
"""
_MATCHES_TYPE = (
    "array<struct<block: int, template: int, label: string, containment: double>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.9,
) -> DataFrame:
    """Scan each (``doc_id``, ``text``) row for license phrases and notice templates.

    Returns ``doc_id``, ``n_words``, ``phrases`` and ``matches``. ``phrases`` holds the zero-based
    ``word`` position and ``label`` of each phrase occurrence. ``matches`` holds the ``block`` index,
    ``template`` index, ``label`` and ``containment`` of each match. Containment is the fraction of
    the template's distinct words found in the block, and must be at least ``threshold``.

    Null or empty texts have no words. Duplicate rows are preserved; rows with a null id are dropped.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    vocabulary = sorted({word for _, text in templates for word in _words(text)})
    scanned = materialize(
        _scan_texts(select_texts(docs), vocabulary, phrases), "license-words"
    )
    blocks = scanned.select("row", F.posexplode("found.blocks").alias("block", "words"))
    matches = _containment_join(
        blocks, templates, _rank_words_by_frequency(blocks, vocabulary), threshold
    )
    match = F.struct("block", "template", "label", "containment")
    matches_by_row = matches.groupBy("row").agg(
        F.sort_array(F.collect_set(match)).alias("matches")
    )
    return scanned.join(
        Lookup.store(matches_by_row, "license-matches").hinted(), "row", "left"
    ).select(
        "doc_id",
        "found.n_words",
        "found.phrases",
        F.coalesce("matches", F.array().cast(_MATCHES_TYPE)).alias("matches"),
    )


def _words(text: str) -> list[str]:
    return re.findall(WORD, text.translate(_LOWER_ASCII))


def _scan_texts(
    texts: DataFrame, vocabulary: list[str], phrases: Mapping[str, str]
) -> DataFrame:
    """Scan each text once for its word count, phrase matches and template words per block."""

    def filter_to_vocabulary(words: Column) -> Column:
        return F.array_distinct(F.filter(words, lambda word: word.isin(vocabulary)))

    def build_result(text: Column, blocks: Column) -> Column:
        words = F.flatten(blocks)
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            _find_phrase_positions(text, words, phrases).alias("phrases"),
            F.transform(blocks, filter_to_vocabulary).alias("blocks"),
        )

    def scan_text(text: Column) -> Column:
        blocks = F.split(text, _BLOCK_END)
        words = F.transform(
            blocks, lambda block: F.regexp_extract_all(block, F.lit(WORD), 0)
        )
        return let(words, lambda block_words: build_result(text, block_words))

    row_id = F.monotonically_increasing_id().alias("row")
    return texts.select(
        row_id, "doc_id", let(lower_ascii(F.col("text")), scan_text).alias("found")
    )


def _find_phrase_positions(
    text: Column, words: Column, phrases: Mapping[str, str]
) -> Column:
    no_matches = F.array().cast("array<struct<word: bigint, label: string>>")

    def find_phrase(phrase: list[str], label: str) -> Column:
        def scan_words(all_words: Column) -> Column:
            def match_at(word: Column, index: Column) -> Column:
                is_match = F.slice(all_words, index + 1, len(phrase)) == F.lit(phrase)
                match = F.struct(
                    index.cast("bigint").alias("word"), F.lit(label).alias("label")
                )
                return F.when((word == phrase[0]) & is_match, match)

            return F.array_compact(F.transform(all_words, match_at))

        has_all_words = F.forall(F.lit(phrase), lambda word: F.contains(text, word))
        return F.when(has_all_words, let(words, scan_words)).otherwise(no_matches)

    phrase_matches = (
        find_phrase(_words(phrase), label) for phrase, label in phrases.items()
    )
    return F.sort_array(F.concat(no_matches, *phrase_matches))


def _rank_words_by_frequency(
    blocks: DataFrame, vocabulary: list[str]
) -> dict[str, int]:
    """Rank words by ascending frequency. Collects at most one row per vocabulary word."""
    occurrences = blocks.select(F.explode("words").alias("word"))
    block_counts = dict(occurrences.groupBy("word").count().collect())
    sorted_words = sorted(
        vocabulary, key=lambda word: (block_counts.get(word, 0), word)
    )
    return {word: rank for rank, word in enumerate(sorted_words)}


def _build_prefix_postings(
    templates: Sequence[tuple[str, str]], ranks: dict[str, int], threshold: float
) -> list[dict]:
    """Index each template by its prefix (rarest) tokens. A block with none of them cannot match."""
    postings = []
    for template_id, (label, text) in enumerate(templates):
        tokens = sorted({ranks[word] for word in _words(text)})
        min_overlap = math.ceil(Fraction(str(threshold)) * len(tokens))
        template = {
            "template": template_id,
            "label": label,
            "wanted": tokens,
            "needed": min_overlap,
        }
        postings += [
            {"token": token, **template}
            for token in tokens[: len(tokens) - min_overlap + 1]
        ]
    return postings


def _containment_join(
    blocks: DataFrame,
    templates: Sequence[tuple[str, str]],
    ranks: dict[str, int],
    threshold: float,
) -> DataFrame:
    """Join blocks to the templates they contain. A pair may appear once per shared prefix token."""
    postings = _build_prefix_postings(templates, ranks, threshold)
    words_by_rank = list(ranks)
    inverted_index = blocks.sparkSession.tvf.inline(
        F.from_json(F.lit(json.dumps(postings)), _POSTINGS_TYPE)
    )
    prefix_words = sorted({words_by_rank[posting["token"]] for posting in postings})
    vocabulary = F.lit(words_by_rank).cast("array<string>")
    tokens = F.transform(
        "words", lambda word: (F.array_position(vocabulary, word) - 1).cast("int")
    )
    probes = (
        blocks.where(F.exists("words", lambda word: word.isin(prefix_words)))
        .select("row", "block", F.sort_array(tokens).alias("tokens"))
        .select("*", F.posexplode("tokens").alias("position", "token"))
    )
    length_filter = F.size("tokens") >= F.col("needed")
    positional_filter = F.size("tokens") - F.col("position") >= F.col("needed")
    overlap = F.size(F.array_intersect("tokens", "wanted"))
    return (
        probes.join(F.broadcast(inverted_index), "token")
        .where(length_filter & positional_filter & (overlap >= F.col("needed")))
        .withColumn("containment", overlap / F.size("wanted"))
    )
