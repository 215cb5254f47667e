"""PII detection with fixed rules and bootstrapped patterns, using only DataFrame operations.

Rules detect email addresses, IP addresses, card numbers and international phone numbers. These
matches, a few unambiguous secrets and any caller-supplied values are used as seeds. Each seed's
context words and word shape become patterns, and trusted patterns find identifiers that no rule
covers, such as a local phone number after "call me at".
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.bootstrapping import bootstrap
from tillhouse.llm.corpus import select_texts
from tillhouse.llm.expressions import let, find_match_spans, total
from tillhouse.operators.joins import Lookup, join_lookup
from tillhouse.sources.scratch import materialize


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    reversed_digits = F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0)
    passes_luhn = total(F.transform(reversed_digits, luhn_term)) % 10 == 0
    return F.length(_extract_digits(value)).between(13, 19) & passes_luhn


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


class DetectionRule(NamedTuple):
    """A rule that labels matches of ``pattern`` as ``kind`` if they pass ``check``."""

    kind: str
    pattern: str
    check: Callable[[Column], Column]


# The lookbehinds and possessive quantifiers do not change what matches. They prevent quadratic
# backtracking and stack overflows on very long runs of letters or digits.
RULES = (
    DetectionRule(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    DetectionRule("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip),
    DetectionRule("card", r"[0-9](?:[ -]?[0-9])++", _is_card),
    DetectionRule("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
)
RULE_KINDS = [rule.kind for rule in RULES]

# Patterns for "secret" seeds: published access key formats and the text preceding a password.
_ACCESS_KEY = r"(?:AKIA|ASIA)[0-9A-Z]{16}|gh[opsu]_[0-9A-Za-z]{36}"
_PASSWORD_PREFIX_PATTERN = r"(?i)\b(?:password|passwd|pwd)[\"']? ?[=:] ?[\"']?\z"

# Other candidate identifiers: digit groups and any token that contains a digit.
_DIGIT_GROUPS_PATTERN = r"(?<![\p{L}\p{N}_./-])\(?[0-9]++(?:[ ().-]{1,2}+[0-9]++)++"
_ALPHANUMERIC_ID_PATTERN = (
    r"(?<![\p{L}\p{N}_./+-])(?=[A-Za-z_./+-]*+[0-9])[A-Za-z0-9_./+-]*[A-Za-z0-9]"
)
_CANDIDATE_PATTERN = "|".join(
    [
        RULES[0].pattern,
        RULES[3].pattern,
        _DIGIT_GROUPS_PATTERN,
        _ALPHANUMERIC_ID_PATTERN,
        _ACCESS_KEY,
    ]
)
_CANDIDATE_LENGTH_RANGE = 6, 256
_CONTEXT_CHARS = 48

# A text that does not match this cannot contain a rule match or a candidate mention.
_PREFILTER_PATTERN = "[0-9@_]|A[KS]IA"


def find_personal_data(
    docs: DataFrame, seeds: DataFrame | None = None, **bootstrap_kwargs: float
) -> DataFrame:
    """Return the rule-based ``base_spans`` and all ``spans`` for each row (``doc_id``, ``text``).

    A span is a struct of ``kind``, ``start`` and exclusive ``end`` in code points. Spans are sorted
    by kind (rule kinds first, others by name) and then by start. Each rule takes its leftmost
    non-overlapping matches and drops those that fail its check, so different kinds may overlap;
    discovered spans never overlap another span. ``seeds`` (``value``, ``kind``) adds known
    identifiers of any kind. ``bootstrap_kwargs`` are passed to
    :func:`~tillhouse.llm.bootstrapping.bootstrap`.

    Null or empty texts have no spans. Duplicate rows are kept. Rows with a null id are dropped.
    """
    scanned = materialize(_extract_text_features(select_texts(docs)), "mentions")
    mentions = scanned.select("row", F.inline("found.mentions"))
    all_seeds = mentions.select("instance", F.col("seed").alias("kind")).dropna()
    if seeds is not None:
        user_seeds = seeds.select("value", "kind").dropna()
        all_seeds = all_seeds.union(user_seeds.select(F.xxhash64("value"), "kind"))
    edges = mentions.select("instance", F.explode("patterns").alias("pattern"))
    instances = bootstrap(edges, all_seeds, **bootstrap_kwargs).instances.select(
        "instance", "kind"
    )

    candidates = mentions.where(
        F.col("seed").isNull() | ~F.col("seed").isin(RULE_KINDS)
    )
    discovered = Lookup.store(
        join_lookup(
            candidates.select("row", "instance", "start", "end"),
            instances,
            ["instance"],
        )
        .groupBy("row")
        .agg(F.collect_list(F.struct("kind", "start", "end")).alias("discovered")),
        "discovered-spans",
    )
    base = F.col("found.base")
    added = F.filter(
        "discovered", lambda span: ~F.exists(base, lambda b: _spans_overlap(span, b))
    )
    spans = F.coalesce(_sort_spans(F.concat(base, added)), base)
    return scanned.join(discovered.hinted(), "row", "left").select(
        "doc_id", base.alias("base_spans"), spans.alias("spans")
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text with ``[KIND]``. Overlapping spans get a single placeholder."""

    def redact_span(acc: Column, span: Column) -> Column:
        gap = F.substr(text, acc["end"] + 1, span["start"] - acc["end"])
        segment = F.concat(gap, F.lit("["), F.upper(span["kind"]), F.lit("]"))
        redacted = F.concat(
            acc["done"], F.when(span["start"] >= acc["end"], segment).otherwise("")
        )
        return F.struct(
            redacted.alias("done"), F.greatest(acc["end"], span["end"]).alias("end")
        )

    def append_remainder(acc: Column) -> Column:
        return F.concat(acc["done"], F.substr(text, acc["end"] + 1))

    def sort_key(span: Column) -> Column:
        return F.struct(*(span[name].alias(name) for name in ("start", "end", "kind")))

    initial = F.struct(F.lit("").alias("done"), F.lit(0).cast("bigint").alias("end"))
    return F.aggregate(
        F.sort_array(F.transform(spans, sort_key)),
        initial,
        redact_span,
        append_remainder,
    )


def _extract_text_features(texts: DataFrame) -> DataFrame:
    """Extract each text's rule spans and mentions, with a ``row`` id to distinguish duplicates."""

    def scan(text: Column) -> Column:
        return F.struct(
            _find_base_spans(text).alias("base"),
            _extract_candidates(text).alias("mentions"),
        )

    text = F.when(F.col("text").rlike(_PREFILTER_PATTERN), F.col("text")).otherwise("")
    row_id = F.monotonically_increasing_id()
    return texts.select(row_id.alias("row"), "doc_id", let(text, scan).alias("found"))


def _make_span(kind: str, match: Column) -> Column:
    return F.struct(
        F.lit(kind).alias("kind"), *(match[n].alias(n) for n in ("start", "end"))
    )


def _find_base_spans(text: Column) -> Column:
    def apply_rule(rule: DetectionRule) -> Column:
        valid = F.filter(
            find_match_spans(text, rule.pattern), lambda m: rule.check(m["value"])
        )
        return F.transform(valid, lambda match: _make_span(rule.kind, match))

    return F.concat(*map(apply_rule, RULES))


def _extract_candidates(text: Column) -> Column:
    """Extract candidate identifiers with their offsets, value hash, any seed kind, and patterns."""
    matches = F.filter(
        find_match_spans(text, _CANDIDATE_PATTERN, _CONTEXT_CHARS),
        lambda match: F.length(match["value"]).between(*_CANDIDATE_LENGTH_RANGE),
    )
    return F.transform(
        matches,
        lambda match: F.struct(
            match["start"].alias("start"),
            match["end"].alias("end"),
            F.xxhash64(match["value"]).alias("instance"),
            _seed_kind(match["value"], match["before"]).alias("seed"),
            _extract_patterns(match["value"], match["before"], match["after"]).alias(
                "patterns"
            ),
        ),
    )


def _is_full_match(value: Column, pattern: str) -> Column:
    return value.rlike(rf"\A(?:{pattern})\z")


def _seed_kind(value: Column, before: Column) -> Column:
    rule_kinds = (
        F.when(_is_full_match(value, r.pattern) & r.check(value), r.kind) for r in RULES
    )
    is_secret = _is_full_match(value, _ACCESS_KEY) | before.rlike(
        _PASSWORD_PREFIX_PATTERN
    )
    return F.coalesce(*rule_kinds, F.when(is_secret, "secret"))


def _extract_patterns(value: Column, before: Column, after: Column) -> Column:
    """Build patterns from a value's previous word, previous two words, adjacent words and shape."""

    def extract_words(context: Column, pattern: str) -> Column:
        matched = F.regexp_substr(F.lower(context), F.lit(pattern))
        return F.regexp_replace(matched, r"\s+", " ")

    word = r"\p{L}++"
    sep = r"[^\p{L}\p{N}\n]*+"
    placeholder = F.lit("<>")
    previous_word = extract_words(before, rf"{word}{sep}\z")
    # A value matching a rule's pattern is already covered by its check, so the shape adds nothing.
    use_shape = ~_is_full_match(value, "|".join(rule.pattern for rule in RULES))
    return F.array_compact(
        F.array(
            F.concat(previous_word, placeholder),
            F.concat(extract_words(before, rf"{word}{sep}{word}{sep}\z"), placeholder),
            F.concat(
                previous_word, placeholder, extract_words(after, rf"\A{sep}{word}")
            ),
            F.when(use_shape, F.concat(F.lit("<"), _word_shape(value), F.lit(">"))),
        )
    )


def _word_shape(value: Column) -> Column:
    """Return the word shape, e.g. ``A-9999`` for ``EMP-2041``. Long hex strings share one shape."""
    shape = value
    for pattern, replacement in (("[A-Z]+", "A"), ("[a-z]+", "a"), ("[0-9]", "9")):
        shape = F.regexp_replace(shape, pattern, replacement)
    return F.when(_is_full_match(value, "[0-9a-f]{16,}"), "hexadecimal").otherwise(
        shape
    )


def _spans_overlap(left: Column, right: Column) -> Column:
    return (left["start"] < right["end"]) & (right["start"] < left["end"])


def _sort_spans(spans: Column) -> Column:
    def add_sort_key(span: Column) -> Column:
        rank = F.array_position(F.lit(RULE_KINDS), span["kind"])
        return F.struct(
            (rank == 0).alias("unruled"), rank.alias("rank"), span.alias("span")
        )

    return F.sort_array(F.transform(spans, add_sort_key))["span"]
