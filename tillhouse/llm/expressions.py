"""String and array column expressions that Spark lacks. All of them run in the JVM."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_PREFIX_SUM_BLOCK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once even if array lambdas reference it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def total(numbers: Column) -> Column:
    """Return the sum of an integer array."""
    return F.aggregate(numbers, F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def prefix_sums(numbers: Column) -> Column:
    """Return an integer array's inclusive prefix sums, using blocks to keep long arrays cheap."""

    def compute_sums(values: Column) -> Column:
        block_starts = F.sequence(
            F.lit(0), F.size(values), F.lit(_PREFIX_SUM_BLOCK_SIZE)
        )
        block_offsets = F.transform(
            block_starts, lambda start: total(F.slice(values, 1, start))
        )

        def prefix_sum_at(offsets: Column, index: Column) -> Column:
            block_prefix = F.slice(
                values,
                index - index % _PREFIX_SUM_BLOCK_SIZE + 1,
                index % _PREFIX_SUM_BLOCK_SIZE + 1,
            )
            return offsets[F.floor(index / _PREFIX_SUM_BLOCK_SIZE)] + total(
                block_prefix
            )

        return let(
            block_offsets,
            lambda offsets: F.transform(values, lambda _, i: prefix_sum_at(offsets, i)),
        )

    return let(numbers, compute_sums)


def find_match_spans(text: Column, pattern: str, context_chars: int = 0) -> Column:
    """Find the leftmost non-overlapping matches of a regex, which must not match the empty string.

    Each match is a struct of its ``value``, its ``start`` and exclusive ``end`` in code points, and
    up to ``context_chars`` characters ``before`` and ``after`` it, truncated at adjacent matches.
    """

    def build_spans(parts: Column) -> Column:
        matches, gaps = parts["values"], parts["gaps"]
        segment_lengths = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return F.transform(
            prefix_sums(segment_lengths),
            lambda end, i: F.struct(
                matches[i].alias("value"),
                (end - F.length(matches[i])).alias("start"),
                end.alias("end"),
                F.right(gaps[i], F.lit(context_chars)).alias("before"),
                F.left(gaps[i + 1], F.lit(context_chars)).alias("after"),
            ),
        )

    matches = F.regexp_extract_all(text, F.lit(pattern), 0)
    return let(
        F.struct(matches.alias("values"), F.split(text, pattern).alias("gaps")),
        build_spans,
    )
