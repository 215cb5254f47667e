"""Separate message bodies from quoted text, and hash both for use as join keys."""

import re
from itertools import groupby
from typing import NamedTuple

import xxhash

_QUOTE_MARKS = re.compile(r" {0,3}(?:>[ \t]*)+")
_ATTRIBUTION = re.compile(r"\b(?:wrote|writes|said|schrieb|a écrit|escribió) ?:\s*$")
_SENTENCE_END = re.compile(r"(?<=[.!?]) ")
_FENCE = "```"


class Message(NamedTuple):
    """A parsed message: its unquoted ``body`` and its ``quotes`` as (nesting level, text) pairs."""

    body: str
    quotes: list[tuple[int, str]]


def parse_message(text: str) -> Message:
    """Split a message into its body and quotes.

    A quote is a block of consecutive lines with the same number of leading ``>`` markers, outside
    code fences. An attribution line such as "Kim wrote:" is dropped when it introduces a quote. If
    there are no quotes, the body is the unchanged text.
    """
    lines: list[tuple[int, str]] = []
    in_code_block = False
    for line in text.split("\n"):
        in_code_block ^= line.lstrip().startswith(_FENCE)
        prefix = None if in_code_block else _QUOTE_MARKS.match(line)
        lines.append(
            (prefix[0].count(">"), line[prefix.end() :]) if prefix else (0, line)
        )
    blocks = [
        (level, "\n".join(line for _, line in block))
        for level, block in groupby(lines, key=lambda line: line[0])
    ]
    if not any(level for level, _ in blocks):
        return Message(text, [])
    passages = []
    for (level, passage), (next_level, _) in zip(blocks, [*blocks[1:], (0, "")]):
        head, _, last_line = passage.rstrip().rpartition("\n")
        has_attribution = next_level > level and _ATTRIBUTION.search(last_line)
        passages.append((level, (head if has_attribution else passage).strip("\r\n")))
    non_blank = [(level, passage) for level, passage in passages if passage.strip()]
    body = "\n".join(passage for level, passage in non_blank if not level)
    return Message(body, [(level, passage) for level, passage in non_blank if level])


def passage_hashes(text: str) -> dict[int, int]:
    """Return a hash-to-length mapping for the full text, each line and each sentence.

    Case and whitespace are normalised. A quote still matches if it has been re-wrapped or includes
    only some of the original lines or sentences.
    """
    lines = [" ".join(line.split()) for line in text.casefold().split("\n")]
    full_text = " ".join(filter(None, lines))
    passages = {full_text, *lines, *_SENTENCE_END.split(full_text)} - {""}
    return {
        xxhash.xxh3_64_intdigest(passage.encode()) >> 1: len(passage)
        for passage in passages
    }
