"""Tests for chat thread reconstruction. All chat turns are synthetic."""

import random
import textwrap

import pytest

from tests.llm.corpora import LONG_TEXT, generate_text, with_conflicting_columns
from tests.support import create_df, get_physical_plan, collect_sorted_rows
from tillhouse.llm.chat_threads import format_threads, link_quotations
from tillhouse.llm.corpus import CONVERSATIONS_SCHEMA
from tillhouse.llm.quotations import parse_message


@pytest.mark.parametrize(
    ("text", "body", "quotes"),
    [
        (" a > b \n\n", " a > b \n\n", []),
        ("> one\n> two\nYes\n>three\nNo", "Yes\nNo", [(1, "one\ntwo"), (1, "three")]),
        (
            "Hi\nKim wrote:\n> Al wrote:\n> > old\n>> er\n> new",
            "Hi",
            [(2, "old\ner"), (1, "new")],
        ),
        ("```\n>>> 1 + 1\n```\n> quoted", "```\n>>> 1 + 1\n```", [(1, "quoted")]),
        (">", "", []),
    ],
)
def test_quotes_are_parsed_by_level(text, body, quotes):
    assert parse_message(text) == (body, quotes)


def test_splits_interleaved_topics_into_threads(spark):
    turns = [
        ("ann", "Where shall we eat? I am hungry."),
        ("bo", "At the harbour."),
        ("cy", "Ann wrote:\n> i am\n> HUNGRY.\nHave an apple."),
        ("ann", ">> Where shall we eat?\n> At the harbour.\nToo far."),
        ("bo", "> Something from a book.\nThen downtown."),
    ]
    rows = [(1, 10 * n, *turn) for n, turn in enumerate(turns)]
    rows += [(2, 0, "di", "> At the harbour.\nNot from here.")]
    threads = format_threads(
        link_quotations(create_df(spark, rows, CONVERSATIONS_SCHEMA)), "%s: %s|"
    )
    first_thread_text = (
        f"ann: {turns[0][1]}|bo: At the harbour.|ann: Too far.|bo: Then downtown.|"
    )
    assert collect_sorted_rows(threads) == [
        (1, 1, 0, None, [0, 10, 30, 40], 2, first_thread_text),
        (1, 3, 0, 1, [20], 1, "cy: Have an apple.|"),
        (2, 1, 0, None, [0], 0, "di: Not from here.|"),
    ]


def test_recovers_reply_tree_across_blocks_of_large_conversation(
    spark, as_on_a_cluster
):
    rng, rows, expected = random.Random(0), [], []
    for conv_id, length in enumerate([300, *[6] * 50]):
        bodies, parents, threads = {}, {}, {}
        for number in range(1, length + 1):
            bodies[number] = text = generate_text(1000 * conv_id + number, 30)
            parent, quoted = number - 1 or None, []
            if parent and rng.random() < 0.1:
                parent = rng.randint(1, parent)
                quoted = [parent]
                text = f"{textwrap.indent(textwrap.fill(bodies[parent], 40), '> ')}\n{text}"
            is_first_reply = parent and parent not in parents.values()
            threads[number], parents[number] = (
                threads[parent] if is_first_reply else number
            ), parent
            rows.append((conv_id, number, "user", text))
            message_key = conv_id, threads[number], number, number
            expected.append(
                (
                    *message_key,
                    parent,
                    quoted,
                    "user",
                    bodies[number],
                    (number - 1) // 10,
                )
            )
    conversations = create_df(spark, rows, CONVERSATIONS_SCHEMA).repartition(5)
    messages = link_quotations(conversations, max_messages=10, block_size=8)
    assert collect_sorted_rows(messages) == sorted(expected)
    parts = format_threads(messages).collect()
    assert sum(len(part.turns) for part in parts) == len(rows)
    assert max(len(part.turns) for part in parts) == 10


@pytest.mark.parametrize("max_messages", [2, 1024])
def test_orders_edge_case_rows_deterministically(spark, max_messages):
    rows = [(1, None, "a", "last"), (1, 0, None, None), (None, 0, "a", "lost")]
    rows += [(1, 1, "a", LONG_TEXT)] * 2 + [(1, 2, "a", "tie"), (1, 2, "b", "tie")]
    conversations = with_conflicting_columns(
        create_df(spark, rows, CONVERSATIONS_SCHEMA)
    )
    messages = link_quotations(conversations, max_messages)
    assert collect_sorted_rows(
        messages.selectExpr("number", "turn", "role = 'unknown'", "text")
    ) == [
        (1, 0, True, ""),
        (2, 1, False, LONG_TEXT),
        (3, 2, False, "tie"),
        (4, 2, False, "tie"),
        (5, None, False, "last"),
    ]


def test_empty_input_returns_no_threads(spark):
    assert format_threads(
        link_quotations(create_df(spark, [], CONVERSATIONS_SCHEMA))
    ).isEmpty()


def test_formatting_adds_no_shuffle(spark, as_on_a_cluster):
    rows = [(1, 0, "ann", "Tea?"), (1, 1, "bo", "> Tea?\nYes.")]
    messages = link_quotations(create_df(spark, rows, CONVERSATIONS_SCHEMA))
    linked_plan, formatted_plan = (
        get_physical_plan(df) for df in (messages, format_threads(messages))
    )
    assert formatted_plan.count("Exchange") == linked_plan.count("Exchange")
