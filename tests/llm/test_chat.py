"""Test reply trees against a reference traversal and check exact round trips on synthetic turns."""

import random
from fractions import Fraction

import pytest

from duebook.llm.chat import (
    TURN_END,
    TURN_START,
    turns_to_messages,
    build_conversations,
    parse_turns,
    unescape,
)
from tests.llm.support import MULTI_TASK_SETTINGS, with_conflicting_columns
from tests.support import create_df, settings

MESSAGES_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
EDGE_CASE_FRAGMENTS = [
    TURN_START,
    TURN_END,
    "<",
    "|",
    "\\",
    "e",
    "n",
    "\n",
    "\r",
    "<\\|",
    "é😀",
    " ",
]


def table(spark, rows, schema):
    return with_conflicting_columns(create_df(spark, rows, schema))


def assert_round_trip(row, turns):
    assert list(parse_turns(row.text)) == turns
    assert row.n_turns == len(turns) and row.text.count("<|") == 2 * len(turns)
    loss_texts = [
        unescape(row.text[start : start + length]) for start, length in row.loss_spans
    ]
    assert loss_texts == [text for role, text in turns if role == "assistant"]


@pytest.mark.parametrize("part_turns", [1024, 100], ids=["small trees", "a large tree"])
def test_top_branches_match_reference_traversal(spark, part_turns):
    rng = random.Random(1)
    rows, expected = [], {}
    for conv_id, size in enumerate([150, 1, 2, 9, 30]):
        paths = {None: []}
        for node in rng.sample(range(1000), size):
            parent = rng.choice(list(paths)[-9:])
            role = rng.choice(["user", "assistant", "assistant", f"tool\n{TURN_END}"])
            turn = role, "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 6)))
            score = rng.choice([None, 0.0, 1.0, 2.0])
            paths[node] = [*paths[parent], (turn, score)]
            rows.append((conv_id, node, parent, *turn, score))

        def branch_sort_key(leaf):
            scores = [Fraction(score) for _, score in paths[leaf] if score is not None]
            return sum(scores) / len(scores) if scores else -1, len(paths[leaf]), -leaf

        leaves = set(paths) - {row[2] for row in rows if row[0] == conv_id}
        for branch, leaf in enumerate(
            sorted(leaves, key=branch_sort_key, reverse=True)[:3], start=1
        ):
            expected[conv_id, branch, leaf] = [turn for turn, _ in paths[leaf]]

    with settings(spark, MULTI_TASK_SETTINGS):
        messages = table(spark, rows, MESSAGES_SCHEMA)
        actual = build_conversations(
            messages, branches=3, part_turns=part_turns
        ).collect()
    assert sorted(row[:3] for row in actual) == sorted(expected)
    for row in actual:
        assert_round_trip(row, expected[row[:3]])


def test_handles_malformed_trees(spark):
    rows = [
        (1, 1, 99, "user", "parent is absent", float("nan")),
        (2, 1, 2, "user", "in a cycle", None),
        (2, 2, 1, "user", "in a cycle", None),
        (2, 3, 2, "user", "below a cycle", 9.0),
        (2, 4, None, None, None, None),
        (3, 1, 1, "user", "its own parent", None),
        (4, None, None, "user", "no id", None),
        (None, 1, None, "user", "b", 1.0),
        (None, 1, None, "user", "a", 3.0),
    ]
    actual = build_conversations(
        table(spark, rows, MESSAGES_SCHEMA), branches=5
    ).collect()
    assert len(actual) == 3
    assert {
        row.conv_id: (row.score, list(parse_turns(row.text))) for row in actual
    } == {
        1: (None, [("user", "parent is absent")]),
        2: (None, [("", "")]),
        None: (3.0, [("user", "a")]),
    }


def test_groups_turns_into_one_conversation_per_id(spark):
    long_text = "é<|" * 400_000
    rows = [
        (1, None, "user", "last"),
        (1, 7, "assistant", long_text),
        *[(1, 2, "user", "twice")] * 2,
        (1, 2, "assistant", None),
        (None, 0, None, ""),
    ]
    messages = turns_to_messages(table(spark, rows, TURNS_SCHEMA))
    actual = {row.conv_id: row for row in build_conversations(messages).collect()}
    duplicate_turns = [("user", "twice")] * 2
    assert_round_trip(
        actual[1],
        [
            ("assistant", ""),
            *duplicate_turns,
            ("assistant", long_text),
            ("user", "last"),
        ],
    )
    assert actual[None].text == f"{TURN_START}\n{TURN_END}"


def test_splits_long_conversation_without_losing_turns(spark):
    turns = [(("user", "assistant")[index % 2], f"<|{index}") for index in range(70)]
    rows = [(1, index, *turn) for index, turn in enumerate(turns)] + [
        (2, 0, "user", "short")
    ]
    random.Random(2).shuffle(rows)
    with settings(spark, MULTI_TASK_SETTINGS):
        actual = build_conversations(
            turns_to_messages(table(spark, rows, TURNS_SCHEMA)), part_turns=32
        )
        *parts, short_conversation = actual.orderBy("conv_id", "part").collect()
    assert [(row.part, row.n_turns) for row in parts] == [(0, 70), (1, 70), (2, 70)]
    assert list(parse_turns("".join(row.text for row in parts))) == turns
    loss_texts = [
        row.text[start : start + length]
        for row in parts
        for start, length in row.loss_spans
    ]
    assert list(map(unescape, loss_texts)) == [text for _, text in turns[1::2]]
    assert_round_trip(short_conversation, [("user", "short")])


def test_empty_input_returns_no_conversations(spark):
    assert (
        build_conversations(turns_to_messages(table(spark, [], TURNS_SCHEMA))).collect()
        == []
    )
