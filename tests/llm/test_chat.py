"""Tests for chat formatting. All turns are synthetic."""

import hashlib
import random

import pytest

from factorlake.llm import queries, queries_sql
from factorlake.llm.chat import ChatTemplate, format_conversations
from tests.builders import rows, table
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpora import with_conflicting_columns

TURNS_SCHEMA = queries.CORPUS_TABLES["conversations"]
BRACKET_TEMPLATE = ChatTemplate(opening="[", separator=":", closing="]")


@pytest.mark.parametrize("part_turns", [3, 1024])
def test_removes_duplicate_and_prefix_conversations(part_turns):
    rng = random.Random(part_turns)
    choices = [("user", "a"), ("user", "b"), ("assistant", "a")]
    convs = [tuple(rng.choices(choices, k=rng.randint(1, 5))) for _ in range(150)] + [
        tuple(rng.choices(choices, k=200))
    ]
    convs += [convs[-1][:199], convs[-1]]
    records = [
        (c, (1 + c % 2) * n + c % 7, *turn)
        for c, conv in enumerate(convs)
        for n, turn in enumerate(conv)
    ]
    expected = {
        (conv_id, convs.count(conv)): "".join(f"[{role}:{text}]" for role, text in conv)
        for conv_id, conv in enumerate(convs)
        if convs.index(conv) == conv_id
        and not any(other != conv == other[: len(conv)] for other in convs)
    }
    formatted_df = format_conversations(
        table(TURNS_SCHEMA, rng.sample(records, len(records))),
        BRACKET_TEMPLATE,
        part_turns,
    )
    actual = {}
    for conv_id, _, n_turns, n_copies, text, _ in rows(formatted_df):
        assert n_turns < 2 * part_turns
        actual[conv_id, n_copies] = actual.get((conv_id, n_copies), "") + text
    assert actual == expected


def test_formats_edge_case_rows_with_training_spans():
    long_text = "x" * 2_000_000
    records = [
        (1, 0, "user", "é😀"),
        (1, 0, "user", "é😀"),
        (1, None, "assistant", "last"),
        (1, 1, "assistant", None),
    ]
    records += [
        (None, 0, "user", "lost"),
        (2, 5, None, long_text),
        (2, 5, "assistant", "tie"),
    ]
    turns_df = with_conflicting_columns(
        table(TURNS_SCHEMA, records), "segment", "part", "position", "digest"
    )
    assert rows(format_conversations(turns_df, BRACKET_TEMPLATE)) == [
        (1, 0, 3, 1, "[user:é😀][assistant:][assistant:last]", [(20, 21), (32, 37)]),
        (2, 0, 2, 1, f"[assistant:tie][unknown:{long_text}]", [(11, 15)]),
    ]


def test_handles_empty_input():
    assert rows(format_conversations(table(TURNS_SCHEMA))) == []


def test_sample_transcripts_match_reference_sql(spark, sample):
    expected = run_sql(sample, queries_sql.MAXIMAL_TRANSCRIPTS, ["conversations"])
    assert_same_rows(
        queries.chat_transcripts(spark, sample).select(*expected.column_names), expected
    )


def test_part_size_is_bounded_with_many_tied_turns():
    tied_turns = [
        (turn_number, role, f"text {n}")
        for turn_number in (0, 1, None)
        for role in ("a", "b")
        for n in range(150)
    ]
    prefix_turns = [turn for turn in tied_turns if turn[0] == 0]
    records = [(1, *turn) for turn in tied_turns + tied_turns[:99]] + [
        (0, *turn) for turn in prefix_turns
    ]
    turns_df = table(TURNS_SCHEMA, records)
    parts = rows(
        format_conversations(turns_df, part_turns=16),
        "conv_id",
        "part",
        "n_turns",
        "text",
    )
    assert {conv_id for conv_id, *_ in parts} == {1}
    assert max(n_turns for _, _, n_turns, _ in parts) <= 3 * 16

    tied_turns.sort(
        key=lambda turn: (
            turn[0] is None,
            turn[:2],
            hashlib.sha256(turn[2].encode()).digest(),
        )
    )
    expected_text = "".join(
        f"<|im_start|>{role}\n{text}<|im_end|>\n" for _, role, text in tied_turns
    )
    assert "".join(text for *_, text in parts) == expected_text
