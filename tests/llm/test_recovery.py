"""Tests that multi-stage operators return the same rows when tasks fail mid-execution and are retried."""

import pytest

from factorlake.llm.chat import format_conversations
from factorlake.llm.decontamination import flag_contamination
from factorlake.llm.near_duplicates import near_duplicate_groups
from factorlake.llm.repeated_passages import remove_repeated_passages
from tests.builders import rows, table
from tests.llm.corpora import documents, fail_first_task_attempt, generate_text

PASSAGE = generate_text(1, 60)
TEXTS = [
    PASSAGE,
    PASSAGE,
    PASSAGE + " more",
    f"{generate_text(2, 60)}\n{PASSAGE}",
    generate_text(3, 60),
    None,
]

pytestmark = pytest.mark.usefixtures("without_stack_traces")


def test_near_duplicate_grouping_recovers_from_task_failures():
    groups_df = near_duplicate_groups(fail_first_task_attempt(documents(TEXTS)))
    assert rows(groups_df, "doc_id", "component_id") == list(
        enumerate([0, 0, 0, 3, 4, 5])
    )


def test_passage_deduplication_recovers_from_task_failures():
    expected_texts = [
        PASSAGE,
        "",
        " more",
        generate_text(2, 60) + "\n",
        generate_text(3, 60),
        "",
    ]
    deduplicated_df = remove_repeated_passages(
        fail_first_task_attempt(documents(TEXTS))
    )
    assert rows(deduplicated_df, "doc_id", "kept_bytes") == list(
        enumerate(text.encode() for text in expected_texts)
    )


def test_decontamination_recovers_from_task_failures():
    benchmark_df = table("item_id long, text string", [(7, PASSAGE)])
    flagged_df = flag_contamination(
        fail_first_task_attempt(documents(TEXTS)), fail_first_task_attempt(benchmark_df)
    )
    assert rows(flagged_df, "doc_id", "matched_tokens") == list(
        enumerate([60, 60, 60, 60, 0, 0])
    )


def test_chat_snapshot_deduplication_recovers_from_task_failures():
    # The chat turns are synthetic test data.
    turns = [
        (conv_id, n, "user", f"turn {n}")
        for conv_id, n_turns in enumerate([1, 3, 3, 2])
        for n in range(n_turns)
    ]
    logs_df = table("conv_id long, turn long, role string, text string", turns)
    assert rows(
        format_conversations(fail_first_task_attempt(logs_df)),
        "conv_id",
        "n_turns",
        "n_copies",
    ) == [(1, 3, 2)]
