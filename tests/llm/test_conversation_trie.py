"""Tests comparing the z-fast trie with a reference dictionary of all prefixes. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest

from factorlake.llm.conversation_trie import build_trie, with_end_digests
from factorlake.llm.turn_prefixes import build_segments
from factorlake.llm.zfast_trie import build_nodes, locate, two_fattest
from factorlake.operators import ranking
from factorlake.workspace import Workspace
from tests.builders import rows, table
from tests.llm.corpora import fail_first_task_attempt, with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_bytes",
    "ends_sha256",
)


def build_reference_trie(
    conversations: dict[int, list[tuple[str, str]]],
) -> list[tuple]:
    ids_by_prefix = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    for node in filter(None, ids_by_prefix):
        children[node[:-1]].add(node)
    leaf_counts, saved_bytes, node_rows = {}, {}, []
    for node in sorted(ids_by_prefix, key=len, reverse=True):
        ids, child_nodes = ids_by_prefix[node], children[node]
        leaf_counts[node] = sum(leaf_counts[child] for child in child_nodes) or 1
        saved_bytes[node] = sum(saved_bytes[child] for child in child_nodes) + (
            len(ids) - 1
        ) * len(node[-1][1].encode() if node else "")
        terminal_ids = ",".join(
            str(conv_id) for conv_id in ids if len(conversations[conv_id]) == len(node)
        )
        parent_id = ids_by_prefix[node[:-1]][0] if node else None
        digest = hashlib.sha256(terminal_ids.encode()).hexdigest()
        node_rows.append(
            (
                ids[0],
                len(node),
                parent_id,
                len(ids),
                len(child_nodes),
                leaf_counts[node],
                saved_bytes[node],
                digest,
            )
        )
    return sorted(node_rows, key=lambda row: row[:2])


def make_turns_df(conversations):
    return table(
        TURNS_SCHEMA,
        [
            (c, 3 * n, *turn)
            for c, turns in conversations.items()
            for n, turn in enumerate(turns)
        ],
    )


def generate_branching_conversations(
    seed: int, count: int
) -> dict[int, list[tuple[str, str]]]:
    """Generate conversations that each extend a random prefix of an earlier one by zero or more turns."""
    rng = random.Random(seed)
    conversations = [[("system", "Be brief.")]]
    while len(conversations) < count:
        parent = rng.choice(conversations)
        suffix = [
            (rng.choice(["user", "bot"]), rng.choice(["yes", "nö", ""]))
            for _ in range(rng.randrange(9))
        ]
        conversations.append(parent[: rng.randint(1, len(parent))] + suffix)
    return dict(zip(rng.sample(range(-(10**6), 10**6), count), conversations))


def collect_trie_rows(*args, **kwargs):
    return rows(with_end_digests(build_trie(*args, **kwargs)), *COLUMNS)


def test_two_fattest_number_has_most_trailing_zeros():
    ranges = [(low, high) for high in range(1, 70) for low in range(high)]
    actual = rows(
        table("low long, high long", ranges).selectExpr(
            "low", "high", two_fattest("low", "high")
        )
    )
    assert actual == sorted(
        (low, high, max(range(low + 1, high + 1), key=lambda n: n & -n))
        for low, high in ranges
    )


def test_trie_is_compacted_and_locate_finds_longest_common_prefix(spark):
    conversations = generate_branching_conversations(1, 240)
    indexed_convs = dict(list(conversations.items())[:80])
    query_convs = dict(list(conversations.items())[80:])
    query_convs[10**7] = [("user", "new")]
    prefixes = {
        tuple(turns[:depth])
        for turns in indexed_convs.values()
        for depth in range(len(turns) + 1)
    }
    with Workspace(spark) as workspace:
        nodes_df = build_nodes(
            *build_segments(make_turns_df(indexed_convs), 6, workspace), workspace
        )
        empty_digest = hashlib.sha256().hexdigest()
        assert nodes_df.count() == sum(
            row[1] > 0 and (row[4] != 1 or row[7] != empty_digest)
            for row in build_reference_trie(indexed_convs)
        )
        keys_df, max_length = build_segments(make_turns_df(query_convs), 6, workspace)
        exits_df = (
            locate(keys_df, nodes_df, max_length.bit_length())
            .distinct()
            .join(keys_df, "path")
        )
        lcp_lengths = {
            c: sum(tuple(turns[: n + 1]) in prefixes for n in range(len(turns)))
            for c, turns in query_convs.items()
        }
        assert rows(exits_df, "conv_id", "exit.depth") == sorted(lcp_lengths.items())


@pytest.mark.parametrize("stretch_bits", [2, 6])
def test_branching_conversations_match_reference_trie(stretch_bits):
    conversations = generate_branching_conversations(stretch_bits, 150)
    assert collect_trie_rows(
        make_turns_df(conversations), stretch_bits=stretch_bits
    ) == build_reference_trie(conversations)


def test_handles_long_and_heavily_duplicated_conversations(monkeypatch):
    monkeypatch.setattr(ranking, "MIN_SLICE_ROWS", 100)
    long_conv = [("user", f"step {n % 7}") for n in range(700)]
    conversations = {
        n * 40_000: [("user", "hi"), ("bot", "hello")] for n in range(-100, 200)
    }
    conversations |= {
        1: long_conv,
        2: long_conv[:640],
        3: [*long_conv[:333], ("bot", "é" * 100_000)],
    }
    assert collect_trie_rows(make_turns_df(conversations)) == build_reference_trie(
        conversations
    )


def test_handles_nulls_ties_duplicates_and_empty_conversations(without_stack_traces):
    records = [
        (1, 5, "b", "x"),
        (1, None, None, None),
        (1, 5, "a", "x"),
        (2, 0, "", ""),
        (2, 1, "a", "x"),
    ]
    records += [
        (2, 1, "a", "x"),
        (3, 0, "a", "bc"),
        (4, 0, "ab", "c"),
        (None, 0, "a", "x"),
    ]
    turns_df = with_conflicting_columns(
        fail_first_task_attempt(table(TURNS_SCHEMA, records)),
        "depth",
        "path",
        "root",
        "n_bytes",
        "_row",
    )
    expected = {
        1: [("", ""), ("a", "x"), ("b", "x")],
        2: [("", ""), ("a", "x"), ("a", "x")],
        0: [],
    }
    expected |= {3: [("a", "bc")], 4: [("ab", "c")]}
    assert collect_trie_rows(
        turns_df, table("conv_id long", [(0,), (0,), (1,), (None,)])
    ) == build_reference_trie(expected)


def test_handles_empty_inputs():
    assert collect_trie_rows(table(TURNS_SCHEMA)) == []
    assert collect_trie_rows(
        table(TURNS_SCHEMA), table("conv_id long", [(7,), (3,)])
    ) == build_reference_trie({7: [], 3: []})
