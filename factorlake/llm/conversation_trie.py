"""Build a prefix trie of chat logs and measure the savings from computing each shared prefix only once.

Conversations are inserted into a z-fast trie. Totals are aggregated over its compacted nodes, and the edges are then
expanded into one node per distinct prefix of turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorlake.llm.kernels import Columns, map_partitions
from factorlake.llm.turn_prefixes import EMPTY_PREFIX, build_segments
from factorlake.llm.zfast_trie import EXTENT, build_nodes
from factorlake.operators.tables import union_tables
from factorlake.workspace import Workspace

_NODE_KEYS = ["high", "low"]
# Ids that differ only in this many low-order bits are grouped into one chunk (the ``packet`` column).
_PACKET_BITS = 16
_DIGESTS_PER_BATCH = 10_000


class ConversationTrie(NamedTuple):
    """The trie's ``nodes``, keyed by ``high`` and ``low``, and ``ends``, which maps each ``conv_id`` to its terminal node.

    A node's members are the conversations that start with its prefix of ``depth`` turns. ``conv_id`` is the smallest
    member id and ``n_convs`` is the member count. ``parent_conv_id`` is the parent's ``conv_id``, or null at the root.
    ``n_leaves`` counts the leaves of the node's subtree. ``saved_bytes`` is the sum over that subtree, including the
    node itself, of the UTF-8 byte length of each node's last text times ``n_convs - 1``.
    """

    nodes: DataFrame
    ends: DataFrame


def _total_aggregations() -> list[Column]:
    sum_columns = ("n_convs", "n_leaves", "member_bytes", "edge_bytes")
    return [
        F.min("conv_id").alias("conv_id"),
        *(F.zeroifnull(F.sum(name)).alias(name) for name in sum_columns),
    ]


def _compute_node_totals(nodes: DataFrame, terminal_nodes: DataFrame) -> DataFrame:
    """Return each compacted ``node``, keyed by extent, with its parent as ``up`` and its contribution to subtree totals."""
    contributions = [
        nodes.selectExpr(
            f"{EXTENT} as node",
            "parent as up",
            f"{EXTENT}.n_bytes - parent.n_bytes as edge_bytes",
        ),
        nodes.selectExpr("parent as node", "1L as n_children", "0L as n_leaves"),
        terminal_nodes.selectExpr(
            "node", "conv_id", "1L as n_convs", "node.n_bytes as member_bytes"
        ),
    ]
    child_count = F.count("n_children").alias("n_children")
    node_totals = (
        union_tables(contributions)
        .groupBy("node")
        .agg(F.max("up").alias("up"), child_count, *_total_aggregations())
    )
    return node_totals.withColumn("n_leaves", (F.col("n_children") == 0).cast("long"))


def _compute_subtree_totals(node_totals: DataFrame, workspace: Workspace) -> DataFrame:
    """Aggregate subtrees by pointer doubling: each node adds its totals to ancestor ``up``, then points twice as far up."""
    state = workspace.table(node_totals)
    while not (active := state.filter("up is not null")).isEmpty():
        with_next_ancestor = state.join(
            active.selectExpr("node as up", "up as farther"), "up", "left"
        )
        propagated = active.drop("node", "n_children").withColumnRenamed("up", "node")
        node_aggs = F.max("farther").alias("up"), F.max("n_children").alias(
            "n_children"
        )
        previous = state
        state = workspace.table(
            union_tables([with_next_ancestor, propagated])
            .groupBy("node")
            .agg(*node_aggs, *_total_aggregations())
        )
        workspace.release(previous)
    return state


def _expand_edges(nodes: DataFrame, totals: DataFrame) -> DataFrame:
    """Expand compacted edges into one row per prefix. All prefixes on an edge have the same members as its extent."""
    root = totals.filter("node.depth = 0").selectExpr("array(node) as edge")
    edges = union_tables([nodes, root]).join(totals, F.expr(f"{EXTENT} = node"))
    edges = edges.join(
        totals.selectExpr("node as parent", "conv_id as above"), "parent", "left"
    )
    prefixes = edges.selectExpr("*", "posexplode(edge) as (place, prefix)")
    prefixes = prefixes.withColumn(
        "before", F.expr("coalesce(get(edge, place - 1).n_bytes, parent.n_bytes, 0)")
    )
    # Bytes from the prefix's last turn onward: summed over all members, and counted once per subtree node.
    total_bytes = "member_bytes - n_convs * before"
    deduplicated_bytes = "edge_bytes - before + coalesce(parent.n_bytes, 0)"
    return prefixes.selectExpr(
        "prefix.high",
        "prefix.low",
        "conv_id",
        "prefix.depth",
        "if(place = 0, above, conv_id) as parent_conv_id",
        "n_convs",
        "if(prefix = node, n_children, 1L) as n_children",
        "n_leaves",
        f"({total_bytes}) - ({deduplicated_bytes}) as saved_bytes",
    )


def build_trie(
    turns: DataFrame, conversations: DataFrame | None = None, stretch_bits: int = 6
) -> ConversationTrie:
    """Build a conversation trie from ``turns``, which has columns ``(conv_id, turn, role, text)``.

    ``conversations`` may supply additional ``conv_id`` values; those without turns end at the root. No intermediate row
    holds more than ``2 ** stretch_bits`` turns, so conversations may have any length.

    Rows with a null ``conv_id`` are skipped, and a null role or text is treated as empty. Null turn numbers sort first,
    and ties are broken by role, length and text digest. Duplicate rows count as separate turns. Texts of any length are
    compared by 128-bit hashes of their full content. Other columns are ignored, and an input with no conversations
    produces no nodes.
    """
    with Workspace(turns.sparkSession) as workspace:
        segments, max_length = build_segments(turns, stretch_bits, workspace)
        nodes = build_nodes(segments, min(max_length, 1 << stretch_bits), workspace)
        candidates = segments.selectExpr("conv_id", "element_at(path, -1) as node")
        if conversations is not None:
            valid_conversations = conversations.filter("conv_id IS NOT NULL")
            candidates = candidates.unionByName(
                valid_conversations.selectExpr(
                    "bigint(conv_id) as conv_id", f"{EMPTY_PREFIX} as node"
                )
            )
        terminal_nodes = workspace.result(
            candidates.groupBy("conv_id").agg(F.max("node").alias("node"))
        )
        expanded = workspace.result(
            _expand_edges(
                nodes,
                _compute_subtree_totals(
                    _compute_node_totals(nodes, terminal_nodes), workspace
                ),
            )
        )
    return ConversationTrie(
        expanded, terminal_nodes.select("node.high", "node.low", "conv_id")
    )


def _digest_packets(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    def iter_digests() -> Iterator[tuple[int, int, str]]:
        chunks = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for node, node_chunks in groupby(chunks, itemgetter(0, 1)):
            hasher = hashlib.sha256(next(node_chunks)[-1].encode())
            for *_, ids in node_chunks:
                hasher.update(f",{ids}".encode())
            yield *node, hasher.hexdigest()

    digests = iter_digests()
    while rows := list(islice(digests, _DIGESTS_PER_BATCH)):
        yield dict(zip([*_NODE_KEYS, "ends_sha256"], zip(*rows)))


def with_end_digests(trie: ConversationTrie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, a digest of the ascending, comma-joined ids of conversations ending there.

    The ids are sorted and serialized in parallel, in chunks of bounded size. SHA-256 must process a node's chunks
    sequentially, so they are streamed through the hasher instead of being held in memory together.
    """
    joined_ids = F.array_join(
        F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
    ).alias("ids")
    chunks = trie.ends.groupBy(
        *_NODE_KEYS, F.shiftright("conv_id", _PACKET_BITS).alias("packet")
    ).agg(joined_ids)
    sorted_chunks = chunks.repartition(*_NODE_KEYS).sortWithinPartitions(
        *_NODE_KEYS, "packet"
    )
    digests = map_partitions(
        sorted_chunks, _digest_packets, "high long, low long, ends_sha256 string"
    )
    return trie.nodes.join(digests, _NODE_KEYS, "left").fillna(
        hashlib.sha256().hexdigest(), "ends_sha256"
    )
