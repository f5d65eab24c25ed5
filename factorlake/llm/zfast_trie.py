"""A z-fast trie (Belazzougui, Boldi and Vigna, SPIRE 2010) whose hash table is a Spark table.

The trie is compacted: each node stores its ``parent`` and the ``edge`` of prefixes leading down from it. The first
prefix of the edge is the node's *name* and the last is its *extent*. Its *handle* is the prefix at the edge's
two-fattest depth, the one with the most trailing zeros. Always probing the two-fattest depth of the remaining range is
guaranteed to hit handles, so finding a key's exit point takes a number of probes logarithmic in the key's length.

Keys are the segments from ``turn_prefixes``, which bound the row size. Each probe is one join for a batch of keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlake.workspace import Workspace

_LAST_PREFIX = "element_at(path, -1)"
EXTENT = "element_at(edge, -1)"


def two_fattest(lower: str, upper: str) -> str:
    """Return SQL for the integer with the most trailing zeros in the interval ``(lower, upper]``."""
    bit = f"length(bin({lower} ^ {upper})) - 1"
    return f"shiftleft(shiftright({upper}, {bit}), {bit})"


def _prefix_at(depth: str) -> str:
    """Return SQL for the key's prefix at ``depth``, which is null if that depth is outside the path."""
    return f"get(path, int({depth} - root.depth - 1))"


def build_handle_table(nodes: DataFrame) -> DataFrame:
    """Build the hash table mapping each node's ``handle`` to the ``top`` and ``bottom`` depths of its edge."""
    spans = nodes.selectExpr(
        "edge", "parent.depth as top", "parent.depth + size(edge) as bottom"
    )
    return spans.selectExpr(
        f"get(edge, int({two_fattest('top', 'bottom')} - top - 1)) as handle",
        "top",
        "bottom",
    )


def _fat_binary_search(
    keys: DataFrame, handle_table: DataFrame, num_probes: int
) -> DataFrame:
    """Find each key's deepest matching handle and add its edge's depths as ``entered`` and ``reached``."""
    state = keys.selectExpr(
        "root",
        "path",
        "bigint(null) as entered",
        "root.depth as reached",
        "root.depth + size(path) as bound",
    )
    for _ in range(num_probes):
        # Finished searches probe their own last prefix to avoid a hot join key, and ignore the result.
        probe = f"if(reached < bound, {_prefix_at(two_fattest('reached', 'bound'))}, {_LAST_PREFIX})"
        hit = "reached < bound and top is not null"
        miss = "reached < bound and top is null"
        state = state.withColumn("handle", F.expr(probe)).join(
            handle_table, "handle", "left"
        )
        state = state.selectExpr(
            "root",
            "path",
            f"if({hit}, top, entered) as entered",
            f"if({hit}, bottom, reached) as reached",
            f"if({miss}, handle.depth - 1, bound) as bound",
        )
    return state


def locate(keys: DataFrame, nodes: DataFrame, num_probes: int) -> DataFrame:
    """Add ``exit``, the longest prefix that each key shares with the trie.

    If the exit falls inside an edge, ``splits`` holds the name of that edge's node. The search ends at the exit node or
    its parent, so a child whose name matches the key's next prefix takes precedence.
    """
    matches = _fat_binary_search(keys, build_handle_table(nodes), num_probes)
    for edge_col, depth_col in (("own_edge", "entered"), ("next_edge", "reached")):
        # If the prefix is missing, join on the last prefix with depth 0: it matches nothing and avoids null-key skew.
        name = F.coalesce(
            F.expr(_prefix_at(f"{depth_col} + 1")),
            F.expr(_LAST_PREFIX).withField("depth", F.expr("0L")),
        )
        edges = nodes.selectExpr("edge[0] as name", f"edge as {edge_col}")
        matches = matches.withColumn("name", name).join(edges, "name", "left")
    common_prefixes = f"filter(edge, step -> step = {_prefix_at('step.depth')})"
    exits = matches.selectExpr("root", "path", "coalesce(next_edge, own_edge) as edge")
    exits = exits.withColumn(
        "exit", F.expr(f"coalesce(try_element_at({common_prefixes}, -1), root)")
    )
    return exits.selectExpr(
        "root", "path", "exit", f"if(exit != {EXTENT}, edge[0], null) as splits"
    )


def _split_edges(nodes: DataFrame, located: DataFrame) -> DataFrame:
    """Split edges to create a node at every interior exit. The deepest segment keeps the extent and its children."""
    offsets = F.sort_array(F.collect_set(F.expr("int(exit.depth - splits.depth + 1)")))
    split_points = (
        located.filter("splits is not null")
        .groupBy("splits")
        .agg(offsets.alias("cuts"))
    )
    joined = nodes.join(split_points, F.expr("edge[0] = splits"), "left")
    joined = joined.withColumn(
        "cuts", F.expr("concat(array(0), coalesce(cuts, array()), array(size(edge)))")
    )
    return joined.selectExpr(
        """inline(transform(slice(cuts, 2, size(cuts)), (stop, i) -> named_struct(
        'parent', coalesce(get(edge, cuts[i] - 1), parent), 'edge', slice(edge, cuts[i] + 1, stop - cuts[i]))))"""
    )


def _create_leaves(exiting_keys: DataFrame) -> DataFrame:
    """Create one leaf per new branch, choosing the key with the smallest hash."""
    suffixes = exiting_keys.selectExpr(
        "exit as parent", "filter(path, step -> step.depth > exit.depth) as edge"
    )
    leaf = F.min_by(
        F.struct("parent", "edge"), F.expr(f"struct({EXTENT}.high, {EXTENT}.low)")
    )
    return suffixes.groupBy(F.expr("edge[0]")).agg(leaf.alias("leaf")).select("leaf.*")


def build_nodes(
    keys: DataFrame, max_path_length: int, workspace: Workspace
) -> DataFrame:
    """Build the trie nodes ``(parent, edge)`` for ``keys``, whose paths have at most ``max_path_length`` prefixes.

    Every key ends at a node. Keys not chosen for a new leaf are retried in the next batch. The choice is pseudorandom,
    so as in quicksort the number of batches is logarithmic in the size of the largest group sharing a new branch.
    """
    pending = keys.select("root", "path").distinct()
    nodes = workspace.table(_create_leaves(keys.withColumn("exit", F.col("root"))))
    while True:
        pending = pending.join(nodes, F.expr(f"{_LAST_PREFIX} = {EXTENT}"), "left_anti")
        batch = workspace.table(pending.select("root", "path"))
        if batch.isEmpty():
            return nodes
        located = workspace.table(locate(batch, nodes, max_path_length.bit_length()))
        pending = located.filter(f"exit != {_LAST_PREFIX}")
        prev_nodes = nodes
        nodes = workspace.table(
            _split_edges(nodes, located).unionByName(_create_leaves(pending))
        )
        workspace.release(batch, prev_nodes)
