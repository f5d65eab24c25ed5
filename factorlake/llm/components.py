"""Connected components by graph contraction: link each node to its smallest neighbour, then contract each tree."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlake.session import hint_broadcast_if_small
from factorlake.workspace import Workspace


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoints = edges.columns
    return edges.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
    ).filter("node != root")


def _follow_pointers(
    edges: DataFrame, endpoint_col: str, pointers: DataFrame
) -> DataFrame:
    """Replace ``endpoint_col`` with its target in ``pointers``, leaving unmatched values unchanged."""
    joined = edges.join(pointers.toDF(endpoint_col, "target"), endpoint_col, "left")
    return joined.withColumn(endpoint_col, F.coalesce("target", endpoint_col)).select(
        "node", "root"
    )


def _compress_paths(forest: DataFrame, workspace: Workspace) -> DataFrame:
    """Apply pointer jumping, halving every path per iteration, until each node points to the root of its tree."""
    while True:
        forest = workspace.table(forest)
        pointers = hint_broadcast_if_small(forest)
        if forest.join(pointers.toDF("root", "target"), "root").count() == 0:
            return pointers
        forest = _follow_pointers(forest, "root", pointers)


def connected_components(input_edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Return ``(node, root)`` for every non-root node, where ``root`` is the smallest id in its component.

    ``input_edges`` has two id columns. Every two contractions at least halve the number of nodes that still have edges.
    Neighbours are only aggregated or joined, never collected, so nodes may have any degree.
    """
    edges = workspace.table(_orient_edges(input_edges))
    labels = edges.limit(0)
    while not edges.isEmpty():
        roots = _compress_paths(
            edges.groupBy("node").agg(F.min("root").alias("root")), workspace
        )
        labels = _follow_pointers(labels, "root", roots).union(roots)
        previous = edges
        edges = workspace.table(
            _orient_edges(
                _follow_pointers(_follow_pointers(edges, "node", roots), "root", roots)
            )
        )
        workspace.release(previous)
    return workspace.table(labels)
