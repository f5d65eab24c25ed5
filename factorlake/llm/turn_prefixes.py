"""Fingerprint every prefix of every conversation, processing turns in segments of bounded length.

A *prefix* is a struct of its ``depth`` in turns, a rolling hash with independent ``high`` and ``low`` halves, and its
total text size ``n_bytes``. Identical sequences of roles and texts have equal prefixes. A *segment*, indexed by
``stretch``, holds a ``path`` of up to ``2 ** bits`` consecutive prefixes of one conversation, following its ``root``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorlake.operators.ranking import with_ranks
from factorlake.workspace import Workspace

EMPTY_PREFIX = "named_struct('depth', 0L, 'high', 0L, 'low', 0L, 'n_bytes', 0L)"


def number_turns(turns: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``depth``, the one-based row number within each conversation, sorted by ``order`` with nulls first.

    To handle skew, a conversation with a large share of all rows is numbered across multiple tasks.
    """
    with_row_id = turns.withColumn("_row", F.monotonically_increasing_id())
    return with_ranks(with_row_id, ["conv_id"], {"depth": [*order, "_row"]}).select(
        *turns.columns, "depth"
    )


def _concat_prefixes_sql(first: str, second: str) -> str:
    """Build the SQL expression for the prefix formed by appending the turns of ``second`` to ``first``."""
    return f"""named_struct(
        'depth', {first}.depth + {second}.depth, 'high', {first}.high ^ {second}.high,
        'low', {first}.low ^ {second}.low, 'n_bytes', {first}.n_bytes + {second}.n_bytes)"""


def _compute_rolling_prefixes(
    steps: DataFrame, max_length: int, bits: int, workspace: Workspace
) -> DataFrame:
    """Compute ``(conv_id, stretch, root, path)`` from the prefix increment ``step`` at each zero-based ``place``.

    Each segment is scanned independently. A recursive prefix scan over the totals of full segments gives the roots.
    """
    running_window = Window.partitionBy("conv_id", "stretch").orderBy("place")
    aggregations = {
        "depth": F.sum,
        "high": F.bit_xor,
        "low": F.bit_xor,
        "n_bytes": F.sum,
    }
    local_prefix = F.struct(
        *(
            agg(f"step.{name}").over(running_window).alias(name)
            for name, agg in aggregations.items()
        )
    )
    prefixes = steps.withColumn("stretch", F.shiftright("place", bits)).withColumn(
        "prefix", local_prefix
    )
    segments = workspace.table(
        prefixes.groupBy("conv_id", "stretch").agg(
            F.sort_array(F.collect_list("prefix")).alias("path")
        )
    )
    if max_length <= 1 << bits:
        return segments.withColumn("root", F.expr(EMPTY_PREFIX))

    full_segments = segments.filter(F.size("path") == 1 << bits)
    full_segments = full_segments.selectExpr(
        "conv_id", "stretch as place", "element_at(path, -1) as step"
    )
    segment_prefixes = _compute_rolling_prefixes(
        full_segments, max_length >> bits, bits, workspace
    ).select("conv_id", "stretch", F.posexplode("path"))
    roots = segment_prefixes.selectExpr(
        "conv_id", f"shiftleft(stretch, {bits}) + pos + 1 as stretch", "col as root"
    )
    with_roots = segments.join(roots, ["conv_id", "stretch"], "left")
    with_roots = with_roots.withColumn(
        "root", F.expr(f"coalesce(root, {EMPTY_PREFIX})")
    )
    return workspace.table(
        with_roots.withColumn(
            "path",
            F.expr(f"transform(path, own -> {_concat_prefixes_sql('root', 'own')})"),
        )
    )


def build_segments(
    turns: DataFrame, bits: int, workspace: Workspace
) -> tuple[DataFrame, int]:
    """Return the segments of all conversations and the maximum turn count, without shuffling any text."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    turn_digests = turns.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"),
        "turn",
        role.alias("role"),
        F.octet_length(text).cast("long").alias("n_bytes"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    )
    hash_cols = (
        F.xxhash64(F.lit(name), "depth", "role", "digest").alias(name)
        for name in ("high", "low")
    )
    step = F.struct(F.lit(1).alias("depth"), *hash_cols, "n_bytes").alias("step")
    numbered = number_turns(turn_digests, ["turn", "role", "n_bytes", "digest"])
    steps = workspace.table(
        numbered.select("conv_id", (F.col("depth") - 1).alias("place"), step)
    )
    max_turns = steps.agg(F.max("place") + 1).first()[0] or 0
    return _compute_rolling_prefixes(steps, max_turns, bits, workspace), max_turns
