"""Compute exact ranks within groups of any size.

A window function sorts each group in a single task, and a daily cross-section grows with the market. Unless
all groups are small, rows are therefore range-partitioned into slices at sampled boundaries, as in a sample
sort. Each slice is ranked independently, then offset by the row count of the preceding slices. Sampling
affects only load balancing, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorlake.functions.columns import evaluate_once
from factorlake.session import broadcast_if_small, materialize, get_shuffle_partitions

# Tables up to this size are not sliced. Larger ones get a few slices per shuffle partition.
MIN_SLICE_ROWS = 10_000
MAX_SLICE_ROWS = 5_000_000
_SLICES_PER_PARTITION = 8
_MAX_DEPTH = 16
_SAMPLES_PER_SLICE = 16


def _slice_depth(df: DataFrame, rows: int) -> int:
    """Return the binary split depth (log2 of the slice count) for a table with ``rows`` rows."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    num_slices = max(
        min(rows / MIN_SLICE_ROWS, num_partitions * _SLICES_PER_PARTITION),
        rows / MAX_SLICE_ROWS,
        1,
    )
    return min(math.ceil(math.log2(num_slices)), _MAX_DEPTH)


def _sample_range_boundaries(keyed: DataFrame, rows: int, depth: int) -> list[str]:
    """Return ``2**depth - 1`` evenly spaced quantiles of ``_key`` as JSON, estimated from a bounded sample."""
    num_slices = 2**depth
    sample = keyed.select("_key").sample(
        min(1.0, num_slices * _SAMPLES_PER_SLICE / rows), seed=0
    )
    sorted_keys = sample.selectExpr("sort_array(collect_list(_key)) as keys")
    quantiles = f"transform(sequence(1L, {num_slices - 1}), i -> to_json(get(keys, int(i * size(keys) div {num_slices}))))"
    return sorted_keys.selectExpr(f"array_compact({quantiles})").first()[0]


def with_slices(df: DataFrame, keys: Sequence[str], rows: int, name: str) -> DataFrame:
    """Add a slice number that is non-decreasing in ``keys``. ``rows`` is the approximate row count.

    Rows equal to a range boundary get their own odd-numbered slice. A hot key will be sampled as a
    boundary, so even-numbered slices stay small and odd-numbered slices need no sorting.
    """
    keyed = df.withColumns(
        {"_key": F.struct(*keys), "_node": F.lit(0), "_on_cut": F.lit(False)}
    )
    depth = _slice_depth(df, rows)
    bounds = _sample_range_boundaries(keyed, rows, depth) if depth else []
    key_type = keyed.schema["_key"].dataType.simpleString()
    stride = len(bounds) + 1
    while stride > 1:
        level_bounds = F.from_json(
            F.lit(f"[{','.join(bounds[stride // 2 - 1 :: stride])}]"),
            f"array<{key_type}>",
        )
        keyed = keyed.withColumn("_cut", F.get(level_bounds, "_node")).withColumns(
            {
                "_node": F.expr("2 * _node + int(_key > _cut)"),
                "_on_cut": F.expr("_on_cut or _key = _cut"),
            }
        )
        stride //= 2
    return keyed.withColumn(
        name, evaluate_once(F.expr("2 * _node + int(_on_cut)"))
    ).select(*df.columns, name)


def compute_slice_offsets(
    sliced: DataFrame, by: Sequence[str], slice_col: str
) -> DataFrame:
    """Return ``_size``, ``_offset`` (rows in preceding slices) and ``group_size`` for each group and slice."""
    group_window = Window.partitionBy(*by)
    sizes = sliced.groupBy(*by, slice_col).agg(F.count("*").alias("_size"))
    return sizes.withColumns(
        {
            "_offset": F.sum("_size").over(group_window.orderBy(slice_col))
            - F.col("_size"),
            "group_size": F.sum("_size").over(group_window),
        }
    )


def _rank_slices(
    rows: DataFrame, sliced: DataFrame, order: Sequence[str], name: str
) -> DataFrame:
    """Rank ``rows`` within each slice, then add the slice offsets computed from ``sliced``."""
    slice_col = f"_slice_{name}"
    offsets = compute_slice_offsets(sliced, ["_group"], slice_col)
    all_tied = F.col(slice_col) % 2 == 1
    slice_window = Window.partitionBy(
        "_group", slice_col, F.when(all_tied, F.col("_salt"))
    ).orderBy(*order)
    min_rank = F.col("_offset") + F.when(all_tied, 1).otherwise(
        F.rank().over(slice_window)
    )
    max_rank = F.col("_offset") + F.when(all_tied, F.col("_size")).otherwise(
        F.count("*").over(slice_window)
    )
    with_offsets = rows.drop("group_size").join(
        broadcast_if_small(offsets), ["_group", slice_col]
    )
    return with_offsets.withColumns({name: min_rank, f"{name}_last": max_rank}).drop(
        slice_col, "_size", "_offset"
    )


def _rank_whole_groups(
    df: DataFrame, by: Sequence[str], orderings: Mapping[str, Sequence[str]]
) -> DataFrame:
    rank_exprs = {}
    for name, order in orderings.items():
        window = Window.partitionBy(*by).orderBy(*order)
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        rank_exprs["group_size"] = F.count("*").over(unbounded_window)
        rank_exprs[name] = F.rank().over(window).cast("bigint")
        rank_exprs[f"{name}_last"] = F.count("*").over(window)
    return df.withColumns(rank_exprs)


def with_ranks(
    df: DataFrame, by: Sequence[str], orderings: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Rank the rows of each ``by`` group using one or more ascending orderings.

    Each name in ``orderings`` adds two columns, ``<name>`` and ``<name>_last``: the minimum and maximum
    1-based rank among tied rows. ``group_size`` is the group's row count.
    """
    source = materialize(df)
    row_count, max_group_size = (
        source.groupBy(*by).count().agg(F.sum("count"), F.max("count")).first()
    )
    if not row_count or max_group_size <= row_count / 2 ** _slice_depth(
        source, row_count
    ):
        return _rank_whole_groups(source, by, orderings)
    sliced = source.withColumns(
        {"_group": F.struct(*by), "_salt": F.spark_partition_id()}
    )
    for name, order in orderings.items():
        sliced = with_slices(sliced, [*by, *order], row_count, f"_slice_{name}")
    ranked = sliced
    for name, order in orderings.items():
        ranked = _rank_slices(ranked, sliced, order, name)
    return ranked.drop("_group", "_salt")
