"""Deduplicate versioned records, keeping the latest.

Deduplication uses partial aggregation before the shuffle, so a skewed key with millions of versions or
duplicates reaches its final task as one row per input split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dedupe_latest(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep the latest row per ``keys`` by ``order``. Nulls sort lowest, and the remaining columns break ties."""
    value_cols = [name for name in df.columns if name not in (*keys, *order)]
    latest = df.groupBy(*keys).agg(
        F.max(F.struct(*order, *value_cols)).alias("_winner")
    )
    return latest.select(*keys, "_winner.*").select(*df.columns)


def latest_per_entity(df: DataFrame, by: Sequence[str], on: str) -> DataFrame:
    """Keep the row with the maximum ``on`` in each ``by`` group. Tied rows must be exact duplicates.

    This lets each column be aggregated independently, so Spark can use hash aggregation instead of sorting.
    """
    value_cols = [name for name in df.columns if name not in (*by, on)]
    agg_exprs = [F.max_by(name, on).alias(name) for name in value_cols]
    return df.groupBy(*by).agg(F.max(on).alias(on), *agg_exprs).select(*df.columns)


def filter_latest_version(
    df: DataFrame, by: str, on: str, version_cols: Sequence[str]
) -> DataFrame:
    """Keep all rows of each entity's latest version. The input must already be deduplicated.

    The output is sorted by ``on`` within each entity, so a downstream window can reuse the sort.
    """
    version = (
        F.col(version_cols[0]) if len(version_cols) == 1 else F.struct(*version_cols)
    )
    window = (
        Window.partitionBy(by)
        .orderBy(on)
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        df.withColumn("_is_newest", version == F.max(version).over(window))
        .filter("_is_newest")
        .drop("_is_newest")
    )
