"""Table-level helpers for unions, sorting and summary statistics."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def union_tables(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with null and keeping duplicate rows."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def project_output(df: DataFrame, schema: str) -> DataFrame:
    """Select exactly the columns of ``schema``, in schema order."""
    return df.select(*StructType.fromDDL(schema).names)


def sort_panel(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort the table globally by ``keys``. Rows with a hot key may span multiple partitions."""
    return df.repartitionByRange(*keys, F.spark_partition_id()).sortWithinPartitions(
        *keys
    )


def preview(df: DataFrame, order: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first ``n`` rows by ``order`` without a full sort."""
    return df.orderBy(*order).limit(n)


def count_rows_per_group(df: DataFrame, key: str) -> DataFrame:
    """Return the ``row_count`` for each value of ``key``."""
    return df.groupBy(key).agg(F.count("*").alias("row_count"))


def distinct_dates(df: DataFrame, on: str) -> DataFrame:
    """Collect the sorted distinct dates into a single-row ``dates`` array, bounded in size by the date range."""
    return df.select(on).distinct().agg(F.sort_array(F.collect_list(on)).alias("dates"))


def table_size(df: DataFrame, entity_col: str) -> DataFrame:
    """Return one row with ``row_count`` and the exact number of distinct ``entities``."""
    return count_rows_per_group(df, entity_col).selectExpr(
        "coalesce(sum(row_count), 0) as row_count", "count(*) as entities"
    )


def table_summary(df: DataFrame, entity_col: str, on: str) -> DataFrame:
    """Return :func:`table_size` plus the distinct entity-day count, largest entity's row count and date range."""
    daily_counts = df.groupBy(entity_col, on).agg(F.count("*").alias("row_count"))
    entity_stats = daily_counts.groupBy(entity_col).agg(
        F.sum("row_count").alias("row_count"),
        F.count("*").alias("entity_days"),
        F.min(on).alias("first_date"),
        F.max(on).alias("last_date"),
    )
    return entity_stats.selectExpr(
        "coalesce(sum(row_count), 0) as row_count",
        "count(*) as entities",
        "coalesce(sum(entity_days), 0) as entity_days",
        "coalesce(max(row_count), 0) as largest_entity_rows",
        "min(first_date) as first_date",
        "max(last_date) as last_date",
    )
