"""Row counts and summary statistics for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlake.operators import tables
from factorlake.operators.reports import normalize_keys
from factorlake.plans.lake import Lake
from factorlake.plans.landing import publish_inventory
from factorlake.queries.inputs import Inputs
from factorlake.schemas import CORE_TABLES


def parquet_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's row count from its Parquet footers, and save the per-file inventory as a report."""
    inventory_df = publish_inventory(
        Lake.scratch(spark), data_dir, [f"{name}.parquet" for name in CORE_TABLES]
    )
    row_counts_df = inventory_df.select(
        F.substring_index("relative_path", ".parquet", 1).alias("table_name"),
        "row_count",
    )
    zero_counts_df = spark.range(1).select(
        F.explode(F.lit(list(CORE_TABLES))), F.lit(0)
    )
    return (
        row_counts_df.union(zero_counts_df)
        .groupBy("table_name")
        .agg(F.sum("row_count").alias("row_count"))
    )


def table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, entity count, maximum rows per entity and date range of each stage table."""
    inputs = Inputs(spark, data_dir)
    summaries = {
        "stored_reports": tables.table_summary(
            normalize_keys(inputs["stored_reports"]), "cik", "period_end"
        )
    }
    for name in ("price_bars", "feature_rows", "forecasts"):
        summaries[name] = tables.table_summary(inputs[name], "ticker", "trade_date")
    return tables.union_tables(
        summary_df.select(F.lit(name).alias("table_name"), "*")
        for name, summary_df in summaries.items()
    )
