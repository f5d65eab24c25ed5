"""Read and write Parquet tables with explicit schemas."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from factorlake.functions.columns import records_literal
from factorlake.schemas import INPUT_TABLES
from factorlake.sources.files import HadoopPath


def read_table(
    spark: SparkSession, path: str, schema: str | StructType | None = None
) -> DataFrame:
    """Read a Parquet file or directory, matching columns by name. Columns missing from a file are read as null.

    If no schema is given, the schemas of all files are merged.
    """
    reader = (
        spark.read.option("mergeSchema", True)
        if schema is None
        else spark.read.schema(schema)
    )
    return reader.parquet(path)


def get_input_path(data_dir: str, name: str) -> str:
    """Return the path of the input table ``name`` under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``name`` with its declared schema."""
    return read_table(spark, get_input_path(data_dir, name), INPUT_TABLES[name])


def read_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory or any of its subdirectories."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from query plans."""
    return (
        spark.range(1)
        .limit(0)
        .select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in schema))
    )


def read_table_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a table with :func:`read_table`, or return an empty DataFrame if it does not exist yet."""
    if HadoopPath(spark, path).exists():
        return read_table(spark, path, schema)
    return empty_table(spark, StructType.fromDDL(schema))


def write_table(df: DataFrame, path: str, **options: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df``, and read it back."""
    df.write.options(**options).mode("overwrite").parquet(path)
    return read_table(df.sparkSession, path, df.schema)


def summary_table(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Build a DataFrame from a few records, such as a learning curve. Evaluating it needs no Python worker."""
    return spark.range(1, numPartitions=1).select(
        F.inline(records_literal(records, schema))
    )
