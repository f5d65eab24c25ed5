"""Reader for per-company report files written by external tools or previous runs."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from factorlake import schemas
from factorlake.functions.dates import to_utc_date
from factorlake.sources.files import HadoopPath
from factorlake.sources.foreign_files import read_mixed_schema_files
from factorlake.sources.tables import empty_table, read_table

_COLUMN_ALIASES = {"end": "period_end"}
# Spark error classes for an empty directory, conflicting types across files, and nanosecond timestamps.
_SCHEMA_ERROR_CLASSES = (
    "UNABLE_TO_INFER_SCHEMA",
    "CANNOT_MERGE_SCHEMAS",
    "PARQUET_TYPE_ILLEGAL",
)


def read_bronze(spark: SparkSession, path: str) -> DataFrame:
    """Union the files under ``path`` by column name and cast to the reports schema. Missing columns are null.

    Uses Spark's native reader where possible, and decodes file by file for incompatible types or aliased columns.
    """
    schema = StructType.fromDDL(schemas.REPORTS)
    if not HadoopPath(spark, path).exists():
        return empty_table(spark, schema)
    try:
        raw_df = read_table(spark, path)
    except (PySparkException, Py4JJavaError) as error:
        if not any(error_class in str(error) for error_class in _SCHEMA_ERROR_CLASSES):
            raise
        raw_df = None
    if raw_df is None or _COLUMN_ALIASES.keys() & raw_df.columns:
        return read_mixed_schema_files(spark, path, schemas.REPORTS, _COLUMN_ALIASES)
    if ("period_end", "timestamp") in raw_df.dtypes:
        raw_df = raw_df.withColumn("period_end", to_utc_date("period_end"))
    aligned_df = raw_df.withColumns(
        {name: F.lit(None) for name in schema.names if name not in raw_df.columns}
    )
    return aligned_df.selectExpr(
        *(f"cast({f.name} as {f.dataType.simpleString()}) as {f.name}" for f in schema)
    )
