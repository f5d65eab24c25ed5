"""Row counts of the Parquet files in a data lake."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from factorlake.session import materialize, with_settings
from factorlake.sources.folders import Folder, collect_paths

# Summary files from legacy writers. Their footers hold the row counts of neighbouring data files.
_SUMMARY_FILES = ("_metadata", "_common_metadata")
# Upper bound on the size of a zero-row Parquet file, which contains only a footer.
_MAX_EMPTY_TABLE_BYTES = 64 << 20
# A very high open cost prevents file splitting and packs up to 1,000 files into each task.
_NO_FILE_SPLIT_CONF = {
    "spark.sql.files.openCostInBytes": "1t",
    "spark.sql.files.maxPartitionBytes": "1000t",
}


def _footer_row_count(content: Column) -> Column:
    """Return the row count from the Parquet footer in binary ``content``, or null if it cannot be decoded."""

    def read_row_count(file: pa.Scalar) -> int | None:
        try:
            return (
                pq.read_metadata(pa.BufferReader(file.as_buffer())).num_rows
                if file.is_valid
                else None
            )
        except (pa.ArrowException, OSError):
            return None

    def read_row_counts(files: pa.Array) -> pa.Array:
        return pa.array(map(read_row_count, files), pa.int64())

    return F.arrow_udf(read_row_counts, "bigint")(content)


def _diagnose_files(folder: Folder, paths: Sequence[str]) -> DataFrame:
    """Classify files as empty tables, corrupt or non-Parquet. A file that cannot be opened here fails the job."""
    files = folder.scan("binaryFile", folder.binary_schema(), paths).filter(
        F.col("length") <= _MAX_EMPTY_TABLE_BYTES
    )
    has_magic_bytes = F.startswith("content", F.lit(b"PAR1"))
    row_count = _footer_row_count(F.when(has_magic_bytes, F.col("content")))
    inspected_df = files.select(
        "relative_path",
        row_count.alias("row_count"),
        has_magic_bytes.alias("claims_parquet"),
    )
    rejection_reason = F.expr(
        "case when row_count is null then if(claims_parquet, 'damaged footer', 'no footer') end"
    )
    inventory = folder.manifest(paths).join(inspected_df, "relative_path", "left")
    return inventory.select(
        "relative_path", "row_count", rejection_reason.alias("problem")
    )


def file_inventory(
    spark: SparkSession, root: str, entries: Sequence[str] = ("",)
) -> DataFrame:
    """List each file under ``root``, optionally limited to ``entries``, with its ``row_count`` or ``problem``.

    Parquet files are identified by their footer, not their name. Spark counts rows without reading any
    column data. Only files that return no rows are inspected in a second pass.
    """
    folder = Folder(spark, root, entries=entries)
    with with_settings(spark, _NO_FILE_SPLIT_CONF):
        scan_df = folder.scan(
            "parquet", StructType.fromDDL("no_such_column int"), ignoreCorruptFiles=True
        )
        inventory = materialize(
            scan_df.groupBy("relative_path").agg(F.count("*").alias("row_count"))
        )
    inventory = inventory.withColumn("problem", F.lit(None).cast("string"))
    if uncounted_paths := collect_paths(
        folder.manifest().join(inventory, "relative_path", "left_anti")
    ):
        inventory = inventory.union(_diagnose_files(folder, uncounted_paths))
    skipped_files = folder.manifest(folder.skipped).select(
        "relative_path", F.lit(None), F.lit("unfinished")
    )
    is_summary = F.substring_index("relative_path", "/", -1).isin(*_SUMMARY_FILES)
    return inventory.union(skipped_files).select(
        "relative_path",
        F.when(~is_summary, F.col("row_count")).alias("row_count"),
        F.when(is_summary, "summary of other files")
        .otherwise(F.col("problem"))
        .alias("problem"),
    )


def filter_parquet_files(inventory: DataFrame) -> DataFrame:
    """Return ``relative_path`` and ``row_count`` for the Parquet files in a :func:`file_inventory` result."""
    return inventory.filter(F.isnull("problem")).drop("problem")


def parquet_inventory(
    spark: SparkSession, root: str, entries: Sequence[str] = ("",)
) -> DataFrame:
    """Return ``relative_path, row_count`` for each Parquet file under ``root``, optionally limited to ``entries``."""
    return filter_parquet_files(file_inventory(spark, root, entries))
