"""Intermediate tables for multi-step jobs, stored in the cluster's shared scratch directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factorlake.session import get_scratch_folder, new_scratch_path, with_settings
from factorlake.sources.files import TemporaryFolder

_STEP_SPARK_CONF = {
    # A step's shuffle files are no longer needed once its table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to avoid sorting when every partition on one side is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
COMPACT_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    # A single row can be several megabytes, so the writer must check its buffer sizes from the first row.
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(32 << 20),
}


class Workspace:
    """Truncates lineage by writing intermediate tables, so a lost executor only forces retries in the current step.

    When used as a context manager, it deletes its intermediate tables on exit. Results are kept.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folders: dict[DataFrame, TemporaryFolder] = {}

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_: object) -> None:
        self.release(*self._folders)

    def table(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` and return a DataFrame that is valid until it is released or the workspace exits."""
        folder = TemporaryFolder(self._spark, get_scratch_folder(self._spark), "step")
        table_df = self._write(df, f"{folder}/rows")
        self._folders[table_df] = folder
        return table_df

    def result(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` and return a DataFrame that is valid for the lifetime of the session."""
        return self._write(df, new_scratch_path(self._spark, "result"))

    def release(self, *tables: DataFrame) -> None:
        """Delete intermediate tables that later steps no longer need."""
        for table_df in tables:
            self._folders.pop(table_df).discard()

    def _write(self, df: DataFrame, path: str) -> DataFrame:
        with with_settings(self._spark, _STEP_SPARK_CONF):
            df.write.options(**COMPACT_WRITE_OPTIONS).parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)
