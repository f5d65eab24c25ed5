"""Spark session setup, shared scratch storage and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from factorlake.sources.files import TemporaryFolder

# Maximum size of a broadcast lookup table on each executor, measured in Spark's internal row format.
MAX_BROADCAST_BYTES = 64 << 20
# Compressed bytes per task under :func:`limit_task_size`. Panel data can be up to 20 times larger in memory.
SMALL_TASK_BYTES = 16 << 20
# Number of sorts that may buffer a task's rows at the same time after a shuffle.
_SORTS_PER_TASK = 3

_DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A facts document can be several megabytes, so the default batch of 4096 rows could exhaust a task's memory.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # With the 64 MB default, the JVM and each idle Python worker retain several times that much memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # The JVM does not JIT-compile larger methods, which codegen would otherwise produce for wide factor tables.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Long-running streams would otherwise accumulate checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a call site for every column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for these jobs. Their results do not depend on this configuration."""
    builder = SparkSession.builder.appName("factorlake").config(
        map={**_DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, before adaptive query execution (AQE) coalesces small partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@cache
def _create_session_folder(spark: SparkSession, parent: str) -> str:
    """Create a per-session temporary directory under ``parent`` that is deleted when the session ends."""
    return TemporaryFolder(spark, parent, "factorlake").qualified()


def _get_shared_folder(spark: SparkSession) -> str:
    """Return a directory accessible to all executors, and use it as the checkpoint directory if none is set."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        shared_dir = _create_session_folder(spark, tempfile.gettempdir())
    if checkpoint_dir is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def get_scratch_folder(spark: SparkSession) -> str:
    """Return this session's scratch directory in shared storage. It is deleted when the session ends."""
    return _create_session_folder(spark, _get_shared_folder(spark))


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique scratch path for output that is only needed for the lifetime of the session."""
    return f"{get_scratch_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def limit_task_size(
    spark: SparkSession, input_bytes: int = 0
) -> AbstractContextManager[None]:
    """Return a context manager that limits file and shuffle partition sizes so tasks can sort in memory.

    Spark never splits window partitions, so the shuffle partition count is doubled until ``input_bytes`` fits
    at the target partition size.
    """
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    shuffle_partition_bytes = SMALL_TASK_BYTES // _SORTS_PER_TASK
    size_limits = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": shuffle_partition_bytes,
        "spark.sql.files.maxPartitionBytes": SMALL_TASK_BYTES,
    }
    settings = {
        key: str(limit)
        for key, limit in size_limits.items()
        if parse_bytes(spark.conf.get(key)) > limit
    }
    for key in (
        "spark.sql.shuffle.partitions",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
    ):
        num_partitions = int(spark.conf.get(key) or 0)
        while 0 < num_partitions * shuffle_partition_bytes < input_bytes:
            num_partitions *= 2
            settings[key] = str(num_partitions)
    return with_settings(spark, settings)


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage to avoid recomputation on reuse or executor loss."""
    _get_shared_folder(df.sparkSession)
    return df.checkpoint()


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    """Estimate a value's size in Spark's row format: an 8-byte slot plus any variable-length data."""
    if isinstance(kind, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            F.lit(16).cast("long"),
        )
    if isinstance(kind, ArrayType):
        array_bytes = F.aggregate(
            value,
            F.lit(16).cast("long"),
            lambda acc, x: acc + _estimate_value_bytes(x, kind.elementType),
        )
        return 8 + F.zeroifnull(array_bytes)
    if isinstance(kind, MapType):
        raise TypeError("Tables with maps are not measured for a broadcast.")
    return (
        16 + F.zeroifnull(F.octet_length(value))
        if isinstance(kind, (StringType, BinaryType))
        else F.lit(8)
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Scan a stored or materialized DataFrame and return whether it is small enough to broadcast."""
    size_bytes = df.agg(
        F.sum(_estimate_value_bytes(F.struct("*"), df.schema))
    ).collect()[0][0]
    return (size_bytes or 0) <= MAX_BROADCAST_BYTES


def hint_broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored or materialized DataFrame if it passes :func:`is_broadcastable`."""
    return F.broadcast(df) if is_broadcastable(df) else df


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Materialize a derived lookup table before a join, and broadcast it if it is small enough.

    Spark cannot estimate the size of an aggregate, and would shuffle the large side of the join first.
    A large lookup table is returned as a plain scan, which lets AQE split skewed partitions in the
    resulting shuffle join.
    """
    return hint_broadcast_if_small(materialize(lookup_df))


def repartition_for_skewed_join(aggregated_df: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it to skewed data on its grouping keys.

    Otherwise the join runs in the same stage as the aggregation, where AQE cannot split skewed partitions.
    """
    return aggregated_df.hint("rebalance")


def estimate_scan_bytes(df: DataFrame) -> int:
    """Return the total size of the source files of ``df``, counting each table once, without running a job."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    nodes = (leaves.apply(index) for index in range(leaves.size()))
    sources = [
        node.relation() for node in nodes if node.nodeName() == "LogicalRelation"
    ]
    file_indexes = [
        source.location()
        for source in sources
        if source.getClass().getSimpleName() == "HadoopFsRelation"
    ]
    return sum(
        {
            file_index.rootPaths().toString(): file_index.sizeInBytes()
            for file_index in file_indexes
        }.values()
    )


def ensure_parallelism(scan_df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a plain scan before expensive processing if it has too few partitions to use every core."""
    parallelism = scan_df.sparkSession.sparkContext.defaultParallelism
    return (
        scan_df
        if scan_df.rdd.getNumPartitions() >= parallelism
        else scan_df.repartition(parallelism, *keys)
    )
