"""Run NumPy kernels in Spark tasks on Arrow batch slices with a fixed target size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from factorlake.llm.arrays import run_start_mask, sizes_to_offsets

# A kernel's intermediate arrays are tens of times this size and mostly fit in the CPU cache.
SLICE_BYTES = 1 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = "8m"

Columns = Mapping[str, Any]


def iter_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a string or list column into row slices that exceed ``limit`` elements by at most their last row."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(column.type) else pc.binary_length
    )
    start_offsets = sizes_to_offsets(pc.fill_null(length_fn(column), 0).to_numpy())[:-1]
    boundaries = [
        *np.flatnonzero(run_start_mask(start_offsets // limit)).tolist(),
        len(column),
    ]
    return map(slice, boundaries, boundaries[1:])


def lists(values: Any, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def numbers(batch: pa.RecordBatch | pa.StructArray, *names: str) -> list[np.ndarray]:
    """Convert the named columns to NumPy arrays. The columns must not contain nulls."""
    get_column = batch.field if isinstance(batch, pa.StructArray) else batch.column
    return [get_column(name).to_numpy(zero_copy_only=False) for name in names]


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def to_array(values: Any, data_type: pa.DataType) -> pa.Array:
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    return pa.RecordBatch.from_arrays(
        [to_array(columns[field.name], field.type) for field in schema], schema=schema
    )


def use_small_batches(spark: SparkSession) -> None:
    """Set a small Arrow batch size unless the session already configures one.

    By default a batch of text is 64 MB, and the JVM and each idle worker retain several times that much memory.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_SIZE)


def _parse_schema(schema: str) -> tuple[StructType, pa.Schema]:
    """Parse a kernel's DDL output schema into Spark and Arrow schemas."""
    spark_schema = StructType.fromDDL(schema)
    return spark_schema, to_arrow_schema(spark_schema)


def map_column(
    kernel: Callable[[pa.Array], Columns],
    schema: str,
    column: Column,
    limit: int = SLICE_BYTES,
) -> Column:
    """Apply ``kernel`` to ``column`` one slice at a time, returning a struct column with the given ``schema``."""
    spark_schema, arrow_schema = _parse_schema(schema)

    def apply(values: pa.Array) -> pa.Array:
        batches = [
            _to_record_batch(kernel(values[rows]), arrow_schema)
            for rows in iter_slices(values, limit)
        ]
        pa.default_memory_pool().release_unused()
        return pa.chunked_array(
            [batch.to_struct_array() for batch in batches], pa.struct(arrow_schema)
        ).combine_chunks()

    return F.arrow_udf(apply, spark_schema)(column)


def map_partitions(
    df: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``kernel`` to each partition's iterator of Arrow batches."""
    spark_schema, arrow_schema = _parse_schema(schema)
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in kernel(batches)
        ),
        spark_schema,
    )


def map_slices(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], Columns],
    schema: str,
    by: str,
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``kernel`` to batch slices that each contain about ``limit`` bytes of the column ``by``."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            kernel(batch[rows])
            for batch in batches
            for rows in iter_slices(batch[by], limit)
        )

    return map_partitions(df, apply, schema)


def map_sorted_groups(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], Columns],
    schema: str,
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Repartition ``df`` by ``keys``, sort each partition, and apply ``kernel`` to batches of complete groups.

    The keys must be numeric, and the caller is responsible for bounding the group size.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending_group = None
        for batch in batches:
            batch = (
                batch
                if pending_group is None
                else pa.concat_batches([pending_group, batch])
            )
            last_group_start = np.flatnonzero(run_start_mask(*numbers(batch, *keys)))[
                -1
            ]
            if last_group_start:
                yield kernel(batch.slice(0, last_group_start))
            pending_group = batch.slice(last_group_start)
        if pending_group is not None:
            yield kernel(pending_group)

    return map_partitions(
        df.repartition(*keys).sortWithinPartitions(*keys, *order), apply, schema
    )


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as top-level columns, replacing existing columns with the same names."""
    names = df.select(struct).schema[0].dataType.names
    return df.withColumns({name: struct[name] for name in names})


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for n in range(len(existing_names) + 1)
        if (name := f"{prefix}_{n}") not in existing_names
    )
