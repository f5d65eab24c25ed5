"""Readers for small, externally written Parquet files, one per symbol or company, with inconsistent schemas.

Spark's Parquet reader requires consistent column names and types across files. These files may have the
symbol in their column names, nanosecond timestamps, or a mix of numeric and string keys. Spark
distributes them to tasks as binary content, and Arrow decodes them one at a time.
"""

from __future__ import annotations

import ast
import sys
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from factorlake import schemas
from factorlake.sources.folders import Folder

# Pickle by value: tasks call ``parse_label_levels``, and this package may not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def parse_label_levels(column_name: str) -> list[str | None]:
    """Parse a column name into its levels. pandas stores MultiIndex labels as strings like ``('Close', 'ABC')``."""
    try:
        label = (
            ast.literal_eval(column_name)
            if column_name.startswith("(")
            else column_name
        )
    except (SyntaxError, ValueError):
        return [column_name]
    if not isinstance(label, tuple):
        return [column_name]
    return [None if level is None else str(level) for level in label]


def frame_id_columns() -> list[Column]:
    """Return the ``frame_id`` and ``file_name`` columns derived from ``relative_path``."""
    path = F.col("relative_path")
    return [
        F.xxhash64(path).alias("frame_id"),
        F.substring_index(path, "/", -1).alias("file_name"),
    ]


def read_price_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``<symbol>.parquet`` files as full price frames. Use ``read_price_closes`` to decode only close prices."""
    return decode_price_frames(Folder(spark, path, ".parquet").contents())


def decode_price_frames(files: DataFrame) -> DataFrame:
    """Decode each file's ``content`` into one row holding its timestamps and labelled columns.

    The first date or timestamp column is used as the index, and the numeric columns become the frame's columns.
    A file that cannot be decoded produces a frame with no columns and the error message in ``problem``.
    """
    schema = f"{schemas.PRICE_FRAMES}, problem string"
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def extract_index_nanos(table: pa.Table) -> pa.Array:
        for column in table.columns:
            if pa.types.is_timestamp(column.type) or pa.types.is_date(column.type):
                return column.combine_chunks().cast(pa.timestamp("ns")).cast(pa.int64())
        return pa.nulls(len(table), pa.int64())

    def to_price_frame(table: pa.Table) -> list[pa.Array]:
        columns = zip(table.column_names, table.columns)
        numeric_cols = [
            (name, c)
            for name, c in columns
            if pa.types.is_floating(c.type) or pa.types.is_integer(c.type)
        ]
        chunks = [
            chunk
            for _, column in numeric_cols
            for chunk in column.cast(pa.float64(), safe=False).chunks
        ]
        offsets = [len(table) * i for i in range(len(numeric_cols) + 1)]
        cells = pa.ListArray.from_arrays(
            offsets, pa.chunked_array(chunks, pa.float64()).combine_chunks()
        )
        labels = pa.array(
            [parse_label_levels(name) for name, _ in numeric_cols],
            pa.list_(pa.string()),
        )
        arrays = extract_index_nanos(table), pa.StructArray.from_arrays(
            [labels, cells], ["levels", "cells"]
        )
        return [pa.ListArray.from_arrays([0, len(array)], array) for array in arrays]

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, content in enumerate(batch["content"]):
                try:
                    table = pq.ParquetFile(pa.BufferReader(content.as_buffer())).read(
                        use_threads=False
                    )
                    frame, error_msg = to_price_frame(table), None
                except (pa.ArrowException, OSError) as error:
                    frame, error_msg = to_price_frame(pa.table({})), str(error)
                yield pa.record_batch(
                    [*batch.slice(row_index, 1).columns[:2], *frame, [error_msg]],
                    schema=arrow_schema,
                )

    return files.select(*frame_id_columns(), "content").mapInArrow(
        decode_batches, schema
    )


def read_mixed_schema_files(
    spark: SparkSession, path: str, schema: str, aliases: dict[str, str] | None = None
) -> DataFrame:
    """Read files with inconsistent column types, casting each to ``schema``. Missing columns are null.

    ``aliases`` maps alternative source column names to their names in ``schema``.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    aliases = aliases or {}

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                for file_batch in pq.ParquetFile(
                    pa.BufferReader(content.as_buffer())
                ).iter_batches(use_threads=False):
                    source_cols = {
                        aliases.get(name, name): file_batch[name]
                        for name in file_batch.column_names
                    }
                    nulls = pa.nulls(len(file_batch))
                    columns = [
                        source_cols.get(field.name, nulls).cast(field.type, safe=False)
                        for field in arrow_schema
                    ]
                    yield pa.record_batch(columns, schema=arrow_schema)

    return (
        Folder(spark, path, ".parquet")
        .contents()
        .select("content")
        .mapInArrow(decode_batches, schema)
    )
