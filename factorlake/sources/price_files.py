"""Read close prices from per-symbol files with Spark's native Parquet reader.

The reader requires one schema per scan, but each file has its own. Footers are therefore read first to select each
file's index and close columns. Files with matching types for those columns are then scanned together with a pruned
schema, so no other column is decoded and no prices are deserialized in Python.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from factorlake.functions.columns import quoted
from factorlake.functions.dates import ticks_to_utc_date, to_utc_date
from factorlake.operators import prices
from factorlake.operators.cleaning import nonfinite_to_null
from factorlake.operators.tables import union_tables
from factorlake.session import hint_broadcast_if_small, materialize, with_settings
from factorlake.sources.folders import Folder
from factorlake.sources.foreign_files import (
    decode_price_frames,
    frame_id_columns,
    parse_label_levels,
)

# Limits on distinct close column names per scan, and on scans per job.
NAMES_PER_SCAN = 64
SCANS_PER_JOB = 32

# Arrow-to-Spark type mappings. Timestamps other than INT96 are read as raw epoch ticks.
_CLOSE_TYPES = {"double": "double", "float": "float", "int64": "bigint", "int32": "int"}
_INDEX_TYPES = {
    "date": "date",
    "INT96": "timestamp",
    "ms": "bigint",
    "us": "bigint",
    "ns": "bigint",
}
_TICKS_PER_SECOND = {"ms": 10**3, "us": 10**6, "ns": 10**9}
_FOOTER_SCHEMA = (
    "index_name string, index_type string, problem string, "
    "frame_columns array<struct<levels: array<string>, stored_name: string, stored_type: string>>"
)
# A Parquet file ends with the footer length (4 bytes, little-endian) followed by 4 magic bytes.
_FOOTER_LENGTH_EXPR = " + ".join(
    f"bigint(conv(hex(substr(content, {n - 8}, 1)), 16, 10)) * {256**n}"
    for n in range(4)
)


class PriceFiles(NamedTuple):
    """The ``closes``, in the schema of :func:`prices.extract_closes`, and the ``rejected`` files with reasons."""

    closes: DataFrame
    rejected: DataFrame


class _PriceFileLayout(NamedTuple):
    index_name: str | None
    index_type: str | None
    close_type: str


def _read_footers(folder: Folder) -> DataFrame:
    """Read each file's price frame metadata. ``stored_type`` is null for columns Spark cannot read natively."""
    footer_schema = StructType.fromDDL(_FOOTER_SCHEMA)
    arrow_type = to_arrow_type(footer_schema)
    close_types = _CLOSE_TYPES

    def parse_footer(footer_bytes: pa.Scalar) -> dict:
        try:
            file = pq.ParquetFile(pa.BufferReader(b"PAR1" + footer_bytes.as_py()))
            schema = file.schema_arrow
            physical_types = {
                column.path: column.physical_type for column in file.schema
            }
        except (pa.ArrowException, OSError) as error:
            return {"frame_columns": [], "problem": str(error)}
        index = next(
            (
                f
                for f in schema
                if pa.types.is_timestamp(f.type) or pa.types.is_date(f.type)
            ),
            None,
        )
        duplicate_names = {
            name for name in schema.names if schema.names.count(name) > 1
        }
        footer, is_ambiguous = {}, False
        if index is not None:
            index_type = (
                "INT96"
                if physical_types[index.name] == "INT96"
                else getattr(index.type, "unit", "date")
            )
            footer, is_ambiguous = {
                "index_name": index.name,
                "index_type": index_type,
            }, index.name in duplicate_names
        footer["frame_columns"] = [
            (
                parse_label_levels(f.name),
                f.name,
                (
                    None
                    if is_ambiguous or f.name in duplicate_names
                    else close_types.get(str(f.type))
                ),
            )
            for f in schema
            if pa.types.is_floating(f.type) or pa.types.is_integer(f.type)
        ]
        return footer

    def parse_footers(raw_footers: pa.Array) -> pa.Array:
        return pa.array(map(parse_footer, raw_footers), arrow_type)

    footer_bytes = F.expr(
        f"substr(content, -int(least({_FOOTER_LENGTH_EXPR} + 8, length(content))))"
    )
    footers = folder.contents().select(
        "relative_path",
        F.arrow_udf(parse_footers, footer_schema)(footer_bytes).alias("footer"),
    )
    return footers.select("relative_path", *frame_id_columns(), "footer.*")


def _scan(
    folder: Folder, layout: _PriceFileLayout, files: dict[str, list[str]]
) -> DataFrame:
    """Scan ``files``, a mapping of close column name to paths. Each file must contain only one of those columns."""
    column_defs = [f"{quoted(name)} {layout.close_type}" for name in files]
    trade_date = F.lit(None).cast("date")
    if layout.index_name is not None:
        column_defs.append(
            f"{quoted(layout.index_name)} {_INDEX_TYPES[layout.index_type]}"
        )
        trade_date = F.col(quoted(layout.index_name))
    if layout.index_type == "INT96":
        trade_date = to_utc_date(trade_date)
    elif layout.index_type in _TICKS_PER_SECOND:
        trade_date = ticks_to_utc_date(trade_date, _TICKS_PER_SECOND[layout.index_type])
    paths = [path for path_group in files.values() for path in path_group]
    return folder.scan(
        "parquet", StructType.fromDDL(", ".join(column_defs)), paths
    ).select(
        "relative_path",
        F.col("_metadata.row_index").cast("int").alias("pos"),
        trade_date.alias("trade_date"),
        F.coalesce(*map(quoted, files)).cast("double").alias("adj_close"),
    )


def build_native_scans(folder: Folder, chosen: DataFrame) -> Iterator[DataFrame]:
    """Yield scans that together read each file's selected ``close`` column exactly once.

    Column names containing the symbol are unique to one file, so many can share a scan. A name that also appears as an
    unselected column in some file, such as ``Close`` alongside ``Adj Close``, needs a separate scan.
    """
    unselected_sql = "array_append(array_remove(frame_columns.stored_name, close.stored_name), index_name)"
    unselected_df = chosen.selectExpr(
        f"explode({unselected_sql}) as stored_name", "true as apart"
    ).distinct()
    files = chosen.select(
        "relative_path",
        "index_name",
        "index_type",
        "close.stored_type",
        "close.stored_name",
    )
    groups: dict[tuple[_PriceFileLayout, str | None], dict[str, list[str]]] = (
        defaultdict(lambda: defaultdict(list))
    )
    for name, path, *layout, needs_separate_scan in files.join(
        unselected_df, "stored_name", "left"
    ).toLocalIterator():
        groups[_PriceFileLayout(*layout), name if needs_separate_scan else None][
            name
        ].append(path)
    for (layout, _), paths_by_column in groups.items():
        for names in _split_into_batches(sorted(paths_by_column), NAMES_PER_SCAN):
            yield _scan(folder, layout, {name: paths_by_column[name] for name in names})


def _split_into_batches(items: Sequence, size: int) -> list[Sequence]:
    return [items[start : start + size] for start in range(0, len(items), size)]


def read_price_closes(spark: SparkSession, path: str) -> PriceFiles:
    """Read adjusted close prices from all ``<symbol>.parquet`` files under ``path``. Every file is read or rejected.

    Falls back to Arrow for the rare file with a duplicate index or close column name, or with a close column type
    that Spark does not support.
    """
    folder = Folder(spark, path, ".parquet")
    footers = materialize(_read_footers(folder))
    selected_files = prices.select_close(prices.flatten_column_names(footers)).filter(
        F.isnotnull("close")
    )
    fallback_files = selected_files.filter(F.isnull("close.stored_type"))
    close_dfs = [
        prices.extract_closes(decode_price_frames(folder.contents(fallback_files)))
    ]

    native_files = selected_files.filter(F.isnotnull("close.stored_type"))
    file_metadata = native_files.select(
        "relative_path",
        "frame_id",
        prices.ticker_from_filename(),
        F.col("close.name").alias("close_column"),
    )
    with with_settings(spark, {"spark.sql.caseSensitive": "true"}):
        scan_batches = _split_into_batches(
            list(build_native_scans(folder, native_files)), SCANS_PER_JOB
        )
        batch_dfs = [materialize(union_tables(scans)) for scans in scan_batches]
    if batch_dfs:
        enriched_df = union_tables(batch_dfs).join(
            hint_broadcast_if_small(file_metadata), "relative_path"
        )
        close_dfs.append(nonfinite_to_null(enriched_df.drop("relative_path")))
    return PriceFiles(union_tables(close_dfs), prices.frames_without_close(footers))
