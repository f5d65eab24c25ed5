"""Helpers for comparing Spark results with DuckDB reference queries."""

from __future__ import annotations

import os
from collections.abc import Iterable

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from factorlake.schemas import INPUT_TABLES


def data_folder(name: str) -> str:
    """Return the path of a sample dataset directory, such as ``sf0.01``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def run_sql(data_dir: str, sql: str, tables: Iterable[str] = INPUT_TABLES) -> pa.Table:
    """Run ``sql`` in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'; SET enable_progress_bar = false")
        for name in tables:
            path = f"{data_dir}/{name}.parquet"
            files = f"{path}/**/*.parquet" if os.path.isdir(path) else path
            connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def _sort_for_comparison(table: pa.Table) -> pa.Table:
    """Sort by non-floating-point columns first, so that rounding cannot change the order of distinct keys."""
    sort_fields = [field for field in table.schema if not pa.types.is_list(field.type)]
    sort_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).combine_chunks()


def _find_mismatch_indices(
    actual: pa.ChunkedArray, expected: pa.ChunkedArray
) -> np.ndarray:
    if pa.types.is_list(actual.type):
        length_mismatches = _find_mismatch_indices(
            pc.list_value_length(actual), pc.list_value_length(expected)
        )
        if len(length_mismatches):
            return length_mismatches
        parent_indices = pc.list_parent_indices(actual).to_numpy()
        return parent_indices[
            _find_mismatch_indices(pc.list_flatten(actual), pc.list_flatten(expected))
        ]
    if pa.types.is_floating(actual.type):
        tolerance = 1e-6 if actual.type == pa.float32() else 2e-9
        is_equal = np.isclose(
            actual.to_numpy(), expected.to_numpy(), tolerance, tolerance, equal_nan=True
        )
    else:
        is_equal = pc.fill_null(pc.equal(actual, expected), True).to_numpy()
    return np.flatnonzero(
        ~is_equal | (actual.is_null().to_numpy() != expected.is_null().to_numpy())
    )


def _normalize_schema(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [
        (f.name, pa.list_(f.type.value_type) if pa.types.is_list(f.type) else f.type)
        for f in table.schema
    ]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and allowing for floating-point rounding."""
    actual, expected = (
        _sort_for_comparison(t.toArrow() if isinstance(t, DataFrame) else t)
        for t in (actual, expected)
    )
    assert _normalize_schema(actual) == _normalize_schema(
        expected
    ), f"{_normalize_schema(actual)} != {_normalize_schema(expected)}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for name in actual.column_names if len(actual) else ():
        mismatches = _find_mismatch_indices(actual[name], expected[name])
        assert not len(mismatches), (
            f"{name} differs in {len(mismatches)} rows: "
            f"{actual.take(mismatches[:2]).to_pylist()} != {expected.take(mismatches[:2]).to_pylist()}"
        )
