"""Missing-value handling and fail-fast input validation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlake.functions.numeric import finite_or_null, is_finite


class UnusableInputError(ValueError):
    """Raised when a job's input is empty or invalid."""


def nonfinite_to_null(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Replace NaN and infinite values with null in ``cols`` (default: all floating-point columns)."""
    if cols is None:
        cols = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    return df.withColumns({name: finite_or_null(name) for name in cols})


def drop_incomplete(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with a null or non-finite value in any of ``cols``."""
    return df.filter(is_finite(*cols))


def raise_on_nonfinite(counts: Mapping[str, int]) -> None:
    """Raise :class:`UnusableInputError` if any column has a nonzero count of null or non-finite values."""
    if invalid_counts := {name: count for name, count in counts.items() if count}:
        raise UnusableInputError(
            f"A non-finite value remains after cleaning. Rows affected: {invalid_counts}"
        )


def check_finite(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return ``df`` if ``cols`` are all finite; otherwise raise :class:`UnusableInputError` with per-column counts."""
    raise_on_nonfinite(
        dict(
            zip(cols, df.agg(*(F.count_if(~is_finite(name)) for name in cols)).first())
        )
    )
    return df


def require_rows(df: DataFrame, message: str) -> DataFrame:
    """Return ``df``, or raise :class:`UnusableInputError` with ``message`` if it is empty."""
    if df.isEmpty():
        raise UnusableInputError(message)
    return df
