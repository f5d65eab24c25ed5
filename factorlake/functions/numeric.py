"""Numeric expressions that use null as the only missing-value marker."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from factorlake.functions.columns import ColumnOrName, quoted


def _is_finite_sql(name: str) -> str:
    # Spark orders NaN above infinity, so one comparison rules out both.
    return f"abs({quoted(name)}) < double('inf')"


def is_finite(*names: str) -> Column:
    """Check that none of the named columns is null, NaN or infinite. The result is never null."""
    return F.expr(
        " and ".join(
            f"{quoted(name)} is not null and {_is_finite_sql(name)}" for name in names
        )
    )


def finite_or_null(name: str) -> Column:
    """Replace NaN and infinite values in the named column with null."""
    return F.expr(f"if({_is_finite_sql(name)}, {quoted(name)}, null)")


def relative_change(new: ColumnOrName, old: ColumnOrName) -> Column:
    """Return ``new / old - 1``, or null where ``old`` is zero."""
    return F.try_divide(new, old) - 1


def clip(
    value: Column, lower: Column | float | None, upper: Column | float | None
) -> Column:
    """Clip ``value`` to the given bounds. Null values are preserved and null bounds are ignored."""
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)
