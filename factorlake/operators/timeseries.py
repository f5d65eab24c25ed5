"""Per-entity resampling, forward-fill and lag/lead operators for panel data.

``by`` is the entity column and ``on`` is the date column. Consecutive operators on the same two columns
share one shuffle and one sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from factorlake.functions.numeric import relative_change


def date_ordered_window(by: str, on: str) -> WindowSpec:
    """Return a window partitioned by entity and ordered by ascending date."""
    return Window.partitionBy(by).orderBy(on)


def cumulative_window(by: str, on: str) -> WindowSpec:
    """Return a window from an entity's first row to the current row."""
    return date_ordered_window(by, on).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def resample_daily(df: DataFrame, by: str, on: str, hold: bool = False) -> DataFrame:
    """Resample to one row per calendar day from each entity's first date to its last.

    Inserted rows have null values, or repeat the previous row if ``hold`` is set. Each input row is exploded
    into the days before the next one, so the daily rows are never shuffled.
    """
    last_day = F.coalesce(
        F.date_sub(F.lead(on).over(date_ordered_window(by, on)), 1), on
    )
    daily = df.withColumn("_last_day", last_day).withColumn(
        "_day", F.explode(F.sequence(on, "_last_day"))
    )
    if not hold:
        is_observed = F.col("_day") == F.col(on)
        daily = daily.withColumns(
            {c: F.when(is_observed, F.col(c)) for c in df.columns if c not in (by, on)}
        )
    return daily.withColumn(on, F.col("_day")).select(*df.columns)


def forward_fill(df: DataFrame, by: str, on: str, cols: Sequence[str]) -> DataFrame:
    """Replace nulls in ``cols`` with the last non-null value, regardless of its age."""
    window = cumulative_window(by, on)
    return df.withColumns(
        {name: F.last(name, ignorenulls=True).over(window) for name in cols}
    )


def forward_fill_limited(
    df: DataFrame, by: str, on: str, cols: Sequence[str], limit: int
) -> DataFrame:
    """Like :func:`forward_fill`, but fill at most ``limit`` rows after each non-null value."""
    window = cumulative_window(by, on)
    row_number = F.col("_row")
    fill_exprs = {}
    for name in cols:
        last_valid_row = F.max(F.when(F.isnotnull(name), row_number)).over(window)
        fill_exprs[name] = F.when(
            row_number - last_valid_row <= limit,
            F.last(name, ignorenulls=True).over(window),
        )
    return (
        df.withColumn("_row", F.row_number().over(window))
        .withColumns(fill_exprs)
        .drop("_row")
    )


def pct_change(
    df: DataFrame, by: str, on: str, col: str, periods: int, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the relative change in ``col`` from ``periods`` rows earlier."""
    return df.withColumn(
        output_col,
        relative_change(col, F.lag(col, periods).over(date_ordered_window(by, on))),
    )


def lead_values(
    df: DataFrame, by: str, on: str, cols: Sequence[str], horizon: int
) -> DataFrame:
    """Add ``<col>_ahead`` with each column's value ``horizon`` rows later, regardless of date gaps."""
    window = date_ordered_window(by, on)
    return df.withColumns(
        {f"{name}_ahead": F.lead(name, horizon).over(window) for name in cols}
    )
