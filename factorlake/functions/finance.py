"""Financial formulas for model features and labels. A null operand or a zero denominator yields null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from factorlake.functions.columns import ColumnOrName, as_column


def share_count(
    fast: ColumnOrName, full: ColumnOrName, previous: ColumnOrName
) -> Column:
    """Coalesce a quote's three share counts, treating zero as missing except in the final fallback."""
    zero = F.lit(0)
    return F.coalesce(F.nullif(fast, zero), F.nullif(full, zero), previous)


def market_cap(close: ColumnOrName, shares: ColumnOrName) -> Column:
    """Compute market capitalization as closing price times shares outstanding."""
    return as_column(close) * as_column(shares)


def market_cap_log(cap: ColumnOrName) -> Column:
    """Compute ``ln(1 + cap)`` to put market cap on a scale comparable to the ratios; null where undefined."""
    return F.log1p(cap)


def debt_equity(liabilities: ColumnOrName, equity: ColumnOrName, eps: float) -> Column:
    """Compute the debt-to-equity ratio as liabilities divided by equity."""
    return F.try_divide(liabilities, as_column(equity) + eps)


def gross_margin(cogs: ColumnOrName, revenue: ColumnOrName, eps: float) -> Column:
    """Compute gross margin, the fraction of revenue remaining after cost of goods sold."""
    return 1 - F.try_divide(cogs, as_column(revenue) + eps)


def excess_return(stock_return: ColumnOrName, benchmark_return: ColumnOrName) -> Column:
    """Subtract the benchmark return from the stock return."""
    return as_column(stock_return) - as_column(benchmark_return)


def label_up(excess_ret: ColumnOrName, unknown_label: int | None = None) -> Column:
    """Return 1 if the excess return is positive, ``unknown_label`` if it is null, and 0 otherwise."""
    return F.coalesce((as_column(excess_ret) > 0).cast("int"), F.lit(unknown_label))
