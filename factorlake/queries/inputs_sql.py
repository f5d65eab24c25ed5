"""Shared DuckDB SQL fragments. They expect views named after the input tables."""

from __future__ import annotations

from collections.abc import Iterable

from factorlake.config import CONCEPTS


def each(template: str, names: Iterable[str] = CONCEPTS, separator: str = ", ") -> str:
    """Substitute each name for ``@`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.replace("@", name) for name in names)


def cik(expr: str) -> str:
    """Build a SQL expression that normalizes a CIK to 10 zero-padded digits."""
    return f"(repeat('0', 10 - length(ltrim({expr}, '0'))) || ltrim({expr}, '0'))"


def finite_or_null(expr: str) -> str:
    """Build a SQL expression that replaces NaN and infinite values with null."""
    return f"(CASE WHEN isfinite({expr}) THEN {expr} END)"


def is_digits(expr: str) -> str:
    """Build a SQL predicate that checks whether ``expr`` is a string of digits."""
    return f"regexp_full_match({expr}, '[0-9]+')"


def log_market_cap(market_cap: str) -> str:
    """Build a SQL expression for ``ln(1 + market_cap)``, or null where it is undefined."""
    return f"ln(CASE WHEN {market_cap} > -1 AND isfinite({market_cap}) THEN 1 + {market_cap} END)"


SILVER_ROWS = f"""
SELECT {cik("cik")} AS cik, period_end, fy, fp, {each(finite_or_null("@") + " AS @")} FROM stored_reports
"""

LISTINGS = f"""
SELECT ticker, {cik("cik")} AS cik,
       CASE WHEN {is_digits("shares_outstanding")} THEN shares_outstanding::DOUBLE END AS shares
FROM universe
"""

CURRENT_BARS = f"""
SELECT DISTINCT ticker, trade_date, {each(finite_or_null("@") + " AS @", ["open_px", "high_px", "low_px", "close_px"])},
       volume
FROM price_bars
WHERE (ticker, fetched_at) IN (SELECT (ticker, max(fetched_at)) FROM price_bars GROUP BY ticker)
  AND trade_date >= DATE '2010-01-01'
"""

SCORABLE_ROWS = f"""
SELECT *, {log_market_cap("market_cap")} AS market_cap_log FROM feature_rows
WHERE isfinite(rev_qoq) AND isfinite(debt_equity) AND isfinite(gross_margin) AND market_cap_log IS NOT NULL
"""

TRAINABLE_ROWS = f"SELECT * FROM ({SCORABLE_ROWS}) WHERE isfinite(excess_ret)"

CURRENT_FORECASTS = """
SELECT ticker, trade_date, pred_excess_ret
FROM (SELECT DISTINCT ON (ticker, trade_date) * FROM forecasts ORDER BY scored_at DESC)
WHERE isfinite(pred_excess_ret)
"""

FORECAST_PAIRS = f"""
SELECT ticker, trade_date, pred_excess_ret::DOUBLE AS predicted, excess_ret AS realized
FROM ({CURRENT_FORECASTS}) JOIN feature_rows USING (ticker, trade_date)
WHERE isfinite(excess_ret)
"""
