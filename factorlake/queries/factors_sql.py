"""DuckDB SQL equivalents of the queries in ``factorlake.queries.factors``."""

from factorlake.config import MODEL_INPUTS
from factorlake.queries.fundamentals_sql import winsorize_sql
from factorlake.queries.inputs_sql import (
    SCORABLE_ROWS,
    each,
    finite_or_null,
    log_market_cap,
)

_STORED_INPUTS = ("rev_qoq", "debt_equity", "gross_margin", "market_cap")
_STORED_COLUMNS = (*_STORED_INPUTS, "excess_ret")

_FINITE_ROWS = f"""
SELECT ticker, trade_date, {each(finite_or_null("@") + " AS @", _STORED_INPUTS)}, {log_market_cap("market_cap")} AS market_cap_log
FROM feature_rows
"""

WINSORIZED_FEATURES = winsorize_sql(
    _FINITE_ROWS, "ticker, trade_date", _STORED_INPUTS, "trade_date"
)

ZSCORE_TEMPLATE = """
CASE WHEN count(@) OVER recent = 63 AND min(@) OVER recent < max(@) OVER recent
     THEN (@ - avg(@) OVER recent) / stddev_samp(@) OVER recent END AS @_z"""

ROLLING_ZSCORES = f"""
SELECT ticker, trade_date, {each(ZSCORE_TEMPLATE, MODEL_INPUTS)}
FROM ({_FINITE_ROWS}) WINDOW recent AS (PARTITION BY ticker ORDER BY trade_date ROWS 62 PRECEDING)
"""

_LATEST_READING_AGG = (
    "arg_max(reading, (observed_on, released_on, reading)) FILTER (series = '@') AS @"
)


def build_macro_factors_sql(table_name: str) -> str:
    """Build SQL for the latest macroeconomic indicators published as of each row's trade date in ``table_name``."""
    return f"""
WITH days AS (
    SELECT trade_date, {each(_LATEST_READING_AGG, ["short_rate", "inflation", "output_growth", "credit_spread"])}
    FROM (SELECT DISTINCT trade_date FROM {table_name})
    JOIN macro_series ON released_on <= trade_date AND trade_date - observed_on BETWEEN 0 AND 400
    WHERE isfinite(reading) GROUP BY trade_date
)
SELECT * FROM (SELECT ticker, trade_date FROM {table_name}) LEFT JOIN days USING (trade_date)
"""


MACRO_FACTORS = build_macro_factors_sql("feature_rows")

_AUDIT_TEMPLATE = """
SELECT '@' AS feature, count(*) - count(@) AS null_count, count(*) FILTER (isnan(@)) AS nan_count,
       count(*) FILTER (isinf(@)) AS infinite_count, count(*) FILTER (isfinite(@) AND NOT @_ok) AS undefined_count,
       count(*) FILTER (@_ok) AS usable_count, count(*) FILTER (NOT @_ok AND usable = 4) AS sole_cause
FROM checked
"""

FEATURE_AUDIT = f"""
WITH checked AS (
    SELECT *, {each("coalesce(isfinite(@) AND ('@' <> 'market_cap' OR @ > -1), false) AS @_ok", _STORED_COLUMNS)},
           {each("@_ok::INT", _STORED_COLUMNS, " + ")} AS usable
    FROM feature_rows
)
{each(_AUDIT_TEMPLATE, _STORED_COLUMNS, "UNION ALL")}
"""

FEATURE_DRIFT = f"""
WITH scores AS (
    SELECT date_trunc('month', trade_date)::DATE AS month_start, unnest({list(MODEL_INPUTS)}) AS feature,
           (unnest([{each("@", MODEL_INPUTS)}]) - unnest(scaler.means)) / unnest(scaler.scales) AS z
    FROM ({SCORABLE_ROWS}) JOIN saved_models ON model_name = 'live'
)
SELECT month_start, feature, count(*) AS row_count, avg(z) AS mean_z, stddev_pop(z) AS std_z,
       count(*) FILTER (abs(z) > 3) AS outliers
FROM scores GROUP BY month_start, feature
"""
