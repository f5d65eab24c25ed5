"""DuckDB SQL equivalents of the queries in ``factorlake.queries.fundamentals``."""

from collections.abc import Sequence

from factorlake.config import CONCEPTS
from factorlake.queries.companies_sql import RESOLVED_IDENTIFIERS
from factorlake.queries.inputs_sql import SILVER_ROWS, each

_FILING_ORDER = "fy, replace(fp, 'FY', 'Z')"


def _collapse_reports_sql(
    silver_sql: str, agg_func: str = "last", extra_select: str = ""
) -> str:
    amount_exprs = each(
        f"{agg_func}(@ ORDER BY {_FILING_ORDER}, @) FILTER (@ IS NOT NULL) AS @"
    )
    fiscal_exprs = each(f"{agg_func}(@ ORDER BY {_FILING_ORDER}) AS @", ["fy", "fp"])
    return f"SELECT cik, period_end, {fiscal_exprs}, {amount_exprs} {extra_select} FROM ({silver_sql}) GROUP BY cik, period_end"


def _forward_fill_daily_sql(
    silver_sql: str, lag_days: int, lookback_rows: str, columns: Sequence[str]
) -> str:
    """Build SQL that joins reports to a daily calendar and forward-fills for up to ``lookback_rows`` days."""
    return f"""
WITH reports AS (SELECT *, period_end + {lag_days} AS as_of FROM ({_collapse_reports_sql(silver_sql)})),
days AS (
    SELECT cik, unnest(generate_series(min(as_of), max(as_of), INTERVAL 1 DAY))::DATE AS as_of
    FROM reports GROUP BY cik
)
SELECT cik, as_of, {each("last_value(@ IGNORE NULLS) OVER recent AS @", columns)}
FROM days LEFT JOIN reports USING (cik, as_of)
WINDOW recent AS (PARTITION BY cik ORDER BY as_of ROWS {lookback_rows} PRECEDING)
"""


def build_daily_fundamentals_sql(silver_sql: str) -> str:
    """Build SQL for daily point-in-time fundamentals from ``silver_sql``."""
    return _forward_fill_daily_sql(
        silver_sql, 45, "400", ["period_end", "fy", "fp", *CONCEPTS]
    )


def winsorize_sql(
    source_sql: str, keys: str, columns: Sequence[str], partition_by: str
) -> str:
    """Build SQL that clips ``columns`` to their 1st and 99th percentiles within each ``partition_by`` group."""
    lower_bound, upper_bound = (
        f"quantile_cont(@, {quantile}) OVER peers" for quantile in (0.01, 0.99)
    )
    clipped_exprs = each(
        f"CASE WHEN @ IS NOT NULL THEN least(greatest(@, {lower_bound}), {upper_bound}) END AS @",
        columns,
    )
    return f"SELECT {keys}, {clipped_exprs} FROM ({source_sql}) WINDOW peers AS (PARTITION BY {partition_by})"


SILVER = SILVER_ROWS

SILVER_SUBSET = (
    f"SELECT * FROM ({SILVER}) WHERE cik IN (SELECT cik FROM ({RESOLVED_IDENTIFIERS}))"
)

DAILY_SILVER = _forward_fill_daily_sql(SILVER, 0, "UNBOUNDED", ["fy", "fp", *CONCEPTS])

WINSORIZED_REPORTS = winsorize_sql(
    SILVER, "cik, period_end, fy, fp", CONCEPTS, "fy, fp"
)

COLLAPSED_REPORTS = _collapse_reports_sql(SILVER)

REPORTS_AS_FIRST_FILED = _collapse_reports_sql(
    SILVER,
    "first",
    f", count(DISTINCT (fy, fp)) AS filings, {each('count(DISTINCT @) > 1', separator=' OR ')} AS restated",
)

DAILY_FUNDAMENTALS = build_daily_fundamentals_sql(SILVER)

CONCEPT_COVERAGE = f"""
SELECT fy, concept, count(DISTINCT cik) AS companies,
       count(DISTINCT cik) FILTER (amount IS NOT NULL) AS reporting, reporting / companies AS coverage
FROM ({SILVER}) UNPIVOT INCLUDE NULLS (amount FOR concept IN ({each("@")})) GROUP BY fy, concept
"""

FINANCIAL_RATIOS = f"""
SELECT cik, period_end, net_income / nullif(revenue, 0) AS net_margin, net_income / nullif(assets, 0) AS roa,
       net_income / nullif(equity, 0) AS roe, revenue / nullif(assets, 0) AS asset_turnover,
       liabilities / nullif(assets, 0) AS leverage, (operating_cf - capex) / nullif(revenue, 0) AS fcf_margin,
       (net_income - operating_cf) / nullif(assets, 0) AS accruals
FROM ({COLLAPSED_REPORTS})
"""

PAIRWISE_RATIOS = f"""
WITH amounts AS (SELECT * FROM ({COLLAPSED_REPORTS}) UNPIVOT (amount FOR concept IN ({each("@")}))),
ratios AS (
    SELECT cik, period_end, a.concept AS numerator, b.concept AS denominator, a.amount / b.amount AS ratio
    FROM amounts a JOIN amounts b USING (cik, period_end) WHERE a.concept <> b.concept AND b.amount <> 0
)
SELECT *, ratio - lag(ratio) OVER (PARTITION BY cik, numerator, denominator ORDER BY period_end) AS ratio_change,
       rank() OVER (PARTITION BY date_trunc('quarter', period_end), numerator, denominator ORDER BY ratio)
           AS ratio_rank
FROM ratios
"""

_GROWTH_CONCEPTS = ("revenue", "net_income", "assets", "equity")

YEARLY_REPORT_CHANGES = f"""
WITH filings AS (
    SELECT cik, fy, fp, period_end, {each("max(@) AS @", _GROWTH_CONCEPTS)}
    FROM (SELECT * FROM ({SILVER}) QUALIFY period_end = max(period_end) OVER (PARTITION BY cik, fy, fp))
    GROUP BY ALL
)
SELECT this.cik, this.fy, this.fp, this.period_end,
       {each("this.@ / nullif(earlier.@, 0) - 1 AS @_growth", _GROWTH_CONCEPTS)}
FROM filings this
LEFT JOIN filings earlier ON earlier.cik = this.cik AND earlier.fp = this.fp AND earlier.fy = this.fy - 1
"""
