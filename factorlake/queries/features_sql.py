"""DuckDB SQL equivalents of the queries in ``factorlake.queries.features``."""

from collections.abc import Sequence

from factorlake.config import CONCEPTS, MODEL_INPUTS
from factorlake.operators.enterprise_value import (
    BALANCES,
    FLOWS,
    REPORTED_BALANCES,
    REPORTED_FLOWS,
)
from factorlake.operators.factors import WIDE_FACTORS
from factorlake.queries.factors_sql import ZSCORE_TEMPLATE, build_macro_factors_sql
from factorlake.queries.filings_sql import (
    BRONZE,
    CURRENT_RECORDS,
    COMBINED_FACTS,
    REFRESHED_BRONZE,
    build_preferred_records_sql,
    build_tag_table_sql,
    build_ttm_sql,
)
from factorlake.queries.fundamentals_sql import (
    COLLAPSED_REPORTS,
    DAILY_FUNDAMENTALS,
    SILVER,
    build_daily_fundamentals_sql,
)
from factorlake.queries.inputs_sql import (
    CURRENT_BARS,
    LISTINGS,
    each,
    finite_or_null,
    log_market_cap,
)
from factorlake.queries.market_sql import BENCHMARK_CALENDAR, DATED_MARKET_CAP

_UNIVERSE_BARS = f"SELECT * FROM ({CURRENT_BARS}) JOIN ({LISTINGS}) USING (ticker)"


def _build_features_sql(silver_query: str) -> str:
    return _with_ratios_and_labels(f"""
SELECT ticker, trade_date, b.cik, period_end, fy, fp, {each("@")}, close_px AS adj_close,
       close_px * shares AS market_cap
FROM ({_UNIVERSE_BARS}) b JOIN ({build_daily_fundamentals_sql(silver_query)}) d ON d.cik = b.cik AND d.as_of = trade_date
""")


def _with_ratios_and_labels(base_query: str) -> str:
    return f"""
WITH kept AS (
    SELECT v.*, bench_close AS benchmark FROM ({base_query}) v LEFT JOIN ({BENCHMARK_CALENDAR}) m ON m.as_of = trade_date
    WHERE equity > 0
)
SELECT * EXCLUDE (benchmark), {log_market_cap("market_cap")} AS market_cap_log,
       liabilities / nullif(equity + 1e-9, 0) AS debt_equity,
       1 - cogs / nullif(revenue + 1e-9, 0) AS gross_margin,
       revenue / nullif(lag(revenue, 400) OVER history, 0) - 1 AS rev_qoq,
       benchmark AS bench_close,
       lead(adj_close, 63) OVER history / nullif(adj_close, 0) - 1 AS future_return,
       lead(benchmark, 63) OVER history / nullif(benchmark, 0) - 1 AS bench_future_ret,
       future_return - bench_future_ret AS excess_ret, if(excess_ret > 0, 1, 0) AS label_up
FROM kept WINDOW history AS (PARTITION BY ticker ORDER BY trade_date)
"""


FEATURES = _build_features_sql(SILVER)

FEATURES_FROM_DOCUMENTS = _build_features_sql(BRONZE)

REFRESHED_FEATURES = f"""
WITH store AS MATERIALIZED ({REFRESHED_BRONZE})
SELECT *, cik IN (SELECT cik FROM store WHERE refreshed) AS refreshed FROM ({_build_features_sql("FROM store")})
"""

ASOF_FUNDAMENTALS = f"""
SELECT ticker, trade_date, b.cik, {each("arg_max(@, period_end) AS @")},
       (min(trade_date - (period_end + 45)) FILTER (r.equity IS NOT NULL))::INT AS equity_age
FROM ({_UNIVERSE_BARS}) b
LEFT JOIN ({COLLAPSED_REPORTS}) r
       ON r.cik = b.cik AND trade_date >= period_end + 45 AND trade_date <= period_end + 445
GROUP BY ticker, trade_date, b.cik
"""

INPUTS_THROUGH_LATEST_BAR = f"""
SELECT ticker, trade_date, {log_market_cap("close_px * shares")} AS market_cap_log,
       liabilities / nullif(equity + 1e-9, 0) AS debt_equity, 1 - cogs / nullif(revenue + 1e-9, 0) AS gross_margin,
       revenue / nullif(lag(revenue, 400) OVER (PARTITION BY ticker ORDER BY trade_date), 0) - 1 AS rev_qoq
FROM ({ASOF_FUNDAMENTALS}) JOIN ({_UNIVERSE_BARS}) USING (ticker, trade_date) WHERE equity > 0
"""


def _build_point_in_time_sql(records_query: str, concepts: Sequence[str]) -> str:
    """Build SQL that joins the universe's price bars to each concept's latest record filed as of the trade date."""
    latest_amount_agg = (
        "arg_max(amount, (period_end, known_from, pos)) FILTER (concept = '@') AS @"
    )
    return f"""
WITH usable AS (
    SELECT *, coalesce(filed, DATE '0001-01-01') AS known_from FROM ({records_query})
    WHERE amount IS NOT NULL AND concept IN {tuple(concepts)}
)
SELECT ticker, trade_date, b.cik, {each(latest_amount_agg, concepts)}
FROM ({_UNIVERSE_BARS}) b
LEFT JOIN usable r ON r.cik = b.cik AND trade_date >= known_from
                  AND trade_date >= period_end + 45 AND trade_date <= period_end + 445
GROUP BY ticker, trade_date, b.cik
"""


POINT_IN_TIME_FUNDAMENTALS = _build_point_in_time_sql(
    build_preferred_records_sql(CURRENT_RECORDS),
    ["equity", "liabilities", "revenue", "cogs"],
)

POINT_IN_TIME_FEATURES = _with_ratios_and_labels(f"""
SELECT known.*, close_px AS adj_close, market_cap
FROM ({_build_point_in_time_sql(build_preferred_records_sql(CURRENT_RECORDS), CONCEPTS)}) known
JOIN ({CURRENT_BARS}) USING (ticker, trade_date) LEFT JOIN ({DATED_MARKET_CAP}) USING (ticker, trade_date)
""")

BARS_WITH_DAILY_FUNDAMENTALS = f"""
SELECT ticker, trade_date, b.cik, close_px AS adj_close, as_of IS NOT NULL AS matched, d.* EXCLUDE (cik, as_of)
FROM ({_UNIVERSE_BARS}) b LEFT JOIN ({DAILY_FUNDAMENTALS}) d ON d.cik = b.cik AND as_of = trade_date
"""

_PAIRWISE_RATIO_EXPRS = ", ".join(
    finite_or_null(f"{a} / nullif({b}, 0)")
    for a in CONCEPTS
    for b in CONCEPTS
    if a != b
)

FACTOR_TABLE = f"""
WITH features AS MATERIALIZED ({FEATURES}), wide AS MATERIALIZED (
    SELECT *, lag(quotients, 63) OVER (PARTITION BY ticker ORDER BY trade_date) AS earlier, {each(ZSCORE_TEMPLATE, MODEL_INPUTS)}
    FROM (SELECT *, [{_PAIRWISE_RATIO_EXPRS}] AS quotients FROM features)
    WINDOW recent AS (PARTITION BY ticker ORDER BY trade_date ROWS 62 PRECEDING)
), cells AS MATERIALIZED (
    SELECT ticker, trade_date, unnest(range(148)) AS pos,
           unnest(quotients || [quotients[i] - earlier[i] FOR i IN range(1, 73)] || [{each("@", MODEL_INPUTS)}]) AS x
    FROM wide
), bounds AS (
    SELECT trade_date, pos, quantile_cont(x, 0.01) AS low, quantile_cont(x, 0.99) AS high, count(x) AS known
    FROM cells GROUP BY trade_date, pos
), refined AS (
    SELECT ticker, trade_date, list(clipped ORDER BY pos) AS vector, list(part ORDER BY pos) AS parts FROM (
        SELECT *, CASE WHEN x < low THEN low WHEN x > high THEN high ELSE x END AS clipped,
               if(x IS NULL, NULL, (rank() OVER (PARTITION BY trade_date, pos ORDER BY x) - 1) / known) AS part
        FROM cells JOIN bounds USING (trade_date, pos)
    ) GROUP BY ticker, trade_date
)
SELECT ticker, trade_date, {", ".join(f"vector[{i}] AS {name}" for i, name in enumerate(MODEL_INPUTS, 145))},
       {each("@_z", MODEL_INPUTS)}, short_rate, inflation, output_growth, credit_spread,
       vector[1:72] AS ratios, vector[73:144] AS ratio_changes, parts[1:72] AS ratio_ranks, excess_ret
FROM wide JOIN refined USING (ticker, trade_date) JOIN ({build_macro_factors_sql("features")}) USING (ticker, trade_date)
"""

_MEAN_RANK = "rank() OVER (day ORDER BY @) + (count(*) OVER (PARTITION BY trade_date, place, @) - 1) / 2 AS @_rank"

FACTOR_SCREEN = f"""
WITH factor_cells AS MATERIALIZED (
    SELECT trade_date, excess_ret AS y, unnest(range(1, 229)) AS place,
           unnest([{each("@", MODEL_INPUTS)}, {each("round(@_z, 6)", MODEL_INPUTS)}, short_rate, inflation,
                   output_growth, credit_spread] || ratios || ratio_changes || ratio_ranks) AS x
    FROM ({FACTOR_TABLE}) WHERE isfinite(excess_ret)
), correlations AS (
    SELECT trade_date, place, count(*) AS pairs,
           if(min(x) < max(x) AND min(y) < max(y), corr(x_rank, y_rank), NULL) AS r
    FROM (
        SELECT *, {each(_MEAN_RANK, "xy")} FROM factor_cells WHERE x IS NOT NULL
        WINDOW day AS (PARTITION BY trade_date, place)
    ) GROUP BY trade_date, place
), periods AS (
    SELECT year_label, unnest(range(1, 229)) AS place
    FROM (SELECT strftime(trade_date, '%Y') AS year_label FROM factor_cells WHERE place = 1 UNION SELECT 'all')
)
SELECT {list(WIDE_FACTORS)}[place] AS factor, year_label, coalesce(sum(pairs), 0)::BIGINT AS pairs, count(r) AS days,
       round(avg(r), 9) AS mean_corr, round(stddev_samp(r), 9) AS corr_deviation
FROM periods
LEFT JOIN (SELECT *, unnest([strftime(trade_date, '%Y'), 'all']) AS year_label FROM correlations)
USING (place, year_label) GROUP BY place, year_label
"""

_REPORTED_CONCEPTS = (*REPORTED_BALANCES, *REPORTED_FLOWS)
_LATEST_AMOUNT_AGG = (
    "arg_max(amount, (period_end, -preference)) FILTER (concept = '@') AS @"
)

ENTERPRISE_VALUE_MULTIPLES = f"""
WITH items AS (
    SELECT * FROM ({build_ttm_sql(COMBINED_FACTS)}) JOIN {build_tag_table_sql(_REPORTED_CONCEPTS)} USING (tag)
    WHERE amount IS NOT NULL AND (basis = 'balance') = (concept IN {tuple(concept.name for concept in REPORTED_BALANCES)})
), known AS (
    SELECT ticker, trade_date, b.cik, close_px * shares AS market_cap,
           {each(_LATEST_AMOUNT_AGG, [concept.name for concept in _REPORTED_CONCEPTS])}
    FROM ({_UNIVERSE_BARS}) b
    LEFT JOIN items i ON i.cik = b.cik AND trade_date >= available_on
                     AND trade_date >= period_end + 45 AND trade_date <= period_end + 445
    GROUP BY ticker, trade_date, b.cik, market_cap
)
SELECT *, market_cap + coalesce(long_term_debt, 0) + coalesce(current_debt, 0) - coalesce(cash, 0) AS enterprise_value,
       net_income + coalesce(interest, 0) + coalesce(tax, 0) + depreciation AS ebitda,
       if(ebitda > 0, enterprise_value / ebitda, NULL) AS ev_to_ebitda
FROM known
"""

_DATED_FIGURES = f"""
SELECT * REPLACE (if(filed IS NULL AND period_start IS NULL, period_end, filed) AS filed) FROM ({COMBINED_FACTS})
"""

_BALANCES_AND_TRAILING_FLOWS = f"""
SELECT cik, concept, period_end, available_on AS filed, preference AS pos, amount
FROM ({build_ttm_sql(_DATED_FIGURES)}) JOIN {build_tag_table_sql((*BALANCES, *FLOWS))} USING (tag)
WHERE amount IS NOT NULL AND (basis = 'balance') = (concept IN {tuple(concept.name for concept in BALANCES)})
QUALIFY row_number() OVER (PARTITION BY cik, concept, period_end ORDER BY available_on, preference) = 1
"""

ESTIMATED_ENTERPRISE_MULTIPLES = f"""
WITH known AS (
    SELECT *, list_sum([long_term_debt, short_term_debt]) AS borrowings,
           net_income + depreciation + list_sum([interest, taxes, 0]) AS earnings
    FROM ({_build_point_in_time_sql(_BALANCES_AND_TRAILING_FLOWS, [concept.name for concept in (*BALANCES, *FLOWS)])})
)
SELECT ticker, trade_date, cik, close_px * shares AS market_cap,
       coalesce(borrowings, liabilities, assets - equity) AS debt,
       if(debt IS NULL, NULL, if(borrowings IS NULL, 'total_liabilities', 'borrowings')) AS debt_basis, cash,
       coalesce(earnings, operating_cf) AS ebitda,
       if(ebitda IS NULL, NULL, if(earnings IS NULL, 'operating_cash_flow', 'earnings')) AS ebitda_basis,
       market_cap + debt - coalesce(cash, 0) AS enterprise_value,
       if(ebitda > 0, enterprise_value / ebitda, NULL) AS ev_to_ebitda
FROM known JOIN ({_UNIVERSE_BARS}) USING (ticker, trade_date, cik)
"""

VALUATION_RATIOS = f"""
SELECT ticker, trade_date, close_px * shares AS market_cap,
       net_income / nullif(market_cap, 0) AS earnings_yield, equity / nullif(market_cap, 0) AS book_to_market,
       revenue / nullif(market_cap, 0) AS sales_to_price,
       (operating_cf - capex) / nullif(market_cap, 0) AS fcf_yield
FROM ({ASOF_FUNDAMENTALS}) JOIN ({_UNIVERSE_BARS}) USING (ticker, trade_date)
"""

FEATURE_FUNNEL = f"""
WITH steps AS (
    SELECT u.ticker, b.trade_date, f.equity, f.excess_ret,
           isfinite(rev_qoq) AND isfinite(debt_equity) AND isfinite(gross_margin) AND isfinite(market_cap_log)
               AS scorable
    FROM universe u
    LEFT JOIN ({CURRENT_BARS}) b ON b.ticker = u.ticker
    LEFT JOIN ({FEATURES}) f ON f.ticker = b.ticker AND f.trade_date = b.trade_date
)
SELECT ticker, count(trade_date) AS price_rows, count(equity) AS kept_rows,
       count(*) FILTER (scorable) AS scorable_rows,
       count(*) FILTER (scorable AND isfinite(excess_ret)) AS trainable_rows,
       (max(trade_date) - max(trade_date) FILTER (scorable))::INT AS stale_days
FROM steps GROUP BY ticker
"""
