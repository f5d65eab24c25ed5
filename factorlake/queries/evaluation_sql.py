"""DuckDB SQL equivalents of the queries in ``factorlake.queries.evaluation``."""

from factorlake.queries.inputs_sql import CURRENT_FORECASTS, FORECAST_PAIRS

_PAIRS_BY_YEAR_AND_OVERALL = f"SELECT *, unnest([strftime(trade_date, '%Y'), 'all']) AS year_label FROM ({FORECAST_PAIRS})"


def _mean_rank(value_col: str, group_col: str) -> str:
    min_rank = f"rank() OVER (PARTITION BY {group_col} ORDER BY {value_col})"
    return (
        f"{min_rank} + (count(*) OVER (PARTITION BY {group_col}, {value_col}) - 1) / 2"
    )


def roc_auc_sql(pairs_query: str, group_col: str) -> str:
    """Build SQL for the ROC AUC per ``group_col``, using the Mann-Whitney rank-sum formula."""
    return f"""
SELECT {group_col}, count(*) FILTER (realized > 0) AS positives, count(*) FILTER (realized <= 0) AS negatives,
       (sum(place) FILTER (realized > 0) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM (SELECT *, {_mean_rank("predicted", group_col)} AS place FROM ({pairs_query})) GROUP BY {group_col}
"""


def holdings_sql(forecasts_query: str) -> str:
    """Build SQL that selects the top ten tickers by forecast on every 63rd date."""
    return f"""
WITH candidates AS MATERIALIZED ({forecasts_query}),
rebalances AS (
    SELECT trade_date FROM (SELECT DISTINCT trade_date FROM candidates)
    QUALIFY row_number() OVER (ORDER BY trade_date) % 63 = 1
)
SELECT trade_date AS rebalance_date, ticker,
       (row_number() OVER (PARTITION BY trade_date ORDER BY pred_excess_ret DESC, ticker))::INT AS place,
       pred_excess_ret, 1 / least(10, count(*) OVER (PARTITION BY trade_date)) AS weight
FROM candidates JOIN rebalances USING (trade_date) QUALIFY place <= 10
"""


def turnover_sql(holdings_query: str) -> str:
    """Build SQL that computes turnover from the weight changes between consecutive rebalances."""
    return f"""
WITH weights AS MATERIALIZED ({holdings_query}),
steps AS (
    SELECT rebalance_date, lag(rebalance_date) OVER (ORDER BY rebalance_date) AS previous_date
    FROM (SELECT DISTINCT rebalance_date FROM weights) QUALIFY previous_date IS NOT NULL
), later AS (SELECT s.*, ticker, weight AS new_weight FROM steps s JOIN weights USING (rebalance_date)),
earlier AS (SELECT s.*, ticker, weight AS old_weight FROM steps s JOIN weights w ON w.rebalance_date = previous_date)
SELECT rebalance_date, previous_date, count(*) - count(old_weight) AS bought, count(*) - count(new_weight) AS sold,
       sum(abs(coalesce(new_weight, 0) - coalesce(old_weight, 0))) / 2 AS turnover
FROM later FULL JOIN earlier USING (rebalance_date, previous_date, ticker) GROUP BY ALL
"""


_PAIRS_WITH_OVERALL_ROW = (
    f"{_PAIRS_BY_YEAR_AND_OVERALL} UNION ALL BY NAME SELECT 'all' AS year_label"
)

FORECAST_ERRORS = f"""
SELECT year_label, count(predicted) AS pairs, avg((predicted - realized) ** 2) AS mse,
       avg(abs(predicted - realized)) AS mae, avg(predicted - realized) AS bias
FROM ({_PAIRS_WITH_OVERALL_ROW}) GROUP BY year_label
"""

ROC_AUC = roc_auc_sql(_PAIRS_WITH_OVERALL_ROW, "year_label")

DAILY_RANK_CORRELATION = f"""
WITH ranks AS (
    SELECT trade_date, {_mean_rank("predicted", "trade_date")} AS x, {_mean_rank("realized", "trade_date")} AS y
    FROM ({FORECAST_PAIRS})
)
SELECT trade_date, count(*) AS pairs,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN round(corr(x, y), 9) END AS rank_corr
FROM ranks GROUP BY trade_date
"""

DECILE_RETURNS = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY trade_date ORDER BY predicted, ticker) AS r,
           count(*) OVER (PARTITION BY trade_date) AS n
    FROM ({FORECAST_PAIRS})
)
SELECT year(trade_date)::INT AS trade_year, (10 * (r - 1) // n + 1)::INT AS decile, count(*) AS pairs,
       avg(realized) AS mean_excess_ret, avg((realized > 0)::INT) AS share_up
FROM numbered GROUP BY ALL
"""

TOP_HOLDINGS = holdings_sql(CURRENT_FORECASTS)

INFORMATION_RATIO = f"""
WITH periods AS (
    SELECT avg(excess_ret) AS period_return
    FROM ({TOP_HOLDINGS}) h JOIN feature_rows f ON f.ticker = h.ticker AND f.trade_date = rebalance_date
    WHERE isfinite(excess_ret) GROUP BY rebalance_date
)
SELECT count(*) AS periods, avg(period_return) AS mean_return, stddev_samp(period_return) AS volatility,
       mean_return / nullif(volatility, 0) * sqrt(252 / 63) AS info_ratio
FROM periods
"""

PORTFOLIO_TURNOVER = turnover_sql(TOP_HOLDINGS)
