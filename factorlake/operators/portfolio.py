"""Build and evaluate an equal-weight portfolio of the top predictions, rebalanced once per label horizon.

Tables downstream of :func:`top_k_holdings` have at most ``top_k`` rows per rebalance date regardless of
market size, so they are safe to broadcast or to sort in an unpartitioned window.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorlake.config import (
    DEFAULT_FEATURES,
    PREDICTION,
    TARGET,
    TRADING_DAYS_PER_YEAR,
)
from factorlake.operators.evaluation import realized_returns
from factorlake.operators.prices import BAR_KEY
from factorlake.operators.tables import distinct_dates

TOP_K = 10


def filter_rebalance_dates(
    df: DataFrame, horizon: int = DEFAULT_FEATURES.horizon
) -> DataFrame:
    """Keep the rows on every ``horizon``-th distinct trade date, starting with the first."""
    # The join would infer this filter on one branch only. Applying it to both lets them reuse upstream shuffles.
    dated = df.filter(F.isnotnull("trade_date"))
    date_index = distinct_dates(dated, "trade_date").select(
        F.posexplode("dates").alias("day_no", "trade_date")
    )
    return dated.join(
        F.broadcast(date_index.filter(F.col("day_no") % horizon == 0)),
        "trade_date",
        "left_semi",
    )


def top_k_holdings(candidates: DataFrame, top_k: int = TOP_K) -> DataFrame:
    """Select each date's ``top_k`` predictions, adding ``place`` and ``weight``. Ties break by ascending ticker.

    Each task emits only its local ``top_k`` per date, which avoids shuffling a full cross-section.
    """
    date_window = Window.partitionBy("trade_date")
    rank = F.row_number().over(date_window.orderBy(F.desc(PREDICTION), "ticker"))
    holdings = candidates.withColumn("place", rank).filter(F.col("place") <= top_k)
    return holdings.withColumn(
        "weight", 1 / F.count("*").over(date_window)
    ).withColumnRenamed("trade_date", "rebalance_date")


def information_ratio(
    holdings: DataFrame, features: DataFrame, horizon: int = DEFAULT_FEATURES.horizon
) -> DataFrame:
    """Return one row with the annualized information ratio: mean period excess return divided by its volatility.

    Holdings with a missing return are excluded from their period, and periods with no known returns are skipped.
    """
    holding_keys = holdings.select(
        "ticker", F.col("rebalance_date").alias("trade_date")
    )
    returns = realized_returns(features).join(
        F.broadcast(holding_keys), list(BAR_KEY), "left_semi"
    )
    period_returns = returns.groupBy("trade_date").agg(
        F.avg(TARGET).alias("period_return")
    )
    all_equal = F.expr("count(*) > 1 and min(period_return) = max(period_return)")
    summary = period_returns.agg(
        F.count("*").alias("periods"),
        F.avg("period_return").alias("mean_return"),
        F.when(all_equal, 0.0)
        .otherwise(F.stddev_samp("period_return"))
        .alias("volatility"),
    )
    annualized_ratio = F.try_divide("mean_return", "volatility") * math.sqrt(
        TRADING_DAYS_PER_YEAR / horizon
    )
    return summary.withColumn("info_ratio", annualized_ratio)


def _with_trades(portfolios: DataFrame) -> DataFrame:
    """Add trade counts and turnover by comparing ``holdings`` with the previous rebalance.

    For a ticker held on both dates, the smaller of its two weights is retained. All other weight is traded.
    """
    window = Window.orderBy("rebalance_date")
    lagged = portfolios.withColumns(
        {
            "previous_date": F.lag("rebalance_date").over(window),
            "previous": F.lag("holdings").over(window),
        }
    )
    return lagged.withColumn(
        "stayed", F.array_size(F.array_intersect("holdings", "previous"))
    ).selectExpr(
        "*",
        "bigint(array_size(holdings) - stayed) as bought",
        "bigint(array_size(previous) - stayed) as sold",
        "1 - stayed / greatest(array_size(holdings), array_size(previous)) as turnover",
    )


_RANKED_HOLDINGS_EXPR = (
    "sort_array(collect_list(struct(place, ticker))).ticker as holdings"
)


def turnover(holdings: DataFrame) -> DataFrame:
    """Return trade counts and turnover (half the total absolute weight change) for each rebalance after the first."""
    trades = _with_trades(
        holdings.groupBy("rebalance_date").agg(F.expr(_RANKED_HOLDINGS_EXPR))
    )
    return trades.filter(F.isnotnull("previous_date")).select(
        "rebalance_date", "previous_date", "bought", "sold", "turnover"
    )


def backtest(holdings: DataFrame) -> DataFrame:
    """Return the holdings, mean excess return, cumulative return and turnover for each rebalance.

    ``holdings`` must include the realized excess return, with null where it is unknown.
    """
    portfolios = holdings.groupBy("rebalance_date").agg(
        F.expr(_RANKED_HOLDINGS_EXPR), F.avg(TARGET).alias("period_return")
    )
    growth = F.product(1 + F.coalesce("period_return", F.lit(0.0))).over(
        Window.orderBy("rebalance_date")
    )
    return _with_trades(portfolios).select(
        "rebalance_date",
        "holdings",
        "period_return",
        (growth - 1).alias("cumulative_return"),
        "turnover",
    )
