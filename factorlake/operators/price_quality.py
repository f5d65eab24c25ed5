"""Data quality checks for landed prices: revisions, gaps and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorlake.config import DEFAULT_FEATURES, FeatureConfig
from factorlake.functions.dates import month_start
from factorlake.functions.numeric import is_finite
from factorlake.operators.prices import (
    BAR_KEY,
    filter_benchmark_bars,
    filter_stock_bars,
)
from factorlake.operators.timeseries import date_ordered_window, resample_daily
from factorlake.session import broadcast_if_small, materialize

# A theta sketch with 2**14 entries is exact up to that count, with a standard error of 0.8 percent beyond it.
_SKETCH_LOG_SIZE = 14
_MERGE_BRANCHES = 256


def find_price_revisions(bars: DataFrame) -> DataFrame:
    """Compare the latest download with the previous one for each ticker downloaded at least twice."""
    downloads = materialize(bars.select("ticker", "fetched_at").distinct())
    fetch_counts = (
        downloads.groupBy("ticker")
        .agg(F.count("*").alias("fetches"))
        .filter("fetches > 1")
    )
    recency = F.row_number().over(
        Window.partitionBy("ticker").orderBy(F.desc("fetched_at"))
    )
    latest_two = (
        downloads.withColumn("recency", recency)
        .filter("recency <= 2")
        .join(fetch_counts, "ticker")
    )

    is_latest = F.col("recency") == 1
    valid_close = F.when(
        is_finite("close_px") & (F.col("close_px") > 0), F.col("close_px")
    )
    daily_comparison = (
        bars.join(broadcast_if_small(latest_two), ["ticker", "fetched_at"])
        .groupBy(*BAR_KEY, "fetches")
        .agg(
            F.bool_or(is_latest).alias("in_newer"),
            F.bool_or(~is_latest).alias("in_older"),
            F.max(F.when(is_latest, valid_close)).alias("newer"),
            F.max(F.when(~is_latest, valid_close)).alias("older"),
        )
    )
    return daily_comparison.groupBy("ticker", "fetches").agg(
        F.expr("count_if(not in_older) as added_days"),
        F.expr("count_if(not in_newer) as dropped_days"),
        F.expr("count(newer / older) as compared_days"),
        F.expr("count_if(newer != older) as changed_days"),
        F.expr("median(newer / older) as median_ratio"),
    )


def find_price_gaps(
    prices: DataFrame, config: FeatureConfig = DEFAULT_FEATURES
) -> DataFrame:
    """Find runs of trading days with no positive close, between each ticker's first and last positive close.

    The benchmark defines the trading calendar. Trading days are numbered so that a gap shows up as a jump
    between consecutive bars, which avoids expanding every ticker to the full calendar. The broadcast
    tables have at most one row per calendar day.
    """
    numbered_days = filter_benchmark_bars(prices, config).select(
        *BAR_KEY,
        F.col("trade_date").alias("trading_day"),
        F.row_number().over(date_ordered_window(*BAR_KEY)).alias("day_no"),
    )
    trading_days = materialize(numbered_days)
    last_day, day_count = trading_days.agg(F.max("trade_date"), F.count("*")).first()
    calendar = resample_daily(trading_days, *BAR_KEY, hold=True).drop("ticker")

    window = date_ordered_window(*BAR_KEY)
    fallback_day_no = F.when(
        F.col("trade_date") > F.lit(last_day), day_count
    ).otherwise(0)
    indexed_bars = (
        filter_stock_bars(prices, config)
        .filter("close_px > 0")
        .join(F.broadcast(calendar), "trade_date", "left")
        .select(
            *BAR_KEY,
            F.coalesce("day_no", fallback_day_no).alias("days_so_far"),
            F.expr("trade_date <=> trading_day as is_trading_day"),
            (
                F.lag("ticker").over(window).isNull()
                | F.lead("ticker").over(window).isNull()
            ).alias("is_end"),
        )
        .filter("is_trading_day or is_end")
    )
    gaps = indexed_bars.select(
        "ticker",
        (F.lag("days_so_far").over(window) + 1).alias("first_no"),
        F.expr("days_so_far - int(is_trading_day) as last_no"),
    ).filter("first_no <= last_no")
    return (
        gaps.join(
            F.broadcast(
                trading_days.selectExpr(
                    "day_no as first_no", "trading_day as gap_start"
                )
            ),
            "first_no",
        )
        .join(
            F.broadcast(
                trading_days.selectExpr("day_no as last_no", "trading_day as gap_end")
            ),
            "last_no",
        )
        .selectExpr(
            "ticker",
            "gap_start",
            "gap_end",
            "bigint(last_no - first_no + 1) as missing_days",
        )
    )


def approx_market_coverage(bars: DataFrame) -> DataFrame:
    """Return monthly row counts and approximate distinct counts of tickers and ticker-days.

    The sketches are merged in two stages so that no single task receives one from every input split.
    """
    metric_keys = {"tickers": ["ticker"], "ticker_days": BAR_KEY}
    salted = bars.withColumn(
        "branch", F.pmod(F.spark_partition_id(), F.lit(_MERGE_BRANCHES))
    )
    sketches = salted.groupBy(
        month_start("trade_date").alias("month_start"), "branch"
    ).agg(
        F.count("*").alias("row_count"),
        *(
            F.theta_sketch_agg(F.xxhash64(*keys), _SKETCH_LOG_SIZE).alias(name)
            for name, keys in metric_keys.items()
        ),
    )
    return sketches.groupBy("month_start").agg(
        F.sum("row_count").alias("row_count"),
        *(
            F.theta_sketch_estimate(F.theta_union_agg(name, _SKETCH_LOG_SIZE)).alias(
                name
            )
            for name in metric_keys
        ),
    )
