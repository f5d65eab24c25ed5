"""Build the daily feature table from fundamentals and prices, labelled with forward returns.

Throughout this module, ``prices`` is a ``ticker, trade_date, close_px`` panel that includes the benchmark, and
``silver`` is the typed fundamentals table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from factorlake import schemas
from factorlake.config import CONCEPTS, DEFAULT_FEATURES, FeatureConfig
from factorlake.functions import finance
from factorlake.functions.dates import availability_date, to_utc_date
from factorlake.functions.identifiers import normalize_cik
from factorlake.functions.numeric import relative_change
from factorlake.operators.asof import Updates, asof_join
from factorlake.operators.identifiers import snapshot_shares
from factorlake.operators.latest import dedupe_latest
from factorlake.operators.prices import BAR_KEY, fill_benchmark, filter_stock_bars
from factorlake.operators.reports import REPORT_COLUMNS, merge_reports, report_updates
from factorlake.operators.tables import project_output
from factorlake.operators.timeseries import lead_values, pct_change


def _select_ticker_ciks(universe: DataFrame) -> DataFrame:
    return universe.select("ticker", normalize_cik("cik").alias("cik"))


def join_universe(prices: DataFrame, universe: DataFrame) -> DataFrame:
    """Return closing prices for the universe's tickers, with each company's ``cik``."""
    return prices.select(*BAR_KEY, "close_px").join(
        _select_ticker_ciks(universe), "ticker"
    )


def expand_to_tickers(company_rows: DataFrame, universe: DataFrame) -> DataFrame:
    """Replicate each company's rows for each of its tickers.

    Keying the sparse side by ticker lets an as-of join share its shuffle with downstream lag and lead
    windows, and distributes a company with many share classes across tasks.
    """
    return company_rows.join(_select_ticker_ciks(universe), "cik").drop("cik")


def join_shares(df: DataFrame, shares: DataFrame) -> DataFrame:
    """Add ``shares_outstanding`` and ``market_cap``, which are null for tickers without a share count."""
    joined = df.join(shares.select("ticker", "shares_outstanding"), "ticker", "left")
    return joined.withColumn(
        "market_cap", finance.market_cap("close_px", "shares_outstanding")
    )


def join_benchmark(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add ``bench_close``. The calendar is broadcast because it has one row per day regardless of universe size."""
    benchmark_closes = calendar.select(
        F.col("as_of").alias("trade_date"), "bench_close"
    )
    return df.join(F.broadcast(benchmark_closes), "trade_date", "left")


def join_daily(bars: DataFrame, daily: DataFrame) -> DataFrame:
    """Left join bars to a daily table keyed by ``cik`` and ``as_of``, adding a ``matched`` flag."""
    flagged_daily = daily.select(F.lit(True).alias("matched"), "*").withColumnRenamed(
        "as_of", "trade_date"
    )
    return bars.join(flagged_daily, ["cik", "trade_date"], "left").fillna(
        False, "matched"
    )


def join_fundamentals(
    silver: DataFrame,
    prices: DataFrame,
    universe: DataFrame,
    config: FeatureConfig,
    cols: Sequence[str] = REPORT_COLUMNS,
    age_cols: Sequence[str] = (),
) -> DataFrame:
    """Join the report columns ``cols`` to the universe's bars as of each trade date."""
    reports = expand_to_tickers(
        merge_reports(silver, config.figures_as_filed), universe
    )
    updates = report_updates(reports, "ticker", cols, config)
    return asof_join(join_universe(prices, universe), "trade_date", updates, age_cols)


def asof_fundamentals(
    silver: DataFrame,
    prices: DataFrame,
    universe: DataFrame,
    config: FeatureConfig = DEFAULT_FEATURES,
) -> DataFrame:
    """Add the concepts and ``equity_age`` to every universe bar, including bars after the company's last report."""
    return join_fundamentals(
        silver,
        prices,
        universe,
        replace(config, extend_tail=True),
        CONCEPTS,
        ["equity"],
    )


def point_in_time_fundamentals(
    records: DataFrame,
    prices: DataFrame,
    universe: DataFrame,
    concepts: Sequence[str],
    config: FeatureConfig = DEFAULT_FEATURES,
) -> DataFrame:
    """Add ``concepts`` to every universe bar, using only values filed as of the trade date.

    ``records`` holds individual reported facts, including comparatives and amendments. A value is never available
    before its filing date, which prevents look-ahead bias from late reports and restatements.
    """
    amount_cols = [
        F.max_by("amount", F.when(F.col("concept") == name, F.col("pos"))).alias(name)
        for name in concepts
    ]
    filings = (
        records.filter(F.isnotnull("amount"))
        .groupBy(
            "cik",
            availability_date("period_end", config.report_lag_days).alias(
                "available_on"
            ),
            "filed",
        )
        .agg(*amount_cols)
    )
    updates = Updates(
        expand_to_tickers(filings, universe),
        by="ticker",
        on="available_on",
        cols=concepts,
        tolerance_days=config.max_age_days,
        published="filed",
        tie_break=["filed"],
    )
    return asof_join(join_universe(prices, universe), "trade_date", updates)


def join_dated_shares(
    bars: DataFrame, snapshots: DataFrame, config: FeatureConfig = DEFAULT_FEATURES
) -> DataFrame:
    """Add ``shares`` from the latest snapshot as of each stock bar's trade date, and derive ``market_cap``."""
    share_counts = filter_stock_bars(snapshot_shares(snapshots), config).dropna(
        subset="shares"
    )
    dated_shares = share_counts.withColumn("polled_on", to_utc_date("fetched_at"))
    daily_shares = dedupe_latest(
        dated_shares, ["ticker", "polled_on"], ["fetched_at", "quote_id"]
    )
    joined = asof_join(
        bars, "trade_date", Updates(daily_shares, "ticker", "polled_on", ["shares"])
    )
    return joined.withColumn("market_cap", finance.market_cap("close_px", "shares"))


def dated_market_cap(
    prices: DataFrame, snapshots: DataFrame, config: FeatureConfig = DEFAULT_FEATURES
) -> DataFrame:
    """Compute each stock's daily market cap from the latest share count snapshot as of that date."""
    market_caps = join_dated_shares(
        filter_stock_bars(prices, config), snapshots, config
    ).select(*BAR_KEY, "shares", "market_cap")
    return market_caps.withColumn(
        "market_cap_log", finance.market_cap_log("market_cap")
    )


def stock_returns(
    bars: DataFrame, config: FeatureConfig = DEFAULT_FEATURES
) -> DataFrame:
    """Add ``horizon_date``, the ticker's trade date ``horizon`` rows ahead, and the ``future_return`` to that date."""
    with_leads = lead_values(bars, *BAR_KEY, ["trade_date", "close_px"], config.horizon)
    returns = with_leads.withColumn(
        "future_return", relative_change("close_px_ahead", "close_px")
    )
    return returns.withColumnRenamed("trade_date_ahead", "horizon_date").drop(
        "close_px_ahead"
    )


def _with_excess_returns(returns: DataFrame, config: FeatureConfig) -> DataFrame:
    return (
        returns.withColumn(
            "bench_future_ret", relative_change("bench_close_ahead", "bench_close")
        )
        .withColumn(
            "excess_ret", finance.excess_return("future_return", "bench_future_ret")
        )
        .withColumn("label_up", finance.label_up("excess_ret", config.unknown_label))
        .drop("bench_close_ahead")
    )


def excess_returns(
    returns: DataFrame, calendar: DataFrame, config: FeatureConfig = DEFAULT_FEATURES
) -> DataFrame:
    """Add excess return labels to any subset of :func:`stock_returns` output. Adjacent rows are not required."""
    horizon_closes = calendar.selectExpr(
        "as_of as horizon_date", "bench_close as bench_close_ahead"
    )
    with_benchmark = join_benchmark(returns, calendar).join(
        F.broadcast(horizon_closes), "horizon_date", "left"
    )
    return _with_excess_returns(with_benchmark, config)


def forward_returns(
    bars: DataFrame, calendar: DataFrame, config: FeatureConfig = DEFAULT_FEATURES
) -> DataFrame:
    """Add labels comparing each ticker's forward return over ``horizon`` rows with the benchmark's."""
    with_benchmark = lead_values(
        join_benchmark(bars, calendar), *BAR_KEY, ["bench_close"], config.horizon
    )
    return _with_excess_returns(stock_returns(with_benchmark, config), config)


def forward_excess_returns(
    prices: DataFrame, calendar: DataFrame, config: FeatureConfig = DEFAULT_FEATURES
) -> DataFrame:
    """Compute the labels for all stock bars, without requiring fundamentals."""
    labelled = forward_returns(filter_stock_bars(prices, config), calendar, config)
    return labelled.select(
        *BAR_KEY,
        "horizon_date",
        "future_return",
        "bench_future_ret",
        "excess_ret",
        "label_up",
    )


def unlabelled_features(
    silver: DataFrame,
    prices: DataFrame,
    universe: DataFrame,
    shares: DataFrame,
    config: FeatureConfig = DEFAULT_FEATURES,
) -> DataFrame:
    """Compute the model inputs for every universe bar with positive equity as of the trade date.

    The revenue growth lag is applied after filtering, so it skips days without positive equity.
    """
    positive_equity = filter_positive_equity(
        join_fundamentals(silver, prices, universe, config)
    )
    return _with_model_inputs(join_shares(positive_equity, shares), config)


def _with_model_inputs(df: DataFrame, config: FeatureConfig) -> DataFrame:
    ratios = df.withColumns(
        {
            "adj_close": F.col("close_px"),
            "market_cap_log": finance.market_cap_log("market_cap"),
            "debt_equity": finance.debt_equity("liabilities", "equity", config.eps),
            "gross_margin": finance.gross_margin("cogs", "revenue", config.eps),
        }
    )
    return pct_change(ratios, *BAR_KEY, "revenue", config.growth_periods, "rev_qoq")


def filter_positive_equity(df: DataFrame) -> DataFrame:
    """Keep rows with positive equity, for which the debt-to-equity ratio is meaningful."""
    return df.filter("equity > 0 and not isnan(equity)")


def build_features(
    silver: DataFrame,
    prices: DataFrame,
    universe: DataFrame,
    shares: DataFrame,
    config: FeatureConfig = DEFAULT_FEATURES,
) -> DataFrame:
    """Build the feature table from :func:`unlabelled_features` and the :func:`forward_returns` labels."""
    inputs = unlabelled_features(silver, prices, universe, shares, config)
    return project_output(
        forward_returns(inputs, fill_benchmark(prices, config), config),
        schemas.FEATURES,
    )


def point_in_time_features(
    records: DataFrame,
    prices: DataFrame,
    universe: DataFrame,
    snapshots: DataFrame,
    config: FeatureConfig = DEFAULT_FEATURES,
) -> DataFrame:
    """Build the feature table using only the filings and share count snapshots available on each trade date.

    A row can combine values from several filings, so ``period_end``, ``fy`` and ``fp`` are null.
    """
    positive_equity = filter_positive_equity(
        point_in_time_fundamentals(records, prices, universe, CONCEPTS, config)
    )
    inputs = _with_model_inputs(
        join_dated_shares(positive_equity, snapshots, config), config
    )
    labelled = forward_returns(inputs, fill_benchmark(prices, config), config)
    return labelled.to(StructType.fromDDL(schemas.FEATURES))
