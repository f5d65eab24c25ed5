"""Queries for price ingestion, data quality checks and price-derived metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factorlake.operators import features, price_quality, prices
from factorlake.plans import landing
from factorlake.plans.lake import Lake
from factorlake.queries.inputs import Inputs


def ingest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest download for each universe ticker and the benchmark into the price store."""
    inputs = Inputs(spark, data_dir)
    return landing.land_prices(
        Lake.scratch(spark), inputs["price_bars"], inputs["universe"]
    )


def read_price_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read adjusted closes from price files with different schemas into one long-format table."""
    return landing.load_price_frames(
        Lake.scratch(spark), Inputs(spark, data_dir)["price_frames"]
    )


def benchmark_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill the benchmark close to every calendar day, so any stock bar can join to it by date."""
    return prices.fill_benchmark(Inputs(spark, data_dir).prices())


def forward_excess_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 63-bar forward return in excess of the benchmark for each stock bar."""
    prices_df = Inputs(spark, data_dir).prices()
    return features.forward_excess_returns(prices_df, prices.fill_benchmark(prices_df))


def dated_market_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily market cap from point-in-time shares outstanding."""
    inputs = Inputs(spark, data_dir)
    return features.dated_market_cap(inputs.prices(), inputs["quote_snapshots"])


def price_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each ticker's adjusted price history changed in its latest download."""
    return price_quality.find_price_revisions(Inputs(spark, data_dir)["price_bars"])


def price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of trading days with no valid close. These gaps silently lengthen lags and label horizons."""
    return price_quality.find_price_gaps(Inputs(spark, data_dir).prices())


def approx_market_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of ingested tickers and bars for each month."""
    return price_quality.approx_market_coverage(Inputs(spark, data_dir)["price_bars"])
