"""Queries that join fundamentals to prices to build the feature table and related datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlake.config import TAG_MAP
from factorlake.operators import (
    enterprise_value,
    facts,
    feature_quality,
    features,
    ratios,
    screening,
)
from factorlake.operators.factors import WIDE_FACTORS, WIDE_SCORES, unpacked_factors
from factorlake.operators.prices import BAR_KEY
from factorlake.plans import features as feature_jobs
from factorlake.plans import fundamentals
from factorlake.plans.end_to_end import PipelineRun
from factorlake.plans.lake import Lake
from factorlake.queries.filings import add_refreshed_flag
from factorlake.queries.inputs import Inputs
from factorlake.session import materialize

# Concepts used to compute the model's ratios.
_MODEL_CONCEPTS = ("equity", "liabilities", "revenue", "cogs")


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily feature table, labelled with the 63-row forward excess return."""
    inputs = Inputs(spark, data_dir)
    return feature_jobs.build_features(
        Lake.scratch(spark), inputs.silver(), *inputs.market()
    ).table


def build_point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table from actual filing dates and historical share counts to avoid look-ahead bias."""
    inputs = Inputs(spark, data_dir)
    tables = (
        inputs.fetches(),
        inputs.prices(),
        inputs["universe"],
        inputs["quote_snapshots"],
    )
    return feature_jobs.build_point_in_time_features(
        Lake.scratch(spark), *tables
    ).table.drop("period_end", "fy", "fp")


def build_factor_table(
    spark: SparkSession, data_dir: str, *, packed: bool = False
) -> DataFrame:
    """Build the wide daily table for factor research: 216 ratio features, z-scores, macro factors and the label."""
    inputs = Inputs(spark, data_dir)
    features_df = features.build_features(inputs.silver(), *inputs.market())
    return feature_jobs.build_factor_table(
        Lake.scratch(spark), features_df, inputs["macro_series"], packed
    ).table


def screen_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the strength and stability of rank correlation with forward excess return for all 228 factors.

    The z-scores are rounded first so that values differing only by floating-point error rank as ties.
    """
    factors_df = unpacked_factors(build_factor_table(spark, data_dir, packed=True))
    return screening.screen_factors(
        factors_df.withColumns({name: F.round(name, 6) for name in WIDE_SCORES}),
        WIDE_FACTORS,
    )


def join_daily_fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each price bar in the universe to a stored table of fundamentals by calendar day."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    return feature_jobs.join_daily_fundamentals(
        lake, inputs.silver(), inputs.prices(), inputs["universe"]
    )


def refresh_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the watchlist companies, rebuild only their tickers and return the updated feature table."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    market = inputs.market()
    fundamentals.seed_bronze(lake, inputs["stored_reports"])
    feature_jobs.build_features(lake, inputs.silver(), *market)
    refreshed_companies = fundamentals.refresh_bronze(
        lake, inputs.fetches(), inputs["watchlist"]
    )
    return add_refreshed_flag(
        feature_jobs.refresh_features(lake, refreshed_companies, *market),
        refreshed_companies,
    )


def run_full_pipeline(lake: Lake, inputs: Inputs, run_id: str = "first") -> PipelineRun:
    """Create an end-to-end ``PipelineRun`` over the documents, price bars and universe in ``inputs``."""
    return PipelineRun(
        lake,
        run_id,
        inputs.fetches(),
        inputs["price_bars"],
        inputs["universe"],
        inputs.shares(),
    )


def documents_to_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table from raw documents, stopping after the silver stage and then resuming the run."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    run_full_pipeline(lake, inputs).run(until="silver")
    run_full_pipeline(lake, inputs).run(until="features")
    return lake.features.read()


def asof_fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each price bar in the universe to the latest value of each concept available as of its trade date."""
    inputs = Inputs(spark, data_dir)
    return features.asof_fundamentals(
        inputs.silver(), inputs.prices(), inputs["universe"]
    ).drop("close_px")


def point_in_time_fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the universe's price bars to the model's concepts by actual filing date to avoid look-ahead bias."""
    inputs = Inputs(spark, data_dir)
    records = facts.concept_records(
        inputs.documents(), [c for c in TAG_MAP if c.name in _MODEL_CONCEPTS]
    )
    joined_df = features.point_in_time_fundamentals(
        records, inputs.prices(), inputs["universe"], _MODEL_CONCEPTS
    )
    return joined_df.drop("close_px")


def valuation_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily ratios of earnings, book value, sales and free cash flow to market cap."""
    inputs = Inputs(spark, data_dir)
    joined_df = features.asof_fundamentals(
        inputs.silver(), inputs.prices(), inputs["universe"]
    )
    ratios_df = ratios.ratio_features(
        features.join_shares(joined_df, inputs.shares()), ratios.VALUATION_RATIOS
    )
    return ratios_df.select(*BAR_KEY, "market_cap", *ratios.VALUATION_RATIOS)


def enterprise_value_multiples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily enterprise value and EV/EBITDA per ticker to compare companies across capital structures."""
    inputs = Inputs(spark, data_dir)
    return enterprise_value.enterprise_value_multiples(
        inputs.documents(), inputs["financing_facts"], *inputs.market()
    )


def estimated_enterprise_multiples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate EV/EBITDA with fallbacks for untagged borrowings or depreciation, recording the basis used."""
    inputs = Inputs(spark, data_dir)
    financing = inputs["financing_facts"]
    return enterprise_value.estimated_multiples(
        inputs.documents(), *inputs.market(), financing=financing
    )


def feature_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each ticker's rows after each training data filter, to explain why tickers are dropped."""
    inputs = Inputs(spark, data_dir)
    prices = materialize(inputs.prices())
    universe = inputs["universe"]
    shares = inputs.shares()
    features_df = features.build_features(inputs.silver(), prices, universe, shares)
    return feature_quality.feature_funnel(universe, prices, features_df)
