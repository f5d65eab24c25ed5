"""Queries that validate and flatten company facts documents and build the bronze table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlake.config import PER_SHARE_TAG_MAP
from factorlake.operators import facts, fetches, filing_quality, trailing
from factorlake.plans import fundamentals
from factorlake.plans.lake import Lake
from factorlake.queries.inputs import Inputs
from factorlake.session import broadcast_if_small, materialize


def validate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status of each successfully fetched document and quarantine the invalid ones."""
    validated_df = materialize(
        fetches.validate_documents(Inputs(spark, data_dir).fetches())
    )
    Lake.scratch(spark).quarantine(
        "documents", fetches.rejected_documents(validated_df)
    )
    return validated_df.select(
        "fetch_id", "cik", "verdict", "record_count", "is_newest"
    )


def flatten_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each company's current document into one row per us-gaap record."""
    documents = fundamentals.load_documents(
        Lake.scratch(spark), Inputs(spark, data_dir).fetches()
    )
    return facts.flatten_facts(documents.drop(*fetches.FETCH_ORDER))


def trailing_year_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return balances and trailing twelve-month (TTM) flows with their publication dates."""
    return trailing.trailing_year_figures(
        flatten_facts(spark, data_dir), Inputs(spark, data_dir)["financing_facts"]
    )


def concept_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate records for the bronze table, to trace any value back to its filing."""
    return facts.concept_records(Inputs(spark, data_dir).documents())


def build_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bronze table from the documents, with nine concepts per company and fiscal period."""
    lake = Lake.scratch(spark)
    fundamentals.build_bronze(lake, Inputs(spark, data_dir).fetches())
    return lake.bronze.read().drop(*fetches.FETCH_ORDER)


def bronze_period_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bronze rows with per-share earnings and a per-period tag fallback for companies that switch tags."""
    return facts.build_bronze_rows(
        Inputs(spark, data_dir).documents(), PER_SHARE_TAG_MAP, scope="period"
    )


def add_refreshed_flag(df: DataFrame, refreshed_companies: DataFrame) -> DataFrame:
    """Add a ``refreshed`` column indicating whether the row's CIK is in ``refreshed_companies``."""
    flags_df = broadcast_if_small(
        refreshed_companies.withColumn("refreshed", F.lit(True))
    )
    return (
        df.join(flags_df, "cik", "left")
        .select(*df.columns, "refreshed")
        .fillna(False, "refreshed")
    )


def refresh_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the reports of companies listed by CIK in the watchlist and return the updated bronze table."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    fundamentals.seed_bronze(lake, inputs["stored_reports"])
    refreshed_companies = fundamentals.refresh_bronze(
        lake, inputs.fetches(), inputs["watchlist"]
    )
    return add_refreshed_flag(
        lake.bronze.read().drop(*fetches.FETCH_ORDER), refreshed_companies
    )


def chosen_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the selected tag per company and concept, with the number of periods only other tags cover."""
    return filing_quality.selected_tag_coverage(Inputs(spark, data_dir).documents())


def tag_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize usage by tag and unit to identify gaps in the tag map."""
    return filing_quality.tag_usage(Inputs(spark, data_dir).documents())


def restated_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facts that a company has filed with more than one distinct amount."""
    return filing_quality.find_restated_facts(
        facts.flatten_facts(Inputs(spark, data_dir).documents())
    )


def filing_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile actual filing lags to show how often the assumed lag introduces look-ahead bias."""
    return filing_quality.filing_lag_profile(
        facts.flatten_facts(Inputs(spark, data_dir).documents())
    )
