"""Queries for company identifier resolution, fetch outcomes and shares outstanding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factorlake.operators import identifiers
from factorlake.plans import landing
from factorlake.plans.lake import Lake
from factorlake.queries.inputs import Inputs
from factorlake.sources.directories import filter_valid_entries, parse_directories


def ticker_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid entries of the JSON and text directories as one table, quarantining invalid ones."""
    return landing.load_directories(
        Lake.scratch(spark), Inputs(spark, data_dir)["ticker_directories"]
    )


def resolve_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CIK for each watchlist request, and the source that resolved it."""
    inputs = Inputs(spark, data_dir)
    return landing.resolve_requests(
        Lake.scratch(spark), inputs["watchlist"], *inputs.lookups()
    )


def unresolved_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested symbols not found in any source, for manual correction or mapping."""
    inputs = Inputs(spark, data_dir)
    entries = filter_valid_entries(parse_directories(inputs["ticker_directories"]))
    resolved = identifiers.resolve_identifiers(
        inputs["watchlist"], inputs["quote_snapshots"], entries
    )
    return identifiers.unresolved_identifiers(resolved)


def directory_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return universe tickers whose CIK the directories do not confirm; they may join to another company's filings."""
    inputs = Inputs(spark, data_dir)
    entries = filter_valid_entries(parse_directories(inputs["ticker_directories"]))
    return identifiers.find_directory_conflicts(inputs["universe"], entries)


def land_company_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the latest document for each watchlist company, and return the fetch outcomes."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    return landing.land_documents(
        lake, inputs["watchlist"], inputs["fact_documents"], *inputs.lookups()
    )


def build_shares_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the universe's current share counts as CSV, and read them back."""
    inputs = Inputs(spark, data_dir)
    return landing.publish_shares(
        Lake.scratch(spark), inputs["universe"], inputs["quote_snapshots"]
    )
