"""Queries for the silver table and datasets derived only from financial reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factorlake.operators import ratios, reports
from factorlake.plans import fundamentals
from factorlake.plans.lake import Lake
from factorlake.queries.inputs import Inputs
from factorlake.sources.bronze_files import read_bronze


def _bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_bronze(spark, Inputs(spark, data_dir).path("stored_reports"))


def build_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all companies' bronze files into one typed table, sorted on write by company and period."""
    return fundamentals.build_silver(
        Lake.scratch(spark), _bronze(spark, data_dir)
    ).table


def build_silver_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver table for watchlist companies only."""
    inputs = Inputs(spark, data_dir)
    bronze = _bronze(spark, data_dir)
    write_result = fundamentals.build_silver_subset(
        Lake.scratch(spark), bronze, inputs["watchlist"], *inputs.lookups()
    )
    return write_result.table


def build_silver_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver table with each company's values forward-filled to every calendar day."""
    return fundamentals.build_silver(
        Lake.scratch(spark), _bronze(spark, data_dir), daily=True
    ).table


def winsorize_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winsorize the silver table's amounts within each fiscal period."""
    return fundamentals.winsorize_reports(Inputs(spark, data_dir).silver())


def collapse_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per company and period end, using the latest restated values."""
    return reports.merge_reports(Inputs(spark, data_dir).silver())


def reports_as_first_filed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per company and period end, using the originally reported values."""
    return reports.reports_as_first_filed(Inputs(spark, data_dir).silver())


def daily_fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's fundamentals available as of each calendar day."""
    return reports.daily_fundamentals(Inputs(spark, data_dir).silver())


def concept_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of companies that report each concept, by fiscal year."""
    return reports.concept_coverage(Inputs(spark, data_dir).silver())


def financial_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute margin, return, efficiency, leverage and cash-flow ratios for each report."""
    ratios_df = ratios.ratio_features(
        collapse_reports(spark, data_dir), ratios.FINANCIAL_RATIOS
    )
    return ratios_df.select(*reports.REPORT_KEY, *ratios.FINANCIAL_RATIOS)


def pairwise_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate candidate features: each pairwise concept ratio, its change and its rank within the quarter."""
    return ratios.pairwise_ratios(collapse_reports(spark, data_dir))


def yearly_report_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year growth for each fiscal period to remove seasonality."""
    return ratios.yearly_report_changes(Inputs(spark, data_dir).silver())
