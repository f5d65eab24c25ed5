"""Normalize fundamentals, merge restatements, and forward-fill figures to daily frequency."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorlake.config import CONCEPTS, DEFAULT_FEATURES, FeatureConfig
from factorlake.functions.dates import availability_date
from factorlake.functions.identifiers import normalize_cik
from factorlake.operators.asof import Updates, asof_calendar
from factorlake.operators.cleaning import nonfinite_to_null
from factorlake.operators.timeseries import (
    forward_fill,
    forward_fill_limited,
    resample_daily,
)
from factorlake.session import get_shuffle_partitions

REPORT_KEY = ("cik", "period_end")
REPORT_COLUMNS = ("period_end", "fy", "fp", *CONCEPTS)

# Chronological filing order: by fiscal year, with quarterly reports before the annual report.
_FILING_ORDER = "fy, fp = 'FY' as annual, fp"


def normalize_keys(df: DataFrame) -> DataFrame:
    """Normalize ``cik`` to its canonical format and cast ``period_end`` to a date."""
    return df.withColumns(
        {"cik": normalize_cik("cik"), "period_end": F.col("period_end").cast("date")}
    )


def build_silver_rows(bronze: DataFrame) -> DataFrame:
    """Normalize bronze keys and replace non-finite amounts with null. No rows are merged or dropped."""
    return nonfinite_to_null(normalize_keys(bronze), CONCEPTS).select(
        "cik", *REPORT_COLUMNS
    )


def merge_reports(
    silver: DataFrame,
    keep: Literal["first", "last"] = "last",
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Merge all filings that cover a period into one row per company and period end.

    Each concept takes its last non-null amount in filing order, or its first (as originally reported) with
    ``keep="first"``. ``extra_aggs`` are additional aggregates over the period's rows.
    """
    agg_fn = {"first": "min", "last": "max"}[keep]
    label_exprs = [
        f"{agg_fn}(struct({_FILING_ORDER})).{name} as {name}" for name in ("fy", "fp")
    ]
    amount_exprs = [
        f"{agg_fn}(if({name} is null, null, struct({_FILING_ORDER}, {name}))).{name} as {name}"
        for name in CONCEPTS
    ]
    return silver.groupBy(*REPORT_KEY).agg(
        *map(F.expr, label_exprs + amount_exprs), *extra_aggs
    )


def reports_as_first_filed(silver: DataFrame) -> DataFrame:
    """Return each period's originally reported figures, with a ``filings`` count and a ``restated`` flag."""
    is_restated = " or ".join(f"min({name}) < max({name})" for name in CONCEPTS)
    filing_count = F.expr("bigint(size(collect_set(struct(fy, fp)))) as filings")
    return merge_reports(
        silver,
        "first",
        [filing_count, F.expr(f"coalesce({is_restated}, false) as restated")],
    )


def _repartition_by_company(reports: DataFrame) -> DataFrame:
    """Repartition by CIK. Daily expansion grows the data about 100x, so small partitions must not be coalesced."""
    return reports.repartition(get_shuffle_partitions(reports.sparkSession), "cik")


def daily_silver(silver: DataFrame) -> DataFrame:
    """Forward-fill each company's figures daily from its first period end to its last, with no reporting lag."""
    filled = forward_fill(
        _repartition_by_company(merge_reports(silver)), "cik", "period_end", CONCEPTS
    )
    return resample_daily(filled, "cik", "period_end", hold=True).withColumnRenamed(
        "period_end", "as_of"
    )


def report_updates(
    reports: DataFrame, by: str, cols: Sequence[str], config: FeatureConfig
) -> Updates:
    """Convert merged reports to as-of updates that take effect after the reporting lag and have a maximum age."""
    lagged = reports.withColumn(
        "available_on", availability_date("period_end", config.report_lag_days)
    )
    return Updates(
        lagged, by, "available_on", cols, config.max_age_days, config.extend_tail
    )


def daily_fundamentals(
    silver: DataFrame, config: FeatureConfig = DEFAULT_FEATURES
) -> DataFrame:
    """Return each company's point-in-time figures for every calendar day ``as_of``."""
    reports = _repartition_by_company(merge_reports(silver, config.figures_as_filed))
    return asof_calendar(
        report_updates(reports, "cik", REPORT_COLUMNS, config), "as_of"
    )


def forward_fill_fundamentals(
    silver: DataFrame, config: FeatureConfig = DEFAULT_FEATURES
) -> DataFrame:
    """Compute :func:`daily_fundamentals` up to each company's last report by resampling and forward-filling."""
    reports = _repartition_by_company(merge_reports(silver, config.figures_as_filed))
    available_on = availability_date("period_end", config.report_lag_days).alias(
        "as_of"
    )
    lagged = reports.select("cik", available_on, *REPORT_COLUMNS)
    daily = resample_daily(lagged, "cik", "as_of")
    return forward_fill_limited(
        daily, "cik", "as_of", REPORT_COLUMNS, config.max_age_days
    )


def concept_coverage(silver: DataFrame) -> DataFrame:
    """Return the fraction of each fiscal year's companies that report each concept."""
    company_flags = silver.groupBy("fy", "cik").agg(
        *(F.expr(f"count({name}) > 0 as {name}") for name in CONCEPTS)
    )
    yearly_counts = company_flags.groupBy("fy").agg(
        F.count("*").alias("companies"),
        *(F.count_if(name).alias(name) for name in CONCEPTS),
    )
    return yearly_counts.unpivot(
        ["fy", "companies"], list(CONCEPTS), "concept", "reporting"
    ).selectExpr(
        "fy", "concept", "companies", "reporting", "reporting / companies as coverage"
    )
