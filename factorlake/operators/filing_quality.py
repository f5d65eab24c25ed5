"""Data quality reports on what the fundamentals table omits or simplifies: tag coverage, restatements and filing lag."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlake.config import DEFAULT_FEATURES, TAG_MAP, TAXONOMY, Concept
from factorlake.operators import facts


def selected_tag_coverage(
    documents: DataFrame, tag_map: Sequence[Concept] = TAG_MAP
) -> DataFrame:
    """Report the selected tag per company and concept, counting periods it covers and those only other tags cover."""
    mapped = facts.filter_unit(facts.map_tags(documents, tag_map)).withColumn(
        "choice",
        F.expr(
            "named_struct('tag', get(candidates, 0).tag, 'preference', get(candidates, 0).preference, "
            "'record_count', bigint(size(get(candidates, 0).records)))"
        ),
    )
    records = facts.explode_records(facts.available_series(mapped))
    is_valid = F.coalesce(
        facts.is_regular_period() & F.isnotnull("amount"), F.lit(False)
    )
    periods = records.groupBy("cik", "concept", "choice", "fy", "fp").agg(
        F.bool_or(is_valid).alias("reported"),
        F.bool_or(is_valid & (F.col("preference") == F.col("choice.preference"))).alias(
            "kept"
        ),
    )
    totals = periods.groupBy("cik", "concept", "choice").agg(
        F.count_if("kept").alias("kept_periods"),
        F.expr("count_if(reported and not kept) as lost_periods"),
    )
    return totals.select("cik", "concept", "choice.*", "kept_periods", "lost_periods")


def tag_usage(documents: DataFrame, tag_map: Sequence[Concept] = TAG_MAP) -> DataFrame:
    """Report company and record counts, the fiscal year range and a ``mapped`` flag per taxonomy, tag and unit."""
    usage = (
        facts.fact_series(documents)
        .groupBy("taxonomy", "tag", "unit")
        .agg(
            F.count_distinct("cik").alias("companies"),
            F.sum(F.size("records")).alias("record_count"),
            F.min(F.array_min("records.fy")).alias("first_fy"),
            F.max(F.array_max("records.fy")).alias("last_fy"),
        )
    )
    mapped_keys = F.lit(
        [[TAXONOMY, tag, concept.unit] for concept in tag_map for tag in concept.tags]
    )
    return usage.withColumn(
        "mapped", F.array_contains(mapped_keys, F.array("taxonomy", "tag", "unit"))
    )


def find_restated_facts(records: DataFrame) -> DataFrame:
    """Find facts filed with more than one distinct amount, and return their first and last versions.

    ``span_days`` distinguishes a quarterly value from a year-to-date value with the same end date.
    """
    fact_keys = ["cik", "tag", "unit", "period_end", "span_days"]
    # Pack the filing date and array position into one bigint so Spark can use hash aggregation.
    sort_key = F.expr("shiftleft(bigint(unix_date(filed)), 32) + pos")
    versions = (
        records.filter(
            "amount is not null and period_end is not null and filed is not null"
        )
        .withColumn(
            "span_days", F.coalesce(F.datediff("period_end", "period_start"), F.lit(0))
        )
        .groupBy(*fact_keys, "amount")
        .agg(
            F.min(sort_key).alias("first_seen"),
            F.max(sort_key).alias("last_seen"),
            F.min("filed").alias("first_filed"),
            F.max("filed").alias("last_filed"),
        )
    )
    fact_summary = versions.groupBy(*fact_keys).agg(
        F.count("*").alias("distinct_amounts"),
        F.min("first_filed").alias("first_filed"),
        F.min_by("amount", "first_seen").alias("first_amount"),
        F.max("last_filed").alias("last_filed"),
        F.max_by("amount", "last_seen").alias("last_amount"),
    )
    return fact_summary.filter("distinct_amounts > 1")


def filing_lag_profile(
    records: DataFrame, assumed_lag_days: int = DEFAULT_FEATURES.report_lag_days
) -> DataFrame:
    """Summarize days from period end to filing per fiscal period, and count reports that exceed the assumed lag."""
    period_lags = (
        facts.filter_periods(records)
        .filter(F.isnotnull("filed"))
        .groupBy("cik", "fy", "fp", "period_end")
        .agg(F.datediff(F.min("filed"), "period_end").alias("lag"))
    )
    report_lags = period_lags.groupBy("cik", "fy", "fp").agg(
        F.max_by("lag", "period_end").alias("lag")
    )
    # The exact median stores one counter per distinct lag, regardless of the number of companies.
    return report_lags.groupBy("fy", "fp").agg(
        F.count("*").alias("reports"),
        F.count_if(F.col("lag") > assumed_lag_days).alias("late_reports"),
        F.avg("lag").alias("mean_lag"),
        F.median("lag").alias("median_lag"),
        F.max("lag").alias("max_lag"),
    )
