"""Data quality reports on rows excluded from the model and on feature drift since training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorlake.config import MODEL_INPUTS, TARGET
from factorlake.functions.dates import month_start
from factorlake.functions.numeric import is_finite

# Feature table columns from which the model inputs and label are derived.
STORED_INPUTS = ("rev_qoq", "debt_equity", "gross_margin", "market_cap")
STORED_COLUMNS = (*STORED_INPUTS, TARGET)


def feature_funnel(
    universe: DataFrame, prices: DataFrame, features: DataFrame
) -> DataFrame:
    """Count the price, feature, scorable and trainable rows for each universe ticker."""
    is_scorable = is_finite(*MODEL_INPUTS)
    price_stats = prices.groupBy("ticker").agg(
        F.count("*").alias("price_rows"), F.max("trade_date").alias("priced_on")
    )
    feature_stats = features.groupBy("ticker").agg(
        F.count("*").alias("kept_rows"),
        F.count_if(is_scorable).alias("scorable_rows"),
        F.count_if(is_scorable & is_finite(TARGET)).alias("trainable_rows"),
        F.max(F.when(is_scorable, F.col("trade_date"))).alias("scorable_on"),
    )
    count_cols = ["price_rows", "kept_rows", "scorable_rows", "trainable_rows"]
    return (
        universe.select("ticker")
        .join(price_stats, "ticker", "left")
        .join(feature_stats, "ticker", "left")
        .select(
            "ticker",
            *count_cols,
            F.datediff("priced_on", "scorable_on").alias("stale_days"),
        )
        .fillna(0, count_cols)
    )


def _classify_value(col_name: str) -> Column:
    is_undefined = F.col(col_name) <= -1 if col_name == "market_cap" else F.lit(False)
    return (
        F.when(F.isnull(col_name), "null")
        .when(F.isnan(col_name), "nan")
        .when(~is_finite(col_name), "infinite")
        .when(is_undefined, "undefined")
        .otherwise("usable")
    )


def feature_audit(features: DataFrame) -> DataFrame:
    """Count each model column's invalid values by cause, and the rows excluded from training by that column alone.

    ``undefined`` means a market cap of -1 or less, for which the log transform is undefined. The scan aggregates
    rows into the few combinations of causes that occur, so only those counts need to be unpivoted.
    """
    status_counts = features.groupBy(
        *(_classify_value(name).alias(name) for name in STORED_COLUMNS)
    ).count()
    num_invalid = F.size(F.array_remove(F.array(*STORED_COLUMNS), "usable"))
    unpivoted = status_counts.withColumn("faults", num_invalid).unpivot(
        ["count", "faults"], list(STORED_COLUMNS), "feature", "condition"
    )
    cause_counts = [
        F.expr(f"sum(if(condition = '{cause}', count, 0)) as {cause}_count")
        for cause in ("null", "nan", "infinite", "undefined", "usable")
    ]
    sole_cause = F.expr(
        "sum(if(condition != 'usable' and faults = 1, count, 0)) as sole_cause"
    )
    placeholders = features.sparkSession.range(1).select(
        F.explode(F.lit(list(STORED_COLUMNS))).alias("feature")
    )
    return (
        unpivoted.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("feature")
        .agg(*cause_counts, sole_cause)
    )


def feature_drift(
    standardized: DataFrame, cols: Sequence[str] = MODEL_INPUTS, outlier_z: float = 3
) -> DataFrame:
    """Compute the monthly mean, standard deviation and outlier count of each standardized input.

    Without drift, the mean stays near 0 and the standard deviation near 1.
    """
    profiles = [
        F.struct(
            F.avg(name).alias("mean_z"),
            F.stddev_pop(name).alias("std_z"),
            F.count_if(F.abs(name) > outlier_z).alias("outliers"),
            (F.min(name) == F.max(name)).alias("constant"),
        ).alias(name)
        for name in cols
    ]
    monthly_stats = standardized.groupBy(
        month_start("trade_date").alias("month_start")
    ).agg(F.count("*").alias("row_count"), *profiles)
    return monthly_stats.unpivot(
        ["month_start", "row_count"], list(cols), "feature", "profile"
    ).selectExpr(
        "month_start",
        "feature",
        "row_count",
        "profile.mean_z",
        "if(profile.constant, 0, profile.std_z) as std_z",
        "profile.outliers",
    )
