"""Metrics for evaluating predictions against realized excess returns.

A *pair* is a prediction and the realized return for the same ticker and trade date, both finite.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorlake.config import PREDICTION, TARGET
from factorlake.functions.finance import label_up
from factorlake.operators.cleaning import drop_incomplete
from factorlake.operators.latest import latest_per_entity
from factorlake.operators.prices import BAR_KEY
from factorlake.operators.quantiles import sketched_quantiles
from factorlake.operators.ranking import with_ranks, with_slices
from factorlake.operators.tables import union_tables
from factorlake.session import materialize
from factorlake.sources.tables import summary_table

OVERALL = "all"

# Quantiles used to approximate each class's scores. Including sketch error, the AUC error is at most 0.002.
_AUC_QUANTILES = 1000


def get_latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the latest forecast per ticker and date. If it is not finite, drop it with no fallback to an older one."""
    return drop_incomplete(
        latest_per_entity(forecasts, BAR_KEY, "scored_at"), [PREDICTION]
    ).drop("scored_at")


def realized_returns(features: DataFrame) -> DataFrame:
    """Select the finite realized excess returns by ticker and date."""
    return drop_incomplete(features.select(*BAR_KEY, TARGET), [TARGET])


def union_forecasts_and_returns(forecasts: DataFrame, features: DataFrame) -> DataFrame:
    """Union forecasts and realized returns into one table or stream, filling missing columns with null."""
    return union_tables([forecasts, realized_returns(features)])


def match_halves(halves: DataFrame, keys: Sequence[str] = BAR_KEY) -> DataFrame:
    """Aggregate to one row per ticker and date with the latest forecast and the realized return, where present.

    A single aggregation deduplicates the forecasts and matches them to returns, avoiding a join.
    """
    return halves.groupBy(*keys).agg(
        F.max_by(PREDICTION, "scored_at").alias(PREDICTION),
        F.max("scored_at").alias("scored_at"),
        F.max(TARGET).alias(TARGET),
    )


def complete_pairs(matched: DataFrame) -> DataFrame:
    """Keep matched rows where both the prediction and the realized return are finite."""
    return drop_incomplete(matched, [PREDICTION, TARGET]).drop("scored_at")


def join_forecasts_to_returns(forecasts: DataFrame, features: DataFrame) -> DataFrame:
    """Pair the latest forecasts with their realized returns."""
    return complete_pairs(
        match_halves(union_forecasts_and_returns(forecasts, features))
    )


def error_measures(label: str = TARGET, prediction: str = PREDICTION) -> list[Column]:
    """Build the ``pairs``, ``mse``, ``mae`` and ``bias`` aggregates, computing errors in double precision."""
    error = F.col(prediction).cast("double") - F.col(label)
    return [
        F.count("*").alias("pairs"),
        F.avg(error * error).alias("mse"),
        F.avg(F.abs(error)).alias("mae"),
        F.avg(error).alias("bias"),
    ]


def regression_metrics(
    pairs: DataFrame,
    by: Sequence[str] = (),
    label: str = TARGET,
    prediction: str = PREDICTION,
) -> DataFrame:
    """Compute :func:`error_measures` for each ``by`` group, or for the whole table if ``by`` is empty."""
    return pairs.groupBy(*by).agg(*error_measures(label, prediction))


def _with_year_label(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn(
        "year_label", F.lpad(F.year("trade_date").cast("string"), 4, "0")
    )


def yearly_errors(pairs: DataFrame) -> DataFrame:
    """Compute :func:`regression_metrics` per calendar year, always including an overall ``all`` row."""
    yearly_metrics = materialize(
        regression_metrics(_with_year_label(pairs), ["year_label"])
    )
    weighted_means = [
        f"sum({name} * pairs) / sum(pairs) as {name}" for name in ("mse", "mae", "bias")
    ]
    return yearly_metrics.union(
        yearly_metrics.selectExpr(
            f"'{OVERALL}'", "coalesce(sum(pairs), 0)", *weighted_means
        )
    )


def _class_counts(
    df: DataFrame, is_positive: Column, score: str, by: Sequence[str]
) -> DataFrame:
    """Count positives and negatives per group and distinct score, partitioned into slices by score range."""
    counts = materialize(
        df.groupBy(*by, F.col(score).alias("score")).agg(
            F.count_if(is_positive).alias("positives"),
            F.count_if(~is_positive).alias("negatives"),
        )
    )
    return with_slices(counts, ["score"], counts.count(), "slice").repartition("slice")


def _merge_ranges(ranges: DataFrame, by: Sequence[str], order: str) -> DataFrame:
    """Merge score ranges, adding their cross-range concordant minus discordant pair counts to ``lead``.

    The cumulative sums include ties within a range, which cancel out.
    """
    cumulative_window = Window.partitionBy(*by).orderBy(order)
    concordant = F.col("positives").cast("double") * F.sum("negatives").over(
        cumulative_window
    )
    discordant = F.col("negatives").cast("double") * F.sum("positives").over(
        cumulative_window
    )
    totals = [F.sum(name).alias(name) for name in ("positives", "negatives", "lead")]
    return (
        ranges.withColumn("lead", F.col("lead") + concordant - discordant)
        .groupBy(*by)
        .agg(*totals)
    )


def _slice_totals(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    return _merge_ranges(counts.withColumn("lead", F.lit(0.0)), ["slice", *by], "score")


def _auc_from_slices(slice_totals: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge each group's slices and compute its AUC. A ``lead`` of zero gives an AUC of 0.5."""
    return _merge_ranges(slice_totals, by, "slice").selectExpr(
        *by,
        "coalesce(positives, 0) as positives",
        "coalesce(negatives, 0) as negatives",
        "(1 + try_divide(lead, double(positives) * negatives)) / 2 as auc",
    )


def roc_auc(df: DataFrame, label: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ROC AUC for ``label > 0``. No window partition holds more than one slice of the scores."""
    return _auc_from_slices(
        _slice_totals(_class_counts(df, F.col(label) > 0, score, by), by), by
    )


def yearly_roc_auc(pairs: DataFrame) -> DataFrame:
    """Compute :func:`roc_auc` for benchmark outperformance per calendar year, always including an ``all`` row."""
    by = ["year_label"]
    counts = _class_counts(_with_year_label(pairs), F.col(TARGET) > 0, PREDICTION, by)
    totals = _slice_totals(
        counts.withColumn(
            "year_label", F.explode(F.array("year_label", F.lit(OVERALL)))
        ),
        by,
    )
    overall_placeholder = summary_table(
        pairs.sparkSession, [{"year_label": OVERALL}], "year_label string"
    )
    return _auc_from_slices(
        totals.unionByName(overall_placeholder, allowMissingColumns=True), by
    )


def approx_roc_auc(
    df: DataFrame, label: str, score: str, by: Sequence[str]
) -> DataFrame:
    """Approximate :func:`roc_auc` in a single pass by comparing evenly spaced quantiles of the two classes."""
    probabilities = F.expr(
        f"array({', '.join(f'{(i + 0.5) / _AUC_QUANTILES}D' for i in range(_AUC_QUANTILES))})"
    )
    class_quantiles = df.groupBy(*by, (F.col(label) > 0).alias("positive")).agg(
        F.count("*").alias("members"),
        sketched_quantiles(score, probabilities).alias("quantiles"),
    )
    # Each quantile is weighted by its full class size, which inflates the counts by a factor of _AUC_QUANTILES.
    weighted = class_quantiles.select(
        *by,
        F.explode("quantiles").alias("score"),
        F.expr("if(positive, members, 0) as positives"),
        F.expr("if(positive, 0, members) as negatives"),
        F.lit(0).alias("slice"),
    )
    exact_counts = {
        name: F.expr(f"{name} div {_AUC_QUANTILES}")
        for name in ("positives", "negatives")
    }
    return _auc_from_slices(_slice_totals(weighted, by), by).withColumns(exact_counts)


def daily_rank_correlation(pairs: DataFrame) -> DataFrame:
    """Compute the daily Spearman correlation between predictions and returns, using average ranks for ties."""
    values = pairs.select("trade_date", PREDICTION, TARGET)
    ranked = with_ranks(
        values, ["trade_date"], {"predicted": [PREDICTION], "realized": [TARGET]}
    )
    # Doubling the centred ranks makes them whole numbers, so the sums do not depend on row order.
    centred = ranked.selectExpr(
        "trade_date",
        "double(predicted + predicted_last - group_size - 1) as x",
        "double(realized + realized_last - group_size - 1) as y",
    )
    return centred.groupBy("trade_date").agg(
        F.count("*").alias("pairs"),
        F.expr(
            "round(try_divide(sum(x * y), sqrt(sum(x * x) * sum(y * y))), 9) as rank_corr"
        ),
    )


def decile_returns(pairs: DataFrame) -> DataFrame:
    """Aggregate realized returns by year and daily prediction decile, where 10 is the highest."""
    ranked = with_ranks(pairs, ["trade_date"], {"place": [PREDICTION, "ticker"]})
    return ranked.groupBy(
        F.year("trade_date").alias("trade_year"),
        F.expr("int(10 * (place - 1) div group_size) + 1 as decile"),
    ).agg(
        F.count("*").alias("pairs"),
        F.avg(TARGET).alias("mean_excess_ret"),
        F.avg(label_up(TARGET)).alias("share_up"),
    )
