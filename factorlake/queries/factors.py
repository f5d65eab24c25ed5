"""Queries that transform and profile a stored feature table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from factorlake.config import MODEL_INPUTS
from factorlake.ml.datasets import filter_scorable_rows, with_model_inputs
from factorlake.ml.scaling import apply_scaler
from factorlake.operators import feature_quality, macro, quantiles, rolling
from factorlake.operators.cleaning import nonfinite_to_null
from factorlake.operators.feature_quality import STORED_COLUMNS, STORED_INPUTS
from factorlake.operators.prices import BAR_KEY
from factorlake.queries.inputs import Inputs

_RATIOS = ("rev_qoq", "debt_equity", "gross_margin")
_PROFILE_PERCENTS = (1, 5, 25, 50, 75, 95, 99)


def _load_finite_columns(
    spark: SparkSession, data_dir: str, cols: Sequence[str]
) -> DataFrame:
    return nonfinite_to_null(
        with_model_inputs(Inputs(spark, data_dir)["feature_rows"]).select(
            *BAR_KEY, *cols
        )
    )


def winsorize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winsorize each feature at its exact 1st and 99th percentiles within each trade date."""
    return quantiles.winsorize(
        _load_finite_columns(spark, data_dir, STORED_INPUTS),
        STORED_INPUTS,
        ["trade_date"],
    )


def approx_winsorize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winsorize the three ratios at approximate global percentiles, which avoids a shuffle."""
    return quantiles.approx_winsorize(
        _load_finite_columns(spark, data_dir, _RATIOS), _RATIOS
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the distribution of each model column with seven approximate percentiles."""
    features_df = _load_finite_columns(spark, data_dir, STORED_COLUMNS)
    return quantiles.approx_quantiles(features_df, STORED_COLUMNS, _PROFILE_PERCENTS)


def rolling_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the z-score of each model input over a rolling 63-row window per ticker."""
    features_df = _load_finite_columns(spark, data_dir, MODEL_INPUTS)
    return rolling.rolling_zscore(features_df, *BAR_KEY, MODEL_INPUTS).drop(
        *MODEL_INPUTS
    )


def join_macro_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each feature row to the latest macroeconomic indicators published as of its trade date."""
    inputs = Inputs(spark, data_dir)
    return macro.join_macro(
        inputs["feature_rows"].select(*BAR_KEY), inputs["macro_series"]
    )


def feature_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model column's invalid values and the rows excluded from training by that column alone."""
    return feature_quality.feature_audit(Inputs(spark, data_dir)["feature_rows"])


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly feature drift relative to the live model's scaler statistics."""
    inputs = Inputs(spark, data_dir)
    return feature_quality.feature_drift(
        apply_scaler(
            filter_scorable_rows(inputs["feature_rows"]), inputs.model().scaler
        )
    )
