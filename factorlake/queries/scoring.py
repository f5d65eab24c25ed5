"""Queries for batch scoring, comparing and backtesting saved models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factorlake import schemas
from factorlake.config import MODEL_INPUTS, TARGET, FeatureConfig
from factorlake.ml.datasets import filter_scorable_rows, filter_trainable_rows
from factorlake.ml.model import compare_models, predict
from factorlake.operators import portfolio
from factorlake.operators.cleaning import nonfinite_to_null
from factorlake.operators.features import unlabelled_features
from factorlake.operators.latest import latest_per_entity
from factorlake.operators.prices import BAR_KEY
from factorlake.operators.tables import project_output
from factorlake.plans import modelling
from factorlake.plans.lake import Lake
from factorlake.queries.inputs import LIVE_MODEL, Inputs


def _run_scoring(inputs: Inputs, model_name: str, latest: bool = False) -> DataFrame:
    """Deploy a saved model to a scratch lake and run the scoring job with it."""
    lake = Lake.scratch(inputs.spark)
    inputs.model(model_name).save(lake.model_path)
    paths = (inputs.path("feature_rows"), lake.model_path, lake.predictions_path)
    return modelling.score(inputs.spark, *paths, latest=latest).table


def score_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the excess return for every complete feature row with the live model."""
    return _run_scoring(Inputs(spark, data_dir), LIVE_MODEL)


def score_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each ticker's latest complete feature row with the live model."""
    return _run_scoring(Inputs(spark, data_dir), LIVE_MODEL, latest=True)


def score_without_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score with the model that has no saved scaler, fitting a new scaler on the scoring data."""
    return _run_scoring(Inputs(spark, data_dir), "no_scaler")


def current_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live model's latest prediction per universe ticker, forward-filling reports to the latest bars."""
    inputs = Inputs(spark, data_dir)
    scorable_df = filter_scorable_rows(
        unlabelled_features(
            inputs.silver(), *inputs.market(), FeatureConfig(extend_tail=True)
        )
    )
    latest_df = latest_per_entity(
        scorable_df.select(*BAR_KEY, *MODEL_INPUTS), ["ticker"], "trade_date"
    )
    return project_output(predict(latest_df, inputs.model()), schemas.PREDICTIONS)


def compare_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the saved models by error on the same labelled rows, to choose which one to deploy."""
    inputs = Inputs(spark, data_dir)
    return compare_models(
        filter_trainable_rows(inputs["feature_rows"]), inputs["saved_models"]
    )


def backtest_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the live model's top-ten portfolio. Only the rebalance dates need to be scored."""
    inputs = Inputs(spark, data_dir)
    candidates_df = portfolio.filter_rebalance_dates(
        nonfinite_to_null(filter_scorable_rows(inputs["feature_rows"]), [TARGET])
    )
    return portfolio.backtest(
        portfolio.top_k_holdings(predict(candidates_df, inputs.model()))
    )
