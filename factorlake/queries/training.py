"""Queries for preparing training data and training variants of the return model."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlake import schemas
from factorlake.config import (
    DEFAULT_TRAINING,
    PREDICTION,
    TARGET,
    RateCycle,
    TrainingConfig,
)
from factorlake.ml import mlp, scaling, splits
from factorlake.ml.datasets import (
    INPUT_VECTOR,
    assemble_features,
    filter_trainable_rows,
)
from factorlake.ml.model import ReturnModel
from factorlake.operators import factors
from factorlake.operators.features import build_features
from factorlake.operators.macro import MACRO_FACTORS
from factorlake.operators.prices import BAR_KEY
from factorlake.plans import modelling, tuning
from factorlake.plans.lake import Lake
from factorlake.queries.features import build_factor_table, run_full_pipeline
from factorlake.queries.inputs import Inputs
from factorlake.sources.tables import read_table, summary_table

_LEARNING_CURVE_COLUMNS = (
    "train_rows",
    "test_rows",
    "train_mse",
    "train_mae",
    "test_mse",
    "test_mae",
)
_FACTOR_FAMILIES = (
    (*factors.RATIO_FACTORS, *factors.PAIR_FACTORS),
    factors.SCORE_FACTORS,
    MACRO_FACTORS,
)
_CANDIDATE_CONFIGS = [
    TrainingConfig(dropout=rate, rate_cycle=cycle)
    for rate in (0.0, 0.2)
    for cycle in (None, RateCycle())
]
_TRIALS_SCHEMA = (
    "dropout boolean, schedule string, fit_rows bigint, validation_rows bigint, test_rows bigint, "
    "validation_mse double, chosen boolean, test_mse double"
)


def _read_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir)["feature_rows"]


def _train(
    spark: SparkSession, data_dir: str, config: TrainingConfig
) -> modelling.TrainingRun:
    return modelling.train_model(
        _read_feature_rows(spark, data_dir), Lake.scratch(spark).model_path, config
    )


def fit_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload the scaler, then return the mean and scale of each feature."""
    path = Lake.scratch(spark).path("scaler")
    scaling.fit_scaler(filter_trainable_rows(_read_feature_rows(spark, data_dir))).save(
        path
    )
    return scaling.ScalerModel.load(path).summary(spark)


def scaled_training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return standardized features and their targets as float32, for training here or with an external tool."""
    trainable_df = filter_trainable_rows(_read_feature_rows(spark, data_dir))
    matrix_df = assemble_features(
        scaling.apply_scaler(trainable_df, scaling.fit_scaler(trainable_df))
    )
    return matrix_df.select(*BAR_KEY, INPUT_VECTOR, F.col(TARGET).cast("float"))


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each trainable row to train or test, using the seeded 80/20 split shared by all random-split runs."""
    return splits.split_train_test(
        filter_trainable_rows(_read_feature_rows(spark, data_dir))
    ).select(*BAR_KEY, splits.SIDE)


def purged_time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split 80/20 by date, purging training rows whose labels overlap the test period."""
    split_df = modelling.purged_split(_read_feature_rows(spark, data_dir))
    return split_df.select(*BAR_KEY, "label_end", "cut_date", splits.SIDE)


def train_return_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the excess-return regressor, then score the train and test sets with the saved model."""
    return _train(spark, data_dir, DEFAULT_TRAINING).predictions()


def train_with_time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the regressor for out-of-time prediction, holding out the latest dates as the test set.

    Uses regularization because the default network overfits a small universe, which a random split does not reveal.
    """
    features_df = _read_feature_rows(spark, data_dir)
    model_path = Lake.scratch(spark).model_path
    return modelling.train_model(
        features_df, model_path, modelling.REGULARIZED_TRAINING, split="time"
    ).predictions()


def train_with_dropout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train as in :func:`train_return_model`, with 20% dropout on the hidden units to reduce overfitting."""
    return _train(spark, data_dir, TrainingConfig(dropout=0.2)).predictions()


def train_direction_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the network as a classifier and predict the probability that a stock outperforms the benchmark."""
    return _train(spark, data_dir, TrainingConfig(classify=True)).predictions()


def training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the regressor and return its learning curve, which shows when more epochs stop helping."""
    network = _train(spark, data_dir, DEFAULT_TRAINING).model.network
    return mlp.training_history(spark, network).select(
        "epoch", *_LEARNING_CURVE_COLUMNS
    )


def train_with_cyclical_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with a cyclical learning rate (ten epochs per cycle) and return the learning curve."""
    network = _train(
        spark, data_dir, TrainingConfig(rate_cycle=RateCycle())
    ).model.network
    return mlp.training_history(spark, network).select(
        "epoch", "learning_rate", *_LEARNING_CURVE_COLUMNS
    )


def resume_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train for half the epochs, resume from the checkpoint, and return the learning curve of both attempts."""
    lake = Lake.scratch(spark)
    for config in (
        replace(DEFAULT_TRAINING, epochs=DEFAULT_TRAINING.epochs // 2),
        DEFAULT_TRAINING,
    ):
        features_df = _read_feature_rows(spark, data_dir)
        run = modelling.train_model(
            features_df, lake.model_path, config, state_path=lake.path("training")
        )
    return mlp.training_history(spark, run.model.network).select(
        "epoch", "attempt", *_LEARNING_CURVE_COLUMNS
    )


def walk_forward_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each year with a model trained only on labels known before that year, avoiding look-ahead bias."""
    return modelling.walk_forward(_read_feature_rows(spark, data_dir))


def train_on_full_factor_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on clipped ratios, rolling z-scores and macro factors, with dropout and a cyclical learning rate.

    All 240 factors are network inputs, weighted by a ridge regression within each of the three factor families.
    Returns every labelled row with its assignment in a purged time split, its label and its prediction.
    """
    inputs = Inputs(spark, data_dir)
    model_path = Lake.scratch(spark).model_path
    factors_df = factors.all_factors(
        build_features(inputs.silver(), *inputs.market()), inputs["macro_series"]
    )
    factor_cols = [name for family in _FACTOR_FAMILIES for name in family]
    config = replace(modelling.REGULARIZED_TRAINING, dropout=0.5)
    return modelling.train_factor_model(
        factors_df, factor_cols, model_path, config, families=_FACTOR_FAMILIES
    ).predictions()


def fit_linear_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge regression on the wide table's 228 factors, test it on the latest dates and return the weights."""
    factors_df = factors.unpacked_factors(
        build_factor_table(spark, data_dir, packed=True)
    )
    return modelling.factor_weights(
        spark, modelling.fit_linear_model(factors_df, factors.WIDE_FACTORS)
    )


def tune_return_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a grid search over dropout and the learning rate schedule.

    Returns the validation error of all four trials and the test error of the best one.
    """
    tuning_result = tuning.tune_model(
        _read_feature_rows(spark, data_dir),
        _CANDIDATE_CONFIGS,
        Lake.scratch(spark).model_path,
    )
    records = [
        {
            "dropout": trial.config.dropout > 0,
            "schedule": "cyclical" if trial.config.rate_cycle else "constant",
            "fit_rows": trial.fit_rows,
            "validation_rows": trial.validation_rows,
            "test_rows": tuning_result.test_rows,
            "validation_mse": trial.validation_mse,
            "chosen": trial is tuning_result.chosen,
            "test_mse": (
                tuning_result.test_mse if trial is tuning_result.chosen else None
            ),
        }
        for trial in (tuning_result.trials if tuning_result else ())
    ]
    return summary_table(spark, records, _TRIALS_SCHEMA)


def documents_to_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline on raw documents and bars, returning each ticker's latest prediction with test metrics."""
    lake = Lake.scratch(spark)
    run_full_pipeline(lake, Inputs(spark, data_dir)).run()
    metrics = ReturnModel.load(lake.model_path).network.history[-1]
    return read_table(spark, lake.predictions_path, schemas.PREDICTIONS).select(
        *BAR_KEY,
        PREDICTION,
        *(
            F.lit(metrics[name]).cast("bigint").alias(name)
            for name in ("train_rows", "test_rows")
        ),
        *(
            F.lit(metrics[name]).cast("double").alias(name)
            for name in ("test_mse", "test_mae")
        ),
    )
