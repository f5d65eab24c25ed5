"""Jobs that train return models and score feature tables with a saved model."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any, Literal, NamedTuple

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.param import Param
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlake import schemas
from factorlake.config import (
    DEFAULT_FEATURES,
    DEFAULT_TRAINING,
    MODEL_INPUTS,
    PREDICTION,
    TARGET,
    RateCycle,
    TrainingConfig,
)
from factorlake.functions.finance import label_up
from factorlake.functions.numeric import is_finite
from factorlake.ml import splits
from factorlake.ml.datasets import filter_scorable_rows, filter_trainable_rows
from factorlake.ml.mlp import PROBABILITY_COL
from factorlake.ml.model import ReturnModel, predict
from factorlake.ml.scaling import Scaler, ScalerModel, fit_scaler
from factorlake.ml.shrinkage import Ridge, ShrunkenMLP
from factorlake.ml.training import MLP
from factorlake.operators.cleaning import require_rows
from factorlake.operators.evaluation import roc_auc
from factorlake.operators.latest import latest_per_entity
from factorlake.operators.prices import BAR_KEY
from factorlake.operators.tables import preview, union_tables
from factorlake.plans.lake import WriteResult, write_with_counts
from factorlake.session import materialize
from factorlake.sources.tables import read_table, summary_table
from factorlake.workspace import Workspace

log = logging.getLogger(__name__)

REGULARIZED_TRAINING = TrainingConfig(dropout=0.2, rate_cycle=RateCycle())


class TrainingRun(NamedTuple):
    """A model reloaded after saving, and its input rows with their split assignment in ``side``."""

    model: ReturnModel
    rows: DataFrame

    @property
    def metrics(self) -> dict[str, float]:
        """The row counts and error metrics of the last epoch."""
        return self.model.network.history[-1]

    def predictions(self) -> DataFrame:
        """Return every row's split assignment, label and prediction."""
        network = self.model.network
        label_col = "label_up" if network.classify else TARGET
        return predict(self.rows, self.model).select(
            *BAR_KEY, splits.SIDE, label_col, network.output_col
        )


def _get_label_col(config: TrainingConfig) -> str:
    return "label_up" if config.classify else TARGET


def fit_and_save(
    dataset: DataFrame, scaler: Scaler | ScalerModel, network: MLP, model_path: str
) -> TrainingRun:
    """Fit the scaler and network as a pipeline, then save and reload the model."""
    dataset = dataset.withColumn("label_up", label_up(TARGET))
    fitted_scaler, fitted_network = (
        Pipeline(stages=[scaler, network]).fit(dataset).stages
    )
    ReturnModel(fitted_network, fitted_scaler).save(model_path)

    run = TrainingRun(ReturnModel.load(model_path), dataset)
    metrics = run.metrics
    log.info(
        "Saved a model of %(rows)d usable rows (%(train_rows)d train, %(test_rows)d test): "
        "test loss %(test_loss)s, MSE %(test_mse)s, MAE %(test_mae)s",
        metrics | {"rows": metrics["train_rows"] + metrics["test_rows"]},
    )
    if fitted_network.classify:
        test_predictions = splits.on_sides(run.predictions(), "test")
        log.info(
            "Test ROC-AUC %s",
            roc_auc(test_predictions, "label_up", PROBABILITY_COL).first().auc,
        )
    return run


def train_model(
    features: DataFrame,
    model_path: str,
    config: TrainingConfig = DEFAULT_TRAINING,
    split: Literal["random", "time"] = "random",
    state_path: str | None = None,
    horizon: int = DEFAULT_FEATURES.horizon,
    params: Mapping[Param, Any] | None = None,
) -> TrainingRun:
    """Clean, scale and split a feature table, train the network on it, and save the network and scaler.

    The ``random`` split leaks data, so its test errors are optimistic: neighbouring days with overlapping
    labels fall in both sets, and the scaler is fitted on all rows. The ``time`` split holds out the latest
    dates without leakage, and clips inputs to the training range.
    With a ``state_path``, an interrupted run resumes from its checkpoint.

    The cleaned rows are scanned many times, mostly for a few columns, so they are stored as Parquet for the session.

    ``params`` is a Spark ML parameter map over the parameters of ``Scaler`` and ``MLP``, such as ``{MLP.dropout: 0.2}``
    or one from a ``ParamGridBuilder``. It overrides ``config``.
    """
    is_time_split = split == "time"
    scaler = Scaler(
        train_only=is_time_split, limited=is_time_split, state_path=state_path
    )
    network = MLP(config, _get_label_col(config), state_path=state_path)
    for param, value in (params or {}).items():
        stage = network if network.hasParam(param.name) else scaler
        stage.set(stage.getParam(param.name), value)
    config = network.config
    input_cols = scaler.getOrDefault(scaler.cols)
    network.set(network.label, _get_label_col(config))
    workspace = Workspace(features.sparkSession)
    if is_time_split:
        dataset = workspace.result(
            purged_split(features, config.test_size, horizon, input_cols)
        )
    else:
        trainable_rows = workspace.result(
            filter_trainable_rows(features, input_cols).select(
                *BAR_KEY, *input_cols, TARGET
            )
        )
        dataset = splits.split_train_test(
            trainable_rows, BAR_KEY, config.test_size, config.seed
        )
    return fit_and_save(dataset, scaler, network, model_path)


def purged_split(
    features: DataFrame,
    test_size: float = DEFAULT_TRAINING.test_size,
    horizon: int = DEFAULT_FEATURES.horizon,
    input_cols: Sequence[str] = MODEL_INPUTS,
) -> DataFrame:
    """Split the trainable rows by date so that no training label overlaps the test period."""
    cutoff_date = splits.first_test_date(
        filter_trainable_rows(features, input_cols), test_size
    )
    trainable_rows = filter_trainable_rows(
        splits.with_label_end(features, horizon), input_cols
    )
    return splits.split_by_time(
        trainable_rows.select(*BAR_KEY, *input_cols, TARGET, "label_end"), cutoff_date
    )


def train_factor_model(
    factors: DataFrame,
    cols: Sequence[str],
    model_path: str,
    config: TrainingConfig = REGULARIZED_TRAINING,
    horizon: int = DEFAULT_FEATURES.horizon,
    families: Sequence[Sequence[str]] | None = None,
    penalty: float = 10.0,
) -> TrainingRun:
    """Train on a wide factor table, split by time. Few rows are complete, so missing factors are mean-imputed.

    An unconstrained network overfits on hundreds of quarterly ratios by memorizing companies. If ``families``
    partitions ``cols`` into groups, a ridge regression with this ``penalty`` sets the relative weights within each.
    """
    dataset = splits.split_wide_table(
        Workspace(factors.sparkSession).result(factors), config.test_size, horizon
    )
    scaler = Scaler(cols, train_only=True, limited=True).fit(dataset)
    label_col = _get_label_col(config)
    network = (
        ShrunkenMLP(families, penalty, config, label=label_col)
        if families
        else MLP(config, label_col)
    )
    return fit_and_save(scaler.fill_missing(dataset), scaler, network, model_path)


def fit_linear_model(
    stored_factors: DataFrame,
    cols: Sequence[str],
    penalty: float = 1.0,
    test_size: float = DEFAULT_TRAINING.test_size,
    horizon: int = DEFAULT_FEATURES.horizon,
) -> PipelineModel | None:
    """Fit a scaler and a ridge regression on ``cols``, split by time. Returns ``None`` if there are no training rows.

    Scans the stored table twice, for the scaler and for the moments, without shuffling its wide rows.
    """
    dataset = splits.split_wide_table(stored_factors, test_size, horizon)
    scaler = fit_scaler(
        splits.on_sides(dataset, "train"), cols
    ).with_neutral_empty_columns()
    return (
        Pipeline(stages=[scaler, Ridge(penalty)]).fit(dataset)
        if scaler.row_count
        else None
    )


def factor_weights(
    spark: SparkSession, linear_model: PipelineModel | None
) -> DataFrame:
    """Return one row per factor of a :func:`fit_linear_model` result, repeating the intercept and metrics on each."""
    records = []
    if linear_model is not None:
        scaler, ridge = linear_model.stages
        factors = zip(scaler.cols, scaler.means, scaler.scales, ridge.weights)
        model_stats = {"intercept": ridge.intercept, **ridge.metrics}
        records = [
            dict(zip(("factor", "mean", "scale", "weight"), factor), **model_stats)
            for factor in factors
        ]
    return summary_table(spark, records, schemas.FACTOR_WEIGHTS)


def walk_forward(
    features: DataFrame,
    config: TrainingConfig = DEFAULT_TRAINING,
    horizon: int = DEFAULT_FEATURES.horizon,
    limited: bool = False,
    parallelism: int = 4,
) -> DataFrame:
    """Predict each calendar year with a separate model, trained on the labels that ended before that year.

    If ``limited``, inputs are clipped to the model's training range.
    Up to ``parallelism`` years train concurrently, since a single training run uses at most one core per shard.
    """
    scorable_rows = materialize(
        filter_scorable_rows(splits.with_label_end(features, horizon)).select(
            *BAR_KEY,
            *MODEL_INPUTS,
            TARGET,
            F.year("trade_date").alias("year"),
            F.when(is_finite(TARGET), F.year("label_end")).alias("label_year"),
        )
    )
    years, first_label_year = scorable_rows.agg(
        F.sort_array(F.collect_set("year")), F.min("label_year")
    ).first()
    schema = f"ticker string, trade_date date, train_rows bigint, {PREDICTION} double"
    empty_df = summary_table(features.sparkSession, [], schema)

    @inheritable_thread_target(features.sparkSession)
    def predict_year(year: int) -> DataFrame:
        train_df = scorable_rows.filter(F.col("label_year") < year)
        model = Pipeline(stages=[Scaler(limited=limited), MLP(config)]).fit(train_df)
        train_count = (
            F.lit(model.stages[0].row_count).cast("bigint").alias("train_rows")
        )
        return model.transform(scorable_rows.filter(F.col("year") == year)).select(
            *BAR_KEY, train_count, PREDICTION
        )

    test_years = [
        year
        for year in years
        if first_label_year is not None and year > first_label_year
    ]
    with ThreadPoolExecutor(parallelism) as pool:
        return union_tables([empty_df, *pool.map(predict_year, test_years)])


def score(
    spark: SparkSession,
    features: DataFrame | str,
    model_path: str,
    output_path: str,
    latest: bool = False,
    strict: bool = False,
) -> WriteResult:
    """Score every complete feature row with the saved model, overwriting the table at ``output_path``.

    ``features`` is a DataFrame, such as ``lake.features.read()``, or a path to plain Parquet files. With ``latest``,
    only each ticker's latest complete row is scored. A missing scaler is refitted on the complete rows with a
    warning, or raises an error if ``strict`` is set.
    """
    if isinstance(features, str):
        features = read_table(spark, features, schemas.FEATURE_ROWS)
    scorable_rows = filter_scorable_rows(features).select(*BAR_KEY, *MODEL_INPUTS)
    require_rows(
        scorable_rows,
        "No feature row has complete inputs, so there is nothing to score.",
    )
    model = ReturnModel.load(model_path, refit_on=None if strict else scorable_rows)
    rows_to_score = (
        latest_per_entity(scorable_rows, ["ticker"], "trade_date")
        if latest
        else scorable_rows
    )
    predictions = predict(rows_to_score, model).select(
        "trade_date", "ticker", model.network.output_col
    )
    result = write_with_counts("predictions", predictions, output_path, "ticker")
    log.info("First predictions: %s", preview(result.table, BAR_KEY).collect())
    return result
