"""Tests for scaling, splitting, training and scoring on small tables with known results."""

import warnings
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from factorlake.config import MODEL_INPUTS, RateCycle, TrainingConfig
from factorlake.ml import network
from factorlake.ml.scaling import ScalerModel, apply_scaler, fit_scaler
from factorlake.operators.cleaning import UnusableInputError
from factorlake.plans import modelling
from tests.builders import INF, NAN, column, day, rows, table

FAST_TRAINING_CONFIG = TrainingConfig(hidden=(16, 8), epochs=4, learning_rate=0.01)


@pytest.fixture(scope="module")
def planted():
    """Return about three years of synthetic features for four tickers, with a nonlinear target."""
    a, b, c = np.random.default_rng(5).normal(size=(3, 4000))
    target = a * b + np.abs(c)
    records = [
        (f"T{n % 4}", day(n // 4), a[n], b[n], c[n], 100.0, target[n])
        for n in range(4000)
    ]
    return table("feature_rows", records)


def test_scaler_uses_population_stddev():
    values = table("x double, flat double", [(1, 0.1), (2, 0.1), (3, 0.1)])
    scaled = apply_scaler(values, fit_scaler(values, ["x", "flat"]))
    assert rows(scaled) == [
        (pytest.approx(-1.224745), 0),
        (0, 0),
        (pytest.approx(1.224745), 0),
    ]


def test_limited_scaler_clips_to_training_range(tmp_path):
    train_df = table("x double", [(1,), (3,)])
    fit_scaler(train_df, ["x"]).limited_to(train_df).save(str(tmp_path / "scaler"))
    scaled = apply_scaler(
        table("x double", [(-9,), (2.5,), (99,)]),
        ScalerModel.load(str(tmp_path / "scaler")),
    )
    assert rows(scaled) == [(-1,), (0.5,), (1,)]


def test_time_split_purges_overlapping_labels():
    history = table(
        "feature_rows",
        [("A", day(n), None if n == 7 else 1, 1, 1, 1, 1) for n in range(11)],
    )
    splits = column(modelling.purged_split(history, horizon=3), "side", "trade_date")
    assert splits == ["train"] * 6 + ["purged"] * 2 + ["test"] * 2


@pytest.fixture
def with_odd_rows(planted):
    invalid_rows = [
        (NAN, 1, 1, 1, 1),
        (1, INF, 1, 1, 1),
        (1, 1, None, 1, 1),
        (1, 1, 1, -1, 1),
        (1, 1, 1, 1, -INF),
    ]
    return planted.union(
        table(
            "feature_rows",
            [("ODD", day(n), *values) for n, values in enumerate(invalid_rows)],
        )
    )


def test_network_learns_nonlinear_target(with_odd_rows, tmp_path):
    run = modelling.train_model(
        with_odd_rows, str(tmp_path), TrainingConfig(epochs=30, learning_rate=0.005)
    )
    held_out = np.array(
        rows(run.predictions().filter("side = 'test'"), "excess_ret", "pred_excess_ret")
    )
    mse = np.mean((held_out[:, 0] - held_out[:, 1]) ** 2)
    assert len(held_out) == 800
    assert mse < 0.05 * held_out[:, 0].var()
    assert run.metrics["test_mse"] == pytest.approx(mse, rel=1e-4)


def test_classifier_learns_direction_with_dropout(with_odd_rows, tmp_path):
    config = TrainingConfig(
        classify=True, dropout=0.2, epochs=20, rate_cycle=RateCycle(0.001, 0.02)
    )
    predictions = modelling.train_model(
        with_odd_rows, str(tmp_path), config
    ).predictions()
    labels, probabilities = np.array(
        rows(predictions.filter("side = 'test'"), "label_up", "prob_up")
    ).T
    assert np.mean(labels == (probabilities > 0.5)) > 0.95 > labels.mean()


def test_factor_model_imputes_mean_and_drops_all_null_columns(planted, tmp_path):
    factors = planted.withColumns(
        {"sparse": F.expr("if(rev_qoq > 0, 2D, null)"), "empty": F.expr("double(null)")}
    )
    cols = ["rev_qoq", "debt_equity", "gross_margin", "sparse", "empty"]
    run = modelling.train_factor_model(
        factors, cols, str(tmp_path), replace(FAST_TRAINING_CONFIG, epochs=10)
    )
    assert run.model.scaler.cols == cols[:-1]
    assert np.isfinite(column(run.predictions(), "pred_excess_ret")).sum() == 4000
    assert run.metrics["test_mse"] < 0.5 * np.var(column(planted, "excess_ret"))


def test_training_is_independent_of_row_order_and_partitioning(planted, tmp_path):
    first = modelling.train_model(planted, str(tmp_path), FAST_TRAINING_CONFIG).model
    second = modelling.train_model(
        planted.repartition(5).sortWithinPartitions("rev_qoq"),
        str(tmp_path),
        FAST_TRAINING_CONFIG,
    ).model
    assert first.network.state() == second.network.state()


def test_cyclical_learning_rate_is_triangular():
    rates = [
        TrainingConfig(rate_cycle=RateCycle(1, 3, 2)).rate_in(epoch)
        for epoch in range(1, 7)
    ]
    assert rates == [1, 2, 3, 2, 1, 2]


def corrupt_features_from(features, offset, *cols):
    on_or_after_cutoff = F.col("trade_date") >= day(offset)
    return features.withColumns(
        {name: F.when(on_or_after_cutoff, 9.0).otherwise(F.col(name)) for name in cols}
    )


def test_time_split_prevents_test_data_leakage(planted, tmp_path):
    corrupted_df = corrupt_features_from(planted, 800, "rev_qoq", "excess_ret")
    first, second = (
        modelling.train_model(df, str(tmp_path), FAST_TRAINING_CONFIG, "time").model
        for df in (planted, corrupted_df)
    )
    assert first.scaler.state() == second.scaler.state()
    assert first.network.weights.tolist() == second.network.weights.tolist()


def test_walk_forward_excludes_future_labels(planted):
    config = replace(FAST_TRAINING_CONFIG, epochs=1)
    corrupted_df = corrupt_features_from(planted, 356, "excess_ret")
    baseline, perturbed = (
        rows(modelling.walk_forward(df, config, horizon=10))
        for df in (planted, corrupted_df)
    )
    assert {(row[1].year, row[2]) for row in baseline} == {
        (2021, 4 * 356),
        (2022, 4 * 721),
    }
    assert [row for row in baseline if row[1].year == 2021] == [
        row for row in perturbed if row[1].year == 2021
    ]
    assert baseline != perturbed


class TestScoring:
    @pytest.fixture
    def paths(self, tmp_path):
        records = [
            ("A", day(0), 1, 1, 1, 1, 0.1),
            ("A", day(1), 2, 1, 1, 1, None),
            ("A", day(2), INF, 1, 1, 1, 0.1),
        ]
        table(
            "feature_rows", [*records, ("B", day(0), 1, 1, 1, -1, 0.1)]
        ).write.parquet(str(tmp_path / "features"))
        return [str(tmp_path / name) for name in ("features", "model", "predictions")]

    def test_raises_when_no_rows_are_scorable(self, spark, paths):
        table("feature_rows", [("A", day(0))]).write.mode("overwrite").parquet(paths[0])
        with pytest.raises(UnusableInputError):
            modelling.score(spark, *paths)
