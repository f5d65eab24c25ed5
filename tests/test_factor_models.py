"""Tests for ridge regression, the regularized network and factor screening against NumPy and pandas."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from factorlake.config import TrainingConfig
from factorlake.ml import network, scaling
from factorlake.plans import modelling
from factorlake.queries.training import fit_linear_factor_model
from tests.builders import column, day, rows

FACTORS = [f"f{n}" for n in range(30)] + [
    "coarse",
    "sparse",
    "by_day",
    "constant",
    "late",
]


@pytest.fixture(scope="module")
def panel():
    """Build a 20-ticker panel spanning a year boundary, where each of the first 30 factors weakly predicts returns."""
    rng, num_rows = np.random.default_rng(0), 2000
    df = pd.DataFrame(rng.normal(size=(num_rows, 30)), columns=FACTORS[:30])
    df["excess_ret"] = (
        (df.sum(axis=1) / 5 + rng.normal(size=num_rows) / 4)
        .round(1)
        .mask(rng.random(num_rows) < 0.05)
    )
    df["f0"] = df.f0 * 1e3 + 1e9
    day_index = np.arange(num_rows) // 20
    return df.assign(
        ticker=[f"T{n % 20}" for n in range(num_rows)],
        trade_date=[day(n - 50) for n in day_index.tolist()],
        coarse=df.f1.round(),
        sparse=df.f2.mask(rng.random(num_rows) < 0.9),
        by_day=np.sin(day_index),
        constant=0.1,
        late=df.f3.where(day_index >= 90),
    )


@pytest.fixture(scope="module")
def stored(spark, panel):
    return spark.createDataFrame(pa.Table.from_pandas(panel)).repartition(4)


def assert_matches_reference_ridge(
    weights: pd.DataFrame, df: pd.DataFrame, factors, horizon
):
    """Assert that the fit matches least squares on a design matrix augmented with one L2 penalty row per weight."""
    df = df.sort_values("trade_date").astype({"trade_date": "datetime64[s]"})
    labelled_df = df.assign(
        label_end=df.groupby("ticker").trade_date.shift(-horizon)
    ).dropna(subset="excess_ret")
    days = labelled_df.trade_date.unique()
    cutoff = days[len(days) * 4 // 5]
    train_df = labelled_df[labelled_df.label_end < cutoff]
    test_df = labelled_df[labelled_df.trade_date >= cutoff]
    has_variance = train_df[factors].nunique() > 1
    mean = (
        train_df[factors].mean().where(has_variance, train_df[factors].min()).fillna(0)
    )
    scale = train_df[factors].std(ddof=0).where(has_variance, 1)

    def build_design_matrix(split_df):
        return np.column_stack(
            (((split_df[factors] - mean) / scale).fillna(0), np.ones(len(split_df)))
        )

    penalty = np.eye(len(factors), len(factors) + 1) * len(train_df) ** 0.5
    solution = np.linalg.lstsq(
        np.vstack((build_design_matrix(train_df), penalty)),
        np.pad(train_df.excess_ret, (0, len(factors))),
    )[0]
    expected = {
        "mean": mean,
        "scale": scale,
        "weight": solution[:-1],
        "intercept": solution[-1],
    }
    for name, split_df in (("train", train_df), ("test", test_df)):
        expected[f"{name}_rows"] = len(split_df)
        expected[f"{name}_mse"] = np.mean(
            (build_design_matrix(split_df) @ solution - split_df.excess_ret) ** 2
        )
    assert list(weights.factor) == factors
    for name, values in expected.items():
        np.testing.assert_allclose(
            weights[name], values, rtol=1e-6, atol=1e-9, err_msg=name
        )
    assert not weights.weight[~has_variance.to_numpy()].any()


def test_linear_model_has_no_weights_without_training_rows(spark, stored):
    for insufficient_df in (stored, stored.limit(0)):
        assert (
            rows(
                modelling.factor_weights(
                    spark,
                    modelling.fit_linear_model(insufficient_df, ["f1"], horizon=90),
                )
            )
            == []
        )


def test_regularized_network_uses_all_non_constant_factors(panel, stored, tmp_path):
    config = TrainingConfig(hidden=(8,), epochs=6, learning_rate=0.01, shards=2)
    factor_groups = [FACTORS[:20], FACTORS[20:]]
    run = modelling.train_factor_model(
        stored, FACTORS, str(tmp_path), config, 5, factor_groups, penalty=0.1
    )
    model = run.model.network
    input_weights = network.layer_views(model.weights, model.widths)[0][:, :-1]
    assert run.model.scaler.cols == FACTORS[:-1]
    assert input_weights.any(axis=0).tolist() == [
        name != "constant" for name in FACTORS[:-1]
    ]
    assert np.linalg.matrix_rank(input_weights) == len(factor_groups)
    errors = column(
        run.predictions()
        .filter("side = 'test'")
        .selectExpr("pred_excess_ret - excess_ret as e"),
        "e",
    )
    assert np.mean(np.square(errors)) == pytest.approx(
        run.metrics["test_mse"], rel=1e-4
    )
    assert run.metrics["test_mse"] < 0.15 * panel.excess_ret.var()


@pytest.mark.parametrize("condition", ["true", "late is null", "false"])
def test_wide_table_scaler_matches_spark_aggregates(stored, monkeypatch, condition):
    cols, scaler_stats = ["f0", *FACTORS[-5:]], []
    for limit in (0, len(cols)):
        monkeypatch.setattr(scaling, "MAX_AGGREGATED_COLUMNS", limit)
        scaler = scaling.fit_scaler(stored.filter(condition), cols)
        scaler_stats.append([scaler.row_count, *scaler.means, *scaler.scales])
    np.testing.assert_allclose(*np.array(scaler_stats, float), rtol=1e-9)
