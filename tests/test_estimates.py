"""Tests that approximate and model-based queries stay within their error bounds on the sample tables."""

import numpy as np
import pandas as pd
import pytest

from factorlake.config import MODEL_INPUTS
from factorlake.plans.modelling import walk_forward
from factorlake.queries import (
    evaluation,
    factors,
    features,
    features_sql,
    market,
    training,
)
from factorlake.queries.evaluation_sql import roc_auc_sql
from factorlake.queries.inputs import Inputs
from factorlake.queries.inputs_sql import FORECAST_PAIRS, SCORABLE_ROWS, TRAINABLE_ROWS
from factorlake.queries.training_sql import PURGED_TIME_SPLIT
from tests.comparison import run_sql

KEY_COLUMNS = ["ticker", "trade_date"]
MONTH_START_EXPR = "date_trunc('month', trade_date)::DATE AS month_start"


@pytest.fixture(scope="module")
def result(spark, sample):
    return (
        lambda query, key: query(spark, sample)
        .toArrow()
        .to_pandas()
        .set_index(key)
        .sort_index()
    )


@pytest.fixture(scope="module")
def truth(sample):
    return lambda sql, key: run_sql(sample, sql).to_pandas().set_index(key).sort_index()


def assert_near_quantile(estimate, values, probability):
    values = values[np.isfinite(values)]
    assert estimate in set(values)
    assert (values < estimate).sum() <= (probability + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - 0.001) * len(values) - 1


def test_approx_market_coverage_is_within_tolerance(result, truth):
    count_exprs = "count(*) AS row_count, count(DISTINCT ticker), count(DISTINCT (ticker, trade_date))"
    exact = truth(
        f"SELECT {MONTH_START_EXPR}, {count_exprs} FROM price_bars GROUP BY ALL",
        "month_start",
    )
    approx = result(market.approx_market_coverage, "month_start")
    assert approx.row_count.equals(exact.row_count)
    np.testing.assert_allclose(approx, exact, rtol=0.05)


def test_approx_feature_quantiles_are_within_tolerance(result, truth):
    features_df = truth("FROM feature_rows", KEY_COLUMNS)
    quantiles = result(factors.approx_feature_quantiles, ["feature", "pct"])
    assert len(quantiles) == 35
    for (feature, percentile), (value_count, estimate) in quantiles.iterrows():
        assert value_count == np.isfinite(features_df[feature]).sum()
        assert_near_quantile(estimate, features_df[feature], percentile / 100)


def test_winsorizes_at_approx_quantiles(result, truth):
    features_df = truth("FROM feature_rows", KEY_COLUMNS).replace(
        [np.inf, -np.inf], np.nan
    )
    for name, clipped in result(factors.approx_winsorize_features, KEY_COLUMNS).items():
        assert_near_quantile(clipped.min(), features_df[name], 0.01)
        assert_near_quantile(clipped.max(), features_df[name], 0.99)
        assert clipped.equals(features_df[name].clip(clipped.min(), clipped.max()))


def test_approx_monthly_roc_auc_is_within_tolerance(result, truth):
    exact = truth(
        roc_auc_sql(
            f"SELECT *, {MONTH_START_EXPR} FROM ({FORECAST_PAIRS})", "month_start"
        ),
        "month_start",
    )
    np.testing.assert_allclose(
        result(evaluation.approx_roc_auc, "month_start"), exact, rtol=0, atol=0.005
    )


def test_enterprise_value_uses_point_in_time_fundamentals(result, truth):
    fundamentals = truth(features_sql.POINT_IN_TIME_FUNDAMENTALS, KEY_COLUMNS)
    valuations = result(features.estimated_enterprise_multiples, KEY_COLUMNS)
    assert valuations.index.equals(fundamentals.index)
    np.testing.assert_allclose(
        valuations.enterprise_value,
        valuations.market_cap + valuations.debt - valuations.cash.fillna(0),
    )
    assert valuations.ev_to_ebitda.notna().mean() > 0.5
    multiples = valuations.dropna(subset="ev_to_ebitda")
    assert (
        (multiples.debt_basis == "borrowings") & (multiples.ebitda_basis == "earnings")
    ).mean() > 0.5


def relative_test_error(predictions):
    test_df = predictions[predictions.side == "test"]
    return (
        (test_df.pred_excess_ret - test_df.excess_ret) ** 2
    ).mean() / test_df.excess_ret.var(ddof=0)


@pytest.fixture(scope="module")
def usable(truth):
    return truth(TRAINABLE_ROWS, KEY_COLUMNS)


@pytest.fixture(scope="module")
def regression(result):
    return result(training.train_return_model, KEY_COLUMNS)


@pytest.fixture(scope="module")
def history(result):
    return result(training.training_history, "epoch")


def test_regressor_beats_mean_baseline_on_test_set(result, regression, usable):
    assert regression.excess_ret.equals(usable.excess_ret)
    assert regression.side.equals(result(training.split_train_test, KEY_COLUMNS).side)
    assert (regression.side == "test").sum() == -(-len(usable) // 5)
    assert relative_test_error(regression) < 0.85
    assert (
        regression.pred_excess_ret.groupby([usable[name] for name in MODEL_INPUTS])
        .nunique()
        .max()
        == 1
    )


def test_dropout_changes_predictions_and_still_beats_baseline(result, regression):
    dropout_predictions = result(training.train_with_dropout, KEY_COLUMNS)
    assert dropout_predictions.side.equals(regression.side)
    assert not np.allclose(
        dropout_predictions.pred_excess_ret, regression.pred_excess_ret
    )
    assert relative_test_error(dropout_predictions) < 0.85


def test_classifier_ranks_positives_above_negatives(result):
    predictions = result(training.train_direction_classifier, KEY_COLUMNS)
    positives, negatives = (
        predictions.query(f"side == 'test' and label_up == {label}").prob_up.to_numpy()
        for label in (1, 0)
    )
    assert predictions.prob_up.between(0, 1).all()
    assert np.greater.outer(positives, negatives).mean() >= 0.68


def test_learning_curve_decreases_to_final_model_error(history, regression):
    test_df = regression[regression.side == "test"]
    assert list(history.index) == list(range(1, 51))
    assert set(zip(history.train_rows, history.test_rows)) == {
        (len(regression) - len(test_df), len(test_df))
    }
    assert history.train_mse[50] < history.train_mse[1]
    assert history.test_mae[50] == pytest.approx(
        (test_df.pred_excess_ret - test_df.excess_ret).abs().mean()
    )


def test_resumed_training_matches_uninterrupted_run(result, history):
    resumed = result(training.resume_training, "epoch")
    assert list(resumed.pop("attempt")) == [1] * 25 + [2] * 25
    assert resumed.equals(history)


def test_cyclical_learning_rate_schedule(result, usable):
    learning_curve = result(training.train_with_cyclical_rate, "epoch")
    assert list(learning_curve.learning_rate[[1, 6, 10, 11]]) == pytest.approx(
        [0.0001, 0.003, 0.00068, 0.0001]
    )
    assert learning_curve.test_mse[50] < 0.85 * usable.excess_ret.var()


def test_time_split_model_beats_mean_baseline(result, truth):
    predictions = result(training.train_with_time_split, KEY_COLUMNS)
    assert predictions.side.equals(truth(PURGED_TIME_SPLIT, KEY_COLUMNS).side)
    assert relative_test_error(predictions) < 1


def test_walk_forward_trains_on_labels_available_before_each_year(result, truth):
    predictions = result(training.walk_forward_predictions, KEY_COLUMNS)
    scorable_df = truth(
        f"FROM ({SCORABLE_ROWS}) WHERE year(trade_date) > 2011", KEY_COLUMNS
    )
    label_years = pd.to_datetime(
        truth(PURGED_TIME_SPLIT, KEY_COLUMNS).label_end
    ).dt.year
    assert predictions.index.equals(scorable_df.index)
    assert sorted(set(predictions.train_rows)) == [
        (label_years < year).sum() for year in (2012, 2013)
    ]
    assert np.isfinite(predictions.pred_excess_ret).all()


def test_walk_forward_limited_to_training_range_correlates_with_future_returns(
    result, truth
):
    predictions = result(
        lambda *args: walk_forward(Inputs(*args)["feature_rows"], limited=True),
        KEY_COLUMNS,
    )
    assert (
        predictions.pred_excess_ret.corr(
            truth(SCORABLE_ROWS, KEY_COLUMNS).excess_ret.where(np.isfinite)
        )
        > 0.1
    )


def test_tuning_reports_test_error_only_for_best_validation_trial(result, truth):
    trials = result(training.tune_return_model, ["dropout", "schedule"])
    splits = truth(PURGED_TIME_SPLIT, KEY_COLUMNS)
    train_df = splits[splits.side == "train"].reset_index()
    days = np.sort(train_df.trade_date.unique())
    cutoff = days[len(days) * 4 // 5]
    split_sizes = (
        (train_df.label_end < cutoff).sum(),
        (train_df.trade_date >= cutoff).sum(),
        (splits.side == "test").sum(),
    )
    assert (
        list(zip(trials.fit_rows, trials.validation_rows, trials.test_rows))
        == [split_sizes] * 4
    )
    assert trials.validation_mse.nunique() == 4
    assert (
        list(trials.index[trials.chosen])
        == list(trials.test_mse.dropna().index)
        == [trials.validation_mse.idxmin()]
    )


def test_full_factor_model_predictions_correlate_with_future_returns(result):
    predictions = result(training.train_on_full_factor_set, KEY_COLUMNS)
    test_df = predictions[predictions.side == "test"]
    assert np.isfinite(predictions.pred_excess_ret).all()
    assert test_df.pred_excess_ret.corr(test_df.excess_ret) > 0.1
    assert relative_test_error(predictions) < 0.95


def test_end_to_end_pipeline_scores_latest_complete_row_per_ticker(result, truth):
    complete_df = truth(features_sql.FEATURES_FROM_DOCUMENTS, "ticker").dropna(
        subset=MODEL_INPUTS
    )
    predictions = result(training.documents_to_predictions, "ticker")
    assert predictions.trade_date.equals(complete_df.groupby("ticker").trade_date.max())
    assert set(predictions.train_rows + predictions.test_rows) == {
        complete_df.excess_ret.count()
    }
    assert predictions.test_mse.max() < complete_df.excess_ret.var(ddof=0)
