"""Tests that per-row and per-step training operations stay cheap without changing numerical results."""

import numpy as np
import pytest

from factorlake.config import TrainingConfig
from factorlake.ml import network
from factorlake.plans import modelling
from tests.builders import INF, day, table


@pytest.fixture(scope="module")
def features():
    a, b, c = np.random.default_rng(0).normal(size=(3, 300))
    return table(
        "feature_rows",
        [
            (f"T{n % 3}", day(n // 3), a[n], b[n], c[n], 100.0, a[n] * b[n])
            for n in range(300)
        ],
    )


def test_random_split_reads_only_key_columns(features, tmp_path, capsys):
    run = modelling.train_model(
        features, str(tmp_path), TrainingConfig(epochs=1, classify=True)
    )
    split_counts_df = run.rows.groupBy("side").count()
    split_counts_df.explain()
    assert (
        "ReadSchema: struct<ticker:string,trade_date:date>" in capsys.readouterr().out
    )
    assert dict(split_counts_df.collect()) == {"train": 240, "test": 60}


@pytest.mark.parametrize("label", [0.0, 1.0])
def test_log_loss_is_numerically_stable_without_logaddexp(label, monkeypatch):
    logits = np.array([-1e30, -800, -40, -1, 0, 1e-9, 1, 40, 800, 1e30])
    expected = np.logaddexp(0, logits) - label * logits
    monkeypatch.delattr(np, "logaddexp")
    with np.errstate(over="raise", invalid="raise"):
        losses = [
            network.error_sums(logit, np.array([label]), True)[0]
            for logit in logits[:, None]
        ]
    np.testing.assert_allclose(losses, expected, rtol=1e-14)


@pytest.mark.parametrize("start", [30_000, 10**7])
def test_converged_bias_correction_gives_identical_weights_across_learning_rates(
    start, monkeypatch
):
    def compute_weights():
        adam = network.Adam(*np.zeros((3, 4)), start)
        for learning_rate in (0.0001, 0.003):
            adam.follow(
                (np.copyto(adam.gradient, np.sin(step)) for step in range(9000)),
                learning_rate,
            )
        return adam.weights.tolist()

    fast_path_weights = compute_weights()
    monkeypatch.setattr(network, "_SETTLED_STEPS", INF)
    assert fast_path_weights == compute_weights() != [0] * 4


def test_time_split_reads_only_split_column(features, tmp_path, capsys):
    run = modelling.train_model(
        features,
        str(tmp_path),
        TrainingConfig(epochs=1, dropout=0.2),
        "time",
        horizon=10,
    )
    split_counts_df = run.rows.groupBy("side").count()
    split_counts_df.explain()
    assert "ReadSchema: struct<side:string>" in capsys.readouterr().out
    assert dict(split_counts_df.collect()) == {"train": 210, "purged": 30, "test": 60}


def test_dropout_masks_reuse_one_aligned_buffer():
    masks_per_step = list(
        network._dropout_masks([(64, 32), (32, 32)], 100, 0.2, np.random.default_rng(0))
    )
    addresses = {mask.ctypes.data for masks in masks_per_step for mask in masks}
    assert (len(masks_per_step), len(addresses)) == (
        100,
        2 * network._MASK_BUFFER_STEPS,
    )
    assert {address % network._CACHE_LINE_BYTES for address in addresses} == {0}


def test_dropout_yields_empty_masks_for_every_step_without_hidden_layers():
    assert [
        len(masks)
        for masks in network._dropout_masks([], 37, 0.2, np.random.default_rng(0))
    ] == [0] * 37
