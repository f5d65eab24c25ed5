"""Tests that a training step makes few NumPy calls and still matches standard mini-batch Adam."""

import pickle
from unittest.mock import Mock

import numpy as np
import pytest

from factorlake.ml import network

LAYER_WIDTHS = (4, 64, 32, 1)
BATCH, STEPS = 32, 48
BASE_SETTINGS = {"rate": 0.001, "dropout": 0.0, "classify": False}
# Maps each training variant to (settings, maximum elementwise calls per step).
TRAINING_CONFIGS = {
    "plain": (BASE_SETTINGS, 16),
    "classifier": (BASE_SETTINGS | {"classify": True}, 19),
    "peak_of_rate_cycle": (BASE_SETTINGS | {"rate": 0.003}, 16),
    "dropout": (BASE_SETTINGS | {"dropout": 0.2}, 20),
}


def create_adam_optimizer(dtype=np.float32):
    weights = network.initial_weights(LAYER_WIDTHS, 0).astype(dtype)
    return network.Adam(weights, np.zeros_like(weights), np.zeros_like(weights))


def make_training_data(num_rows, dtype=np.float32):
    inputs = np.random.default_rng(1).normal(size=(num_rows, LAYER_WIDTHS[0]))
    return np.column_stack((inputs, inputs[:, 0] * inputs[:, 1] > 0)).astype(dtype)


def train(adam, rows, settings):
    return network.train_epoch(
        adam,
        LAYER_WIDTHS,
        rows,
        batch_size=BATCH,
        rng=np.random.default_rng(2),
        **settings
    )


@pytest.mark.parametrize("recipe", TRAINING_CONFIGS)
def test_step_stays_within_elementwise_call_limit(recipe, monkeypatch):
    settings, max_calls = TRAINING_CONFIGS[recipe]
    function_names = [
        "sigmoid",
        *(name for name, value in vars(network).items() if isinstance(value, np.ufunc)),
    ]
    for name in function_names:
        monkeypatch.setattr(network, name, Mock(wraps=getattr(network, name)))
    train(create_adam_optimizer(), make_training_data(STEPS * BATCH), settings)
    assert (
        0
        < sum(getattr(network, name).call_count for name in function_names) // STEPS
        <= max_calls
    )
    assert network.sigmoid.call_count <= 1


@pytest.mark.parametrize("recipe", TRAINING_CONFIGS)
def test_epoch_matches_sequential_mini_batch_steps(recipe):
    settings, _ = TRAINING_CONFIGS[recipe]
    rows = make_training_data(3 * BATCH, np.float64)
    epoch_adam = create_adam_optimizer(np.float64)
    reference_adam = create_adam_optimizer(np.float64)
    train(epoch_adam, rows, settings)

    rng = np.random.default_rng(2)
    for batch in np.split(rows[rng.permutation(len(rows))].T, 3, axis=1):
        masks = [
            network._dropout_mask((width, BATCH), settings["dropout"], rng)
            for width in LAYER_WIDTHS[1:-1]
        ]
        backprop = network.Backprop(
            reference_adam.weights, LAYER_WIDTHS, BATCH, settings["classify"]
        )
        backprop(batch[:-1], batch[-1:], np.full((1, BATCH), 1 / BATCH), masks)
        reference_adam.step(backprop.gradient, settings["rate"])
    np.testing.assert_allclose(epoch_adam.vectors, reference_adam.vectors, rtol=1e-12)


def test_partial_batch_gradient_matches_finite_differences_with_wide_layers():
    rows = make_training_data(5, np.float64)
    adam = create_adam_optimizer(np.float64)
    train(adam, rows, BASE_SETTINGS | {"rate": 0.0})

    def compute_loss(weights):
        return np.mean(
            (network.forward(weights, LAYER_WIDTHS, rows[:, :-1]) - rows[:, -1]) ** 2
        )

    for perturbation in np.random.default_rng(3).normal(
        scale=1e-7, size=(5, len(adam.weights))
    ):
        central_difference = (
            compute_loss(adam.weights + perturbation)
            - compute_loss(adam.weights - perturbation)
        ) / 2
        assert adam.momentum @ perturbation == pytest.approx(
            central_difference, rel=1e-5
        )


def test_unpickled_optimizer_resumes_training_identically():
    adam = create_adam_optimizer()
    rows = make_training_data(100)
    train(adam, rows, BASE_SETTINGS)
    restored_adam = pickle.loads(pickle.dumps(adam))
    assert (
        train(restored_adam, rows, BASE_SETTINGS).tolist()
        == train(adam, rows, BASE_SETTINGS).tolist()
    )
    np.testing.assert_array_equal(restored_adam.vectors, adam.vectors)
