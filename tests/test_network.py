"""Tests for the neural network's numerical routines."""

import tracemalloc

import numpy as np
import pytest

from factorlake.ml import network

LAYER_WIDTHS = (3, 5, 4, 1)


@pytest.mark.parametrize("classify", [False, True])
@pytest.mark.parametrize("dropout", [False, True])
def test_gradient_matches_finite_differences(classify, dropout):
    rng = np.random.default_rng(0)
    batch_size = 6
    weights = rng.normal(size=len(network.initial_weights(LAYER_WIDTHS, 0)))
    inputs = rng.normal(size=(3, batch_size))
    targets = rng.integers(0, 2, (1, batch_size)).astype(float)
    masks = [
        rng.integers(0, 2, (width, batch_size)) * 2.0
        for width in LAYER_WIDTHS[1:-1]
        if dropout
    ]
    batch = (inputs, targets, np.full_like(targets, 1 / batch_size), masks)

    def compute_loss(perturbed_weights):
        outputs = network.Backprop(
            perturbed_weights, LAYER_WIDTHS, batch_size, classify
        )(*batch)
        return network.error_sums(outputs, targets, classify)[0] / batch_size

    backprop = network.Backprop(weights, LAYER_WIDTHS, batch_size, classify)
    backprop(*batch)
    perturbations = np.eye(weights.size).reshape(-1, *weights.shape) * 1e-6
    numerical_gradient = [
        (compute_loss(weights + delta) - compute_loss(weights - delta)) / 2e-6
        for delta in perturbations
    ]
    np.testing.assert_allclose(backprop.gradient.ravel(), numerical_gradient, atol=1e-5)


def test_adam_matches_published_update_rule():
    gradients = np.random.default_rng(1).normal(size=(150, 4)) * [1, 1e-3, 1e-6, 0]
    adam = network.Adam(np.zeros(4), np.zeros(4), np.zeros(4))
    weights = first_moment = second_moment = np.zeros(4)
    for step, gradient in enumerate(gradients, 1):
        adam.step(gradient.copy(), 0.01)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        weights = weights - 0.01 * np.sqrt(1 - 0.999**step) / (
            1 - 0.9**step
        ) * first_moment / (np.sqrt(second_moment) + 1e-7)
    np.testing.assert_allclose(adam.weights, weights)


def test_forward_applies_relu_to_hidden_layers_only():
    layers = [
        (np.array([[1.0, -1.0]]), np.array([0.0, 1.0])),
        (np.array([[-2.0], [3.0]]), np.array([0.5])),
    ]
    outputs = network.forward(
        network.pack_layers(layers), (1, 2, 1), np.array([[2.0], [-1.0]])
    )
    assert outputs.tolist() == [-3.5, 6.5]


def test_forward_output_is_independent_of_batching():
    widths = (4, 64, 32, 1)
    weights = network.initial_weights(widths, 3)
    inputs = np.random.default_rng(3).normal(size=(1001, 4))
    per_row_outputs = [network.forward(weights, widths, row[None])[0] for row in inputs]
    assert network.forward(weights, widths, inputs).tolist() == per_row_outputs


def test_forward_buffers_fit_in_cpu_cache():
    widths = (4, 64, 32, 1)
    weights = network.initial_weights(widths, 3)
    inputs = np.ones((1000, 4))
    tracemalloc.start()
    try:
        network.forward(weights, widths, inputs)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 1 << 20


def test_epoch_uses_every_row_once():
    weights = network.initial_weights(LAYER_WIDTHS, 0)
    rows = np.random.default_rng(4).normal(size=(70, 4)).astype(np.float32)
    adam = network.Adam(weights, np.zeros_like(weights), np.zeros_like(weights))
    settings = {
        "batch_size": 32,
        "rate": 0.0,
        "dropout": 0.0,
        "classify": False,
        "rng": np.random.default_rng(0),
    }
    error_sums = network.train_epoch(adam, LAYER_WIDTHS, rows, **settings)
    assert adam.steps == 3
    expected = network.error_sums(
        network.forward(weights, LAYER_WIDTHS, rows[:, :3]), rows[:, 3], False
    )
    np.testing.assert_allclose(error_sums, expected, rtol=1e-5)


def test_dropout_mask_zeroes_units_and_preserves_mean():
    mask = network._dropout_mask((3, 999, 33), 0.2, np.random.default_rng(5))
    assert set(mask.ravel()) == {0, 1.25}
    assert mask.mean() == pytest.approx(1, abs=0.01)


def test_batched_dropout_masks_match_sequential_draws():
    shapes = [(5, 3), (4, 3)]
    batched_rng = np.random.default_rng(6)
    sequential_rng = np.random.default_rng(6)
    batched_masks = [
        [mask.tolist() for mask in step]
        for step in network._dropout_masks(shapes, 37, 0.2, batched_rng)
    ]
    assert batched_masks == [
        [network._dropout_mask(shape, 0.2, sequential_rng).tolist() for shape in shapes]
        for _ in range(37)
    ]
    assert batched_rng.random() == sequential_rng.random()
