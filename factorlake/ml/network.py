"""NumPy implementation of a small ReLU network, run by each task on its own partition.

All weights are stored in one flat vector so that Adam can update them, and Spark average them, as a single array.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise, repeat

import numpy as np
from numpy import add, divide, maximum, multiply, sign, sqrt, square, subtract, tanh

# Adam's decay rates and the epsilon added to its denominator (Kingma and Ba, ICLR 2015).
FIRST_MOMENT_DECAY = 0.9
SECOND_MOMENT_DECAY = 0.999
EPSILON = 1e-7

_PREDICTION_BLOCK_ROWS = 192
_MASK_BUFFER_STEPS = 16
_FLUSH_INTERVAL = 100
_FLUSH_THRESHOLD = 1e-30
_CACHE_LINE_BYTES = 64
# From this step on, the powers of the decay rates are too small to affect Adam's bias correction.
_SETTLED_STEPS = math.ceil(math.log(2**-55, SECOND_MOMENT_DECAY))
# Above this many weights, BLAS computes a layer's gradient faster if both operands have the same memory layout.
_LARGE_LAYER_THRESHOLD = 1200

# Inputs, targets, per-row loss weights, output buffer and dropout masks.
Batch = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, Sequence[np.ndarray]]


def _aligned_copy(values: np.ndarray) -> np.ndarray:
    """Return a cache-line-aligned copy, so that SIMD loads and stores do not span two cache lines."""
    buffer = np.empty(values.nbytes + _CACHE_LINE_BYTES, np.uint8)
    aligned = np.ndarray(
        values.shape, values.dtype, buffer, -buffer.ctypes.data % _CACHE_LINE_BYTES
    )
    aligned[...] = values
    return aligned


def layer_views(weights: np.ndarray, widths: Sequence[int]) -> list[np.ndarray]:
    """Split the last axis into per-layer views of shape (outputs, inputs + 1), with the bias in the last column."""
    sizes = [(fan_in + 1) * fan_out for fan_in, fan_out in pairwise(widths)]
    chunks = np.split(weights, np.cumsum(sizes)[:-1], axis=-1)
    return [
        chunk.reshape(*weights.shape[:-1], fan_out, -1)
        for chunk, fan_out in zip(chunks, widths[1:])
    ]


def pack_layers(layers: Sequence[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Flatten (inputs x outputs matrix, bias) pairs into one weight vector."""
    return np.concatenate(
        [np.vstack([matrix, bias]).T.ravel() for matrix, bias in layers]
    ).astype(np.float32)


def initial_weights(widths: Sequence[int], seed: int) -> np.ndarray:
    """Return Glorot-uniform weights and zero biases as a flat vector."""
    rng = np.random.default_rng(seed)
    return pack_layers(
        [
            (
                rng.uniform(-1, 1, (fan_in, fan_out)) * np.sqrt(6 / (fan_in + fan_out)),
                np.zeros(fan_out),
            )
            for fan_in, fan_out in pairwise(widths)
        ]
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * tanh(0.5 * logits)


def _softplus(logits: np.ndarray) -> np.ndarray:
    """Compute ``log(1 + exp(logits))`` without overflow. Unlike ``logaddexp``, this form uses SIMD instructions."""
    return maximum(logits, 0) + np.log1p(np.exp(-np.abs(logits)))


def forward(
    weights: np.ndarray, widths: Sequence[int], inputs: np.ndarray
) -> np.ndarray:
    """Run the forward pass in double precision and return the last layer's output for every row.

    Rows are processed in padded, fixed-size blocks. Matrix products of different shapes sum in different
    orders, which would otherwise make a row's rounding depend on the batch size.
    """
    *hidden, output_layer = layer_views(weights.astype(np.float64), widths)
    padded = np.ones(
        (len(inputs) + -len(inputs) % _PREDICTION_BLOCK_ROWS, widths[0] + 1)
    )
    padded[: len(inputs), :-1] = inputs
    blocks = padded.reshape(-1, _PREDICTION_BLOCK_ROWS, widths[0] + 1)
    outputs = np.empty(blocks.shape[:2])
    # Pad each activation row with ones: the first multiplies the bias, and the rest fill the cache line.
    buffers = [
        _aligned_copy(
            np.ones(
                (
                    _PREDICTION_BLOCK_ROWS,
                    len(layer) + _CACHE_LINE_BYTES // output_layer.itemsize,
                )
            )
        )
        for layer in hidden
    ]
    steps = [
        (_aligned_copy(layer.T), buf, _aligned_copy(0 * buf), len(layer))
        for layer, buf in zip(hidden, buffers)
    ]
    for activations, output in zip(blocks, outputs):
        for matrix, buf, zeros, num_units in steps:
            np.matmul(activations, matrix, buf[:, :num_units])
            activations = maximum(buf, zeros, out=buf)[:, : num_units + 1]
        np.einsum("ij,j->i", activations[:, :-1], output_layer[0, :-1], out=output)
    return outputs.ravel()[: len(inputs)] + output_layer[0, -1]


def error_sums(outputs: np.ndarray, targets: np.ndarray, classify: bool) -> np.ndarray:
    """Return the total loss, squared error and absolute error of the last layer's ``outputs``."""
    outputs = outputs.astype(np.float64)
    errors = (sigmoid(outputs) if classify else outputs) - targets
    losses = _softplus(outputs) - targets * outputs if classify else errors**2
    return np.array([losses.sum(), (errors**2).sum(), np.abs(errors).sum()])


class Backprop:
    """Backpropagation over successive batches, using preallocated buffers.

    Activations have shape units x rows. A final unit fixed at 1 folds each layer's bias into its matrix product. At
    these sizes NumPy's call overhead costs as much as the arithmetic, so all views are created up front and all ReLU
    masks are computed in one call.
    """

    def __init__(
        self,
        weights: np.ndarray,
        widths: Sequence[int],
        rows: int,
        classify: bool,
        gradient: np.ndarray | None = None,
    ) -> None:
        self.gradient = (
            _aligned_copy(np.zeros_like(weights)) if gradient is None else gradient
        )
        layers = layer_views(weights, widths)
        gradients = layer_views(self.gradient, widths)
        *offsets, total_units = accumulate(width + 1 for width in widths[:-1])
        act_buf, delta_buf, relu_buf = (
            _aligned_copy(np.ones((total_units, rows), weights.dtype)) for _ in range(3)
        )
        zeros = _aligned_copy(np.zeros_like(act_buf))
        uint_type = f"u{weights.itemsize}"
        acts, deltas, relu_masks = (
            np.split(buf, offsets)
            for buf in (act_buf, delta_buf, relu_buf.view(uint_type))
        )
        unit_deltas = [*(delta[:-1] for delta in deltas[1:]), _aligned_copy(zeros[:1])]

        self._classify = classify
        self._ends = acts[0][:-1], layers[-1].dot, acts[-1], unit_deltas[-1]
        self._up = [
            (
                layer.dot,
                layer_input,
                layer_output[:-1],
                layer_output,
                zeros[: len(layer_output)],
                layer_idx,
            )
            for layer_idx, (layer, (layer_input, layer_output)) in enumerate(
                zip(layers, pairwise(acts))
            )
        ]
        # ReLU outputs are non-negative, so the sign of their unsigned integer view is a 0/1 mask for the delta bits.
        self._gates = [
            buf[widths[0] + 1 :].view(uint_type) for buf in (act_buf, relu_buf)
        ]
        self._down = [
            (
                layers[i].T.dot,
                unit_deltas[i],
                delta,
                delta.view(uint_type),
                relu_masks[i],
                delta[:-1],
                i - 1,
            )
            for i, delta in enumerate(deltas)
        ][:0:-1]
        self._copies, self._products = [], []
        for delta, layer_input, layer_gradient in zip(unit_deltas, acts, gradients):
            if layer_gradient.size > _LARGE_LAYER_THRESHOLD:
                self._copies.append((col_major := _aligned_copy(delta.T).T, delta))
                delta = col_major
            self._products.append((delta.dot, layer_input.T, layer_gradient))

    def __call__(
        self,
        inputs: np.ndarray,
        targets: np.ndarray,
        shares: np.ndarray,
        masks: Sequence[np.ndarray] = (),
    ) -> np.ndarray:
        """Compute ``gradient`` for one batch and return the outputs. All arrays have shape units x rows.

        ``shares`` are the per-row loss weights, and ``masks`` are the dropout masks for the hidden layers.
        """
        outputs = np.empty(targets.shape, self.gradient.dtype)
        next(self.each([(inputs, *self.scaled(targets, shares), outputs, masks)]))
        return outputs

    def scaled(
        self, targets: np.ndarray, shares: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Scale targets and loss weights by the loss derivative's constants, which are powers of two and so exact."""
        return (2 * targets, shares / 2) if self._classify else (targets, 2 * shares)

    def each(self, batches: Iterable[Batch]) -> Iterator[None]:
        """Compute ``gradient`` and yield once per batch. Targets and loss weights must come from :meth:`scaled`."""
        (input_buf, output_dot, last_hidden, delta), (act_bits, relu_masks) = (
            self._ends,
            self._gates,
        )
        # NumPy converts Python scalars on every call, which at these sizes costs as much as the arithmetic.
        halves = np.full_like(delta, 0.5)
        ones = np.ones_like(delta)
        for inputs, targets, loss_weights, outputs, masks in batches:
            input_buf[...] = inputs
            for dot, layer_input, units, layer_output, zeros, layer_idx in self._up:
                dot(layer_input, units)
                maximum(layer_output, zeros, out=layer_output)
                if masks:
                    multiply(units, masks[layer_idx], units)
            output_dot(last_hidden, outputs)

            predictions = (
                add(tanh(multiply(outputs, halves, delta), delta), ones, delta)
                if self._classify
                else outputs
            )
            multiply(subtract(predictions, targets, delta), loss_weights, delta)
            sign(act_bits, relu_masks)
            for (
                transpose_dot,
                upstream_delta,
                layer_delta,
                delta_bits,
                relu_mask,
                units,
                layer_idx,
            ) in self._down:
                transpose_dot(upstream_delta, layer_delta)
                multiply(delta_bits, relu_mask, delta_bits)
                if masks:
                    multiply(units, masks[layer_idx], units)
            for col_major, units in self._copies:
                col_major[...] = units
            for dot, layer_input, gradient in self._products:
                dot(layer_input, gradient)
            yield


@dataclass
class Adam:
    """Adam optimizer state: weights and decayed sums of gradients (``momentum``) and squared gradients (``energy``).

    All three arrays are copied on construction.
    """

    weights: np.ndarray
    momentum: np.ndarray
    energy: np.ndarray
    steps: int = 0

    def __post_init__(self) -> None:
        # The two moments share a buffer, as do the gradient and its square, so one call updates both.
        size = len(self.weights)
        zeros = np.zeros(
            (2, size + -size % (_CACHE_LINE_BYTES // self.weights.itemsize)),
            self.weights.dtype,
        )
        self._sums, self._terms = _aligned_copy(zeros), _aligned_copy(zeros)
        self._sums[:, :size] = self.momentum, self.energy
        self.weights, (self.momentum, self.energy) = (
            _aligned_copy(self.weights),
            self._sums[:, :size],
        )
        self.gradient = self._terms[0, :size]

    def __reduce__(self) -> tuple[type[Adam], tuple]:
        """Rebuild through the constructor, since default pickling would detach the views from their buffers."""
        return Adam, (*self.vectors, self.steps)

    @property
    def vectors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return self.weights, self.momentum, self.energy

    def step(self, gradient: np.ndarray, rate: float) -> None:
        """Update the weights in place with one optimizer step."""
        self.gradient[...] = gradient
        self.follow([None], rate)

    def follow(self, backward_passes: Iterable[None], rate: float) -> None:
        """Take one step per item of ``backward_passes``, using and then overwriting the current ``gradient``."""
        weights, first_moment, second_moment = self.vectors
        moments = self._sums
        terms = self._terms
        update = self.gradient
        grad_squared = self._terms[1, : len(weights)]
        constants = (
            FIRST_MOMENT_DECAY,
            SECOND_MOMENT_DECAY,
            EPSILON / (1 - SECOND_MOMENT_DECAY) ** 0.5,
            0,
        )
        beta1, beta2, epsilon, step_size = (
            np.array(value, weights.dtype) for value in constants
        )
        last_correction_step = max(self.steps + 1, _SETTLED_STEPS)
        for step, _ in enumerate(backward_passes, self.steps + 1):
            square(update, grad_squared)
            multiply(first_moment, beta1, first_moment)
            multiply(second_moment, beta2, second_moment)
            add(moments, terms, moments)

            if step <= last_correction_step:
                correction = (
                    (1 - SECOND_MOMENT_DECAY**step) / (1 - SECOND_MOMENT_DECAY)
                ) ** 0.5
                correction *= (1 - FIRST_MOMENT_DECAY) / (1 - FIRST_MOMENT_DECAY**step)
                step_size[()] = rate * correction
            sqrt(second_moment, update)
            add(update, epsilon, update)
            divide(first_moment, update, update)
            multiply(update, step_size, update)
            subtract(weights, update, weights)
            self.steps = step

            # Flush tiny moments to zero: those of inactive units decay into subnormal floats, which are very slow.
            if step % _FLUSH_INTERVAL == 0:
                moments[np.abs(moments) < _FLUSH_THRESHOLD] = 0


def _to_batches(rows: np.ndarray, batch_size: int) -> np.ndarray:
    """Reshape the rows to steps x columns x batch size, zero-padding the last batch."""
    if padding := -len(rows) % batch_size:
        rows = np.pad(rows, ((0, padding), (0, 0)))
    return np.ascontiguousarray(rows.reshape(-1, batch_size, rows.shape[1]).mT)


def _loss_weights(rows: int, batch_size: int, dtype: np.dtype) -> np.ndarray:
    """Return each row's weight in the mean loss of its batch, in the layout of :func:`_to_batches`."""
    loss_weights = np.full(
        (math.ceil(rows / batch_size), 1, batch_size), 1 / batch_size, dtype
    )
    if remainder := rows % batch_size:
        loss_weights[-1] = (np.arange(batch_size) < remainder) / remainder
    return loss_weights


def _dropout_mask(
    shape: tuple[int, ...],
    dropout: float,
    rng: np.random.Generator,
    out: np.ndarray | None = None,
) -> np.ndarray:
    """Return an inverted dropout mask: 0 if dropped, else ``1 / (1 - dropout)``. Uses 16 random bits per unit."""
    size = math.prod(shape)
    mask = np.empty(shape, np.float32) if out is None else out
    draws = (
        rng.bit_generator.random_raw(math.ceil(size / 4))
        .view(np.uint16)[:size]
        .reshape(shape)
    )
    # View the booleans as bytes so that the cast uses SIMD instructions.
    mask[...] = (draws >= round(dropout * 2**16)).view(np.uint8)
    return multiply(mask, 1 / (1 - dropout), mask)


def _dropout_masks(
    shapes: Sequence[tuple[int, int]],
    num_steps: int,
    dropout: float,
    rng: np.random.Generator,
) -> Iterator[Sequence[np.ndarray]]:
    """Yield one mask per shape for each step, generated in bulk from the same random bits as separate draws.

    The masks are views of a reused buffer, so each step's masks must be consumed before advancing the iterator.
    """
    sizes = [math.prod(shape) for shape in shapes]
    *offsets, draws_per_step = accumulate(
        (size + -size % 4 for size in sizes), initial=0
    )
    buffer = _aligned_copy(np.empty((_MASK_BUFFER_STEPS, draws_per_step), np.float32))
    masks = [
        [
            row[i : i + size].reshape(shape)
            for i, size, shape in zip(offsets, sizes, shapes)
        ]
        for row in buffer
    ]
    for start in range(0, num_steps, _MASK_BUFFER_STEPS):
        chunk = buffer[: num_steps - start]
        _dropout_mask(chunk.shape, dropout, rng, chunk)
        yield from masks[: len(chunk)]


def train_epoch(
    optimizer: Adam,
    widths: Sequence[int],
    examples: np.ndarray,
    *,
    batch_size: int,
    rate: float,
    dropout: float,
    classify: bool,
    rng: np.random.Generator,
) -> np.ndarray:
    """Train for one epoch on the shuffled ``examples``, whose last column is the target.

    Returns the :func:`error_sums` of the outputs computed for each batch before its weight update.
    """
    num_rows = len(examples)
    batches = _to_batches(examples.take(rng.permutation(num_rows), axis=0), batch_size)
    inputs, targets = batches[:, :-1], batches[:, -1:]
    outputs = np.empty(targets.shape, optimizer.weights.dtype)
    masks = _dropout_masks(
        [(width, batch_size) for width in widths[1:-1]], len(batches), dropout, rng
    )

    backprop = Backprop(
        optimizer.weights, widths, batch_size, classify, optimizer.gradient
    )
    scaled = backprop.scaled(
        targets, _loss_weights(num_rows, batch_size, examples.dtype)
    )
    optimizer.follow(
        backprop.each(zip(inputs, *scaled, outputs, masks if dropout else repeat(()))),
        rate,
    )
    return error_sums(outputs.ravel()[:num_rows], targets.ravel()[:num_rows], classify)
