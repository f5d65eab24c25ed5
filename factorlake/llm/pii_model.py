"""A semi-Markov conditional random field over segments of text (Sarawagi and Cohen, NIPS 2004).

A segmentation splits the tokens into entities of bounded length and single outside (non-entity) tokens. Its score is
the sum of its entities' feature weights and the transition weights between consecutive labels. Label 0 is outside, and
an outside-to-outside transition scores zero.

Every token of every text is scored. A segment is pruned only when an upper bound on its score proves that it cannot be
part of an optimal segmentation, so the result is the same as with exhaustive scoring.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from factorlake.llm.arrays import (
    first_occurrence_mask,
    factorize_rows,
    reduce_sliding_windows,
)
from factorlake.llm.pii_patterns import Span
from factorlake.llm.pii_segments import MAX_TOKENS, Tokens

# Number of start tokens whose candidates are scored at a time.
_CHUNK = 1 << 15
_LOG_ZERO = -1e9
# Exceeds the floating-point error in a sum of weights.
_ROUNDING_TOLERANCE = 1e-3
# Candidates whose marginal probability is this close to the target contribute a negligible gradient and are skipped.
_PRUNE_THRESHOLD = 1e-4
_DIRECTORY_BITS = 18


def find_best_segmentation(
    first: np.ndarray,
    length: np.ndarray,
    label: np.ndarray,
    score: np.ndarray,
    transitions: np.ndarray,
) -> list[int]:
    """Return the candidate indices on the Viterbi path, in order. Boundaries and labels are decoded jointly."""
    transition_scores, order = transitions.tolist(), np.argsort(first, kind="stable")
    # Paths are (score, last candidate). Track the best one ending outside, and those ending in an entity by end position.
    best_outside, pending, adjacent, backpointers, current_start = (
        (0.0, -1),
        [],
        [],
        {},
        -1,
    )

    def advance(position: float) -> None:
        nonlocal best_outside, adjacent
        ended, adjacent = adjacent, []
        while pending and pending[0][0] <= position:
            end, *path = heapq.heappop(pending)
            (adjacent if end == position else ended).append(path)
        best_outside = max(
            [
                best_outside,
                *(
                    (total + transition_scores[kind][0], last)
                    for total, kind, last in ended
                ),
            ]
        )

    columns = (values[order].tolist() for values in (first, length, label, score))
    for index, start, size, kind, segment_score in zip(order.tolist(), *columns):
        if start != current_start:
            advance(current_start := start)
        incoming = [
            (total + transition_scores[prev_kind][kind], last)
            for total, prev_kind, last in adjacent
        ]
        total, backpointers[index] = max(
            [(best_outside[0] + transition_scores[0][kind], best_outside[1]), *incoming]
        )
        heapq.heappush(pending, (start + size, total + segment_score, kind, index))
    advance(np.inf)
    path = [best_outside[1]]
    while path[-1] >= 0:
        path.append(backpointers[path[-1]])
    return path[-2::-1]


def _logsumexp(values: np.ndarray, axis: int) -> np.ndarray:
    max_value = values.max(axis, keepdims=True)
    return np.log(np.exp(values - max_value).sum(axis)) + max_value.squeeze(axis)


def expectations(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute segment marginals and expected transition counts with the forward-backward algorithm.

    ``scores[sequence, first, length - 1, label]`` is a segment's score. Sequences start and end in the outside state.
    """
    n_sequences, n_tokens, max_length, n_labels = scores.shape
    # Forward (alpha) and backward (beta) log scores by label, at the end of a segment and at the start of one.
    alpha_end, beta_end = np.full(
        (2, n_sequences, n_tokens + max_length, n_labels), _LOG_ZERO
    )
    alpha_start, beta_start = np.empty((2, n_sequences, n_tokens, n_labels))
    alpha_end[:, 0, 0], beta_end[:, n_tokens] = 0, transitions[:, 0]
    for t in range(n_tokens):
        alpha_start[:, t] = _logsumexp(alpha_end[:, t, :, None] + transitions, 1)
        alpha_window = alpha_end[:, t + 1 : t + 1 + max_length]
        np.logaddexp(
            alpha_window, alpha_start[:, t, None] + scores[:, t], out=alpha_window
        )
    beta_segment = np.empty_like(scores)
    for t in reversed(range(n_tokens)):
        beta_segment[:, t] = scores[:, t] + beta_end[:, t + 1 : t + 1 + max_length]
        beta_start[:, t] = _logsumexp(beta_segment[:, t], 1)
        beta_end[:, t] = _logsumexp(transitions + beta_start[:, t, None], 2)
    log_z = beta_end[:, 0, 0, None, None, None]
    expected_counts = np.exp(
        alpha_end[:, :n_tokens, :, None] + transitions + beta_start[:, :, None] - log_z
    ).sum((0, 1))
    expected_counts[:, 0] += np.exp(
        alpha_end[:, n_tokens] + transitions[:, 0] - log_z[:, 0, 0]
    ).sum(0)
    return np.exp(alpha_start[:, :, None] + beta_segment - log_z), expected_counts


def _enumerate_segments(tokens: Tokens, first: np.ndarray) -> list[np.ndarray]:
    """Return the start token, length and whole-segment features of every segment starting at a token in ``first``."""
    by_length = (
        (starts, np.full(len(starts), length), hashes)
        for starts, length, hashes in tokens.segments(first)
    )
    return [np.concatenate(parts) for parts in zip(*by_length)]


@dataclass(frozen=True)
class SpanModel:
    """A semi-Markov CRF where ``weights[i, k]`` is the weight of ``features[i]`` for ``kinds[k]`` (label k + 1).

    ``features`` holds sorted hashes. Unknown features map to a final row of zeros in ``weights``.
    """

    kinds: tuple[str, ...]
    features: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    @cached_property
    def _directory(self) -> tuple[np.ndarray, np.ndarray]:
        """The feature hashes with a max-value sentinel appended, and the start offset of each hash prefix."""
        prefixes = (
            np.arange(1 << _DIRECTORY_BITS, dtype=np.uint64) << 64 - _DIRECTORY_BITS
        )
        return np.append(self.features, ~np.uint64(0)), np.searchsorted(
            self.features, prefixes
        ).astype(np.int32)

    def _places(self, hashes: np.ndarray) -> np.ndarray:
        """Look up the row index in ``weights`` for each hash."""
        (features, prefix_offsets), keys = self._directory, hashes.ravel()
        indices = prefix_offsets.take(
            (keys >> 64 - _DIRECTORY_BITS).view(np.int64)
        ).astype(np.intp)
        unresolved = np.flatnonzero(features.take(indices) < keys)
        indices[unresolved] = np.searchsorted(features, keys[unresolved])
        return np.where(
            features.take(indices) == keys, indices, len(self.features)
        ).reshape(hashes.shape)

    def _sum(self, places: np.ndarray) -> np.ndarray:
        return sum(self.weights.take(column, axis=0) for column in places.T)

    def _whole_scores(
        self, tokens: Tokens, token_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return whole-segment scores by length, pattern and kind, and the ID of the pattern starting at each token.

        Each distinct pattern is scored once, which is cheap because prose has few of them.
        """
        pattern_ids = factorize_rows(tokens.patterns(token_indices)[:, None])
        pattern_starts = token_indices[
            np.flatnonzero(first_occurrence_mask(pattern_ids))
        ]
        first, length, hashes = _enumerate_segments(tokens, pattern_starts)
        scores = np.full(
            (MAX_TOKENS, len(pattern_starts), len(self.kinds)), _LOG_ZERO, np.float32
        )
        scores[length - 1, np.searchsorted(pattern_starts, first)] = self._sum(
            self._places(hashes)
        )
        return scores, pattern_ids

    def find(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the entity spans in the highest-scoring segmentation of each text."""
        tokens = Tokens(texts)
        transitions = self.transitions
        # The most that transitions can favour an entity over outside tokens. Entities below -slack are never optimal.
        slack = (transitions[:, 1:] - transitions[:, :1]).max(axis=0) + (
            transitions[1:] - transitions[:1]
        ).max(axis=1)
        min_score = -(slack + _ROUNDING_TOLERANCE).astype(np.float32)
        candidates = []
        for chunk_start in range(0, len(tokens), _CHUNK):
            chunk_size = min(_CHUNK, len(tokens) - chunk_start)
            token_indices = np.minimum(
                np.arange(chunk_start, chunk_start + chunk_size + MAX_TOKENS - 1),
                len(tokens) - 1,
            )
            opening = self._sum(
                self._places(tokens.openings(token_indices[:chunk_size]))
            )
            closing = self._sum(self._places(tokens.closings(token_indices)))
            whole, pattern_ids = self._whole_scores(tokens, token_indices)
            upper_bound = (
                opening
                + reduce_sliding_windows(closing, MAX_TOKENS, np.maximum)
                + whole.max(axis=0).take(pattern_ids, axis=0)
            )
            start, kind = np.nonzero(upper_bound > min_score)
            last = start + np.arange(MAX_TOKENS)[:, None]
            scores = (
                opening[start, kind]
                + closing[last, kind]
                + whole[:, pattern_ids[start], kind]
            )
            length_idx, selected = np.nonzero(scores > min_score[kind])
            candidates.append(
                (
                    chunk_start + start[selected],
                    length_idx + 1,
                    kind[selected] + 1,
                    scores[length_idx, selected],
                )
            )
        first, length, label, score = (
            np.concatenate(parts) for parts in zip(*candidates)
        )
        spans = [[] for _ in texts]
        for i in find_best_segmentation(first, length, label, score, transitions):
            start = tokens.start[first[i]]
            end = tokens.end[first[i] + length[i] - 1]
            spans[tokens.row[first[i]]].append(
                Span(self.kinds[label[i] - 1], int(start), int(end))
            )
        return spans


class _TrainingBatch:
    """A batch's candidate segments, their lattice positions, and the ground-truth labels and transition counts."""

    def __init__(
        self, examples: Sequence[tuple[str, Sequence[Span]]], kinds: Sequence[str]
    ) -> None:
        tokens = Tokens([text for text, _ in examples])
        first, length, segment_hashes = _enumerate_segments(
            tokens, token_indices := np.arange(len(tokens))
        )
        # The opening, closing and whole-segment feature hashes, and each candidate's row index into them.
        self.hashes = (
            tokens.openings(token_indices),
            tokens.closings(token_indices),
            segment_hashes,
        )
        self.owners = first, first + length - 1, np.arange(len(first))
        row = tokens.row[first]
        offset = np.full(len(examples), len(tokens))
        np.minimum.at(offset, row, first)
        self.cells = (row, first - offset[row], length - 1)
        self.shape = (
            len(examples),
            (self.cells[1] + length).max(initial=1),
            MAX_TOKENS,
            len(kinds) + 1,
        )
        self.truth = np.zeros((len(first), len(kinds)))
        self.steps = np.zeros((len(kinds) + 1,) * 2)
        span_keys = zip(
            row.tolist(),
            tokens.start[first].tolist(),
            tokens.end[first + length - 1].tolist(),
        )
        candidate_by_span = {key: index for index, key in enumerate(span_keys)}
        prev_label, prev_end = 0, -1
        for example_idx, (_, spans) in enumerate(examples):
            for span in sorted(spans, key=lambda span: span.start):
                if (
                    index := candidate_by_span.get((example_idx, span.start, span.end))
                ) is not None:
                    if first[index] > prev_end:
                        self.steps[prev_label, 0], prev_label = (
                            self.steps[prev_label, 0] + 1,
                            0,
                        )
                    label = kinds.index(span.kind) + 1
                    self.truth[index, label - 1] = 1
                    self.steps[prev_label, label] += 1
                    prev_label = label
                    prev_end = first[index] + length[index]
        self.steps[prev_label, 0] += 1


def fit_span_model(
    examples: Sequence[tuple[str, Sequence[Span]]],
    epochs: int = 3,
    batch_size: int = 50,
) -> SpanModel:
    """Train a span model by maximizing the conditional likelihood of short labelled texts with AdaGrad.

    A ground-truth span that matches no candidate is treated as outside. If there are several batches, features that
    occur in only one are dropped.
    """
    kinds = tuple(sorted({span.kind for _, spans in examples for span in spans}))
    batches = [
        _TrainingBatch(examples[i : i + batch_size], kinds)
        for i in range(0, len(examples), batch_size)
    ]
    batch_features = [
        np.unique(np.concatenate(batch.hashes, axis=None)) for batch in batches
    ]
    features, batch_counts = np.unique(
        np.concatenate(batch_features), return_counts=True
    )
    features = features[batch_counts >= min(2, len(batches))]
    weights = np.zeros((len(features) + 1, len(kinds)), np.float32)
    transitions = np.zeros((len(kinds) + 1,) * 2)
    model = SpanModel(kinds, features, weights, transitions)
    weight_grad_sq_sum = np.ones_like(weights)
    transition_grad_sq_sum = np.ones_like(transitions)
    for batch, feature_rows in [
        (batch, list(map(model._places, batch.hashes))) for batch in batches
    ] * epochs:
        scores = np.full(batch.shape, _LOG_ZERO)
        scores[:, :, 0, 0] = 0
        scores[..., 1:][batch.cells] = sum(
            model._sum(rows)[indices]
            for rows, indices in zip(feature_rows, batch.owners)
        )
        marginals, expected_counts = expectations(scores, model.transitions)

        error = batch.truth - marginals[..., 1:][batch.cells]
        segment, kind = np.nonzero(np.abs(error) > _PRUNE_THRESHOLD)
        active_rows = np.column_stack(
            [
                rows[indices[segment]]
                for rows, indices in zip(feature_rows, batch.owners)
            ]
        )
        weight_indices, inverse = np.unique(
            active_rows * len(kinds) + kind[:, None], return_inverse=True
        )
        weight_grad = np.bincount(
            inverse.ravel(),
            (error[segment, kind, None] * (active_rows < len(features))).ravel(),
        )
        weight_grad_sq_sum.flat[weight_indices] += weight_grad**2
        weights.flat[weight_indices] += weight_grad / np.sqrt(
            weight_grad_sq_sum.flat[weight_indices]
        )

        transition_grad = batch.steps - expected_counts
        # Feature weights already score an entity between outside tokens, so only learn entity-to-entity transitions.
        transition_grad[0] = transition_grad[:, 0] = 0
        transition_grad_sq_sum += transition_grad**2
        transitions += transition_grad / np.sqrt(transition_grad_sq_sum)
    nonzero_rows = np.flatnonzero(weights.any(axis=1))
    return SpanModel(
        kinds, features[nonzero_rows], weights[[*nonzero_rows, -1]], transitions
    )
