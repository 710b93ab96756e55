"""A hidden Markov model over integer symbols, trained by Baum-Welch across partitions.

Each task runs the scaled forward-backward algorithm (Rabiner, 1989), vectorised over many
sequences. Long sequences are split into segments that are batched in the same way. The result is
still exact: the product of each segment's transition matrices propagates the forward and backward
probabilities to adjacent segments.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertally.llm.batches import (
    map_arrays,
    lengths_to_offsets,
    slice_batches,
    segment_indices,
)
from ordertally.llm.words import flatten_to_bytes

# A sequence is stored as one or more symbols of this dtype, packed into a binary value.
SYMBOL = np.dtype("<u4")

SEGMENT = 1024

# Interpolation weight of the global symbol frequencies, which keeps every emission non-zero.
SMOOTHING = 0.02

# Added to the expected count of every start and transition.
_PSEUDOCOUNT = 0.01

# Maximum number of rows in each batch of counts that a task emits.
_BATCH_ROWS = 10_000


@dataclass(frozen=True)
class Hmm:
    """Probabilities: ``start[state]``, ``transition[state, next]``, ``emission[symbol, state]``."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    def log10_likelihoods(self, sequences: pa.Array) -> np.ndarray:
        """Return the log10 probability of each sequence, marginalised over all state paths."""
        return _Trellis(self, sequences).log10_likelihoods()

    def expected_counts(
        self, sequences: pa.Array, onto: np.ndarray | None = None
    ) -> np.ndarray:
        """Return expected start (one row), transition and emission counts, stacked in that order.

        If ``onto`` is given, counts are accumulated into it in place to avoid model-sized copies.
        """
        n_symbols, states = self.emission.shape
        counts = np.zeros((1 + states + n_symbols, states)) if onto is None else onto
        _Trellis(self, sequences).add_expected_counts(counts)
        return counts


def train_hmm(
    sequences: DataFrame,
    frequencies: np.ndarray,
    states: int,
    iterations: int,
    seed: int = 0,
) -> Hmm:
    """Fit a model to the ``symbols`` column of a materialised DataFrame, one scan per iteration.

    ``frequencies`` must give every symbol a positive probability. States are initialised with
    random perturbations of it and a high self-transition probability, so they specialise by
    language and topic within a few iterations.
    """
    model = _m_step(_initial_counts(frequencies, states, seed), frequencies)
    for _ in range(iterations):
        model = _m_step(_e_step(sequences, model), frequencies)
    return model


def _initial_counts(frequencies: np.ndarray, states: int, seed: int) -> np.ndarray:
    emission_counts = np.random.default_rng(seed).gamma(
        0.25, size=(len(frequencies), states)
    )
    emission_counts *= frequencies[:, None]
    transition_counts = 50 * states * np.eye(states) + 1
    return np.vstack([np.ones(states), transition_counts, emission_counts])


def _e_step(sequences: DataFrame, model: Hmm) -> np.ndarray:
    """Sum `Hmm.expected_counts` within each partition, then shuffle and aggregate by matrix row."""
    n_symbols, states = model.emission.shape
    shape = (1 + states + n_symbols, states)

    def accumulate_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        counts = np.zeros(shape, order="F")
        for batch in slice_batches(batches):
            model.expected_counts(batch["symbols"], onto=counts)
        nonzero_rows = np.flatnonzero(counts.any(axis=1))
        for start in range(0, len(nonzero_rows), _BATCH_ROWS):
            rows = nonzero_rows[start : start + _BATCH_ROWS]
            yield [rows, *counts[rows].T]

    columns = [f"state_{state}" for state in range(states)]
    schema = ", ".join(["row long", *(f"{column} double" for column in columns)])
    # Each task can emit a full count matrix, so use only enough partitions to keep all cores busy.
    n_partitions = 2 * sequences.sparkSession.sparkContext.defaultParallelism
    partial_counts = map_arrays(
        sequences.select("symbols").coalesce(n_partitions), schema, accumulate_counts
    )
    # Row keys are unique within a task, so map-side aggregation would only waste memory.
    by_row = partial_counts.repartition("row").groupBy("row")
    counts = np.zeros(shape)
    for batch in by_row.agg(*map(F.sum, columns)).toArrow().to_batches():
        row, *sums = batch.columns
        counts[row.to_numpy()] = np.column_stack(sums)
    return counts


def _m_step(counts: np.ndarray, frequencies: np.ndarray) -> Hmm:
    """Estimate a model from ``counts``, overwriting the emission counts with probabilities."""
    states = counts.shape[1]
    state_probs = counts[: 1 + states] + _PSEUDOCOUNT
    state_probs /= state_probs.sum(axis=1, keepdims=True)
    emission = counts[1 + states :]
    emission += np.finfo(float).eps * frequencies[:, None]
    emission *= (1 - SMOOTHING) / emission.sum(axis=0)
    emission += SMOOTHING * frequencies[:, None]
    return Hmm(state_probs[0], state_probs[1:], emission)


class _PackedSegments:
    """Segments packed in time-major order, longest first.

    ``symbols[steps[t]]`` holds symbol ``t`` of every segment longer than ``t``.
    """

    def __init__(self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self.order = np.argsort(-lengths, kind="stable")
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        step, segment = segment_indices(batch_sizes)
        self.symbols = symbols[starts[self.order][segment] + step]
        offsets = lengths_to_offsets(batch_sizes)
        self.steps = [slice(*bounds) for bounds in pairwise(offsets.tolist())]
        # Packed indices of each segment's first and last symbols.
        self.first = np.argsort(self.order)
        self.last = offsets[lengths - 1] + self.first


class _Trellis:
    """The scaled forward recursion over a batch of sequences."""

    def __init__(self, model: Hmm, sequences: pa.Array):
        data, offsets = flatten_to_bytes(sequences)
        symbols = data.view(SYMBOL)
        bounds = offsets // SYMBOL.itemsize
        self._model = model
        self._sequence, position = segment_indices(-(-np.diff(bounds) // SEGMENT))
        starts = bounds[self._sequence] + position * SEGMENT
        ends = bounds[self._sequence + 1]
        lengths = np.minimum(ends - starts, SEGMENT)
        self._opens = position == 0
        self._goes_on = starts + lengths < ends
        prior, self._after = self._borders(symbols, starts, lengths)

        packed = self._lanes = _PackedSegments(symbols, starts, lengths)
        self._alpha = model.emission.take(packed.symbols, axis=0)
        self._scale = np.empty((len(symbols), 1))
        prior = prior[packed.order]
        ones = np.ones((len(model.start), 1))
        for step in packed.steps:
            alpha = self._alpha[step]
            alpha *= prior[: len(alpha)]
            alpha /= np.dot(alpha, ones, out=self._scale[step])
            prior = alpha.dot(model.transition)

    def log10_likelihoods(self) -> np.ndarray:
        packed = self._lanes
        _, segment = segment_indices(
            np.array([step.stop - step.start for step in packed.steps])
        )
        return np.bincount(
            self._sequence[packed.order][segment], np.log10(self._scale[:, 0])
        )

    def add_expected_counts(self, counts: np.ndarray) -> None:
        model = self._model
        packed = self._lanes
        alpha = self._alpha
        transition_t = np.ascontiguousarray(model.transition.T)
        last_alpha = alpha[packed.last]
        suffix_probs = self._after / (last_alpha * (self._after @ transition_t)).sum(
            axis=1, keepdims=True
        )
        transition_weights = last_alpha[self._goes_on].T @ suffix_probs[self._goes_on]

        beta = np.empty_like(alpha)
        beta[packed.last] = suffix_probs @ transition_t
        for step, prev_step in pairwise(reversed(packed.steps)):
            weighted_beta = model.emission.take(packed.symbols[step], axis=0)
            weighted_beta *= beta[step]
            weighted_beta /= self._scale[step]
            prev_rows = slice(prev_step.start, prev_step.start + len(weighted_beta))
            np.dot(weighted_beta, transition_t, out=beta[prev_rows])
            transition_weights += alpha[prev_rows].T.dot(weighted_beta)

        posterior = np.multiply(alpha, beta, out=beta)
        symbols = packed.symbols.astype(np.intp)
        start_counts, transition_counts, emission_counts = np.split(
            counts, [1, 1 + len(model.start)]
        )
        start_counts += posterior[packed.first[self._opens]].sum(axis=0)
        transition_counts += transition_weights * model.transition
        for state, weights in enumerate(posterior.T):
            emission_counts[:, state] += np.bincount(
                symbols, weights, len(emission_counts)
            )

    def _borders(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the forward and backward messages at each segment's boundaries.

        These are the distribution of its first state given all earlier symbols, and the scaled
        likelihood of all later symbols given the state that follows the segment.
        """
        model = self._model
        states = len(self._model.start)
        split_segments = np.flatnonzero(self._goes_on | ~self._opens)
        packed = _PackedSegments(
            symbols, starts[split_segments], lengths[split_segments]
        )
        products = np.tile(np.eye(states), (len(split_segments), 1, 1))
        for t, step in enumerate(packed.steps):
            emission = model.emission.take(packed.symbols[step], axis=0)
            active_products = products[: len(emission)]
            weighted_products = (active_products * emission[:, None, :]).reshape(
                -1, states
            )
            np.dot(
                weighted_products,
                model.transition,
                out=active_products.reshape(-1, states),
            )
            # Only ratios matter, and rescaling every eight steps is enough to prevent underflow.
            if t % 8 == 0:
                active_products /= active_products.sum(axis=(1, 2), keepdims=True)

        prior = np.tile(model.start, (len(starts), 1))
        suffix_probs = np.ones((len(starts), states))
        segment_products = list(
            zip(split_segments, products[packed.first], strict=True)
        )
        for segment, product in segment_products:
            if self._goes_on[segment]:
                prior[segment + 1] = _normalise(prior[segment] @ product)
        for segment, product in reversed(segment_products):
            if not self._opens[segment]:
                suffix_probs[segment - 1] = _normalise(product @ suffix_probs[segment])
        return prior, suffix_probs


def _normalise(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum()
