"""A discrete hidden Markov model with distributed Baum-Welch training."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import (
    sizes_to_offsets,
    chunk_ranges,
    group_sums,
    sizes_to_group_ids,
    ranges,
    split_ranges,
)
from tickloom.llm.texts import CHUNK_BYTES, TextBuffer

SYMBOL_TYPE = np.uint16

_INITIAL_SELF_TRANSITION_PROB = 0.95
# Smoothing pseudocount added to each row of counts, distributed by overall state frequency.
_PRIOR_COUNT = 1.0


@dataclass(frozen=True)
class HiddenMarkovModel:
    """An HMM with ``start[s]``, ``transition[s, next]`` and ``emission[symbol, s]`` probabilities."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def train(
        cls,
        sequences: DataFrame,
        weights: np.ndarray,
        num_states: int,
        num_iterations: int,
        chunk_length: int,
    ) -> HiddenMarkovModel:
        """Fit a model to all rows of ``sequences``, whose ``symbols`` are packed 16-bit integers.

        ``weights`` are the smoothed symbol counts and must be positive. In each iteration, tasks
        compute partial expected counts, Spark sums them, and the driver collects one row per symbol
        and per state. Long sequences are split into consecutive chunks of ``chunk_length``.
        """
        state_probs = np.random.default_rng(0).dirichlet(
            np.ones(num_states), len(weights)
        )
        model = cls(
            np.full(num_states, 1 / num_states),
            _INITIAL_SELF_TRANSITION_PROB * np.eye(num_states)
            + (1 - _INITIAL_SELF_TRANSITION_PROB) / num_states,
            _normalize_counts(weights[:, None] * state_probs, axis=0),
        )
        for _ in range(num_iterations):
            model = model._improved(sequences, weights, chunk_length)
        return model

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence, marginalized over all state paths."""
        indices, steps = _interleave(offsets[:-1], np.diff(offsets))
        log_probs = np.empty(len(symbols))
        log_probs[indices] = np.log10(self._forward(symbols[indices], steps)[1])
        return group_sums(log_probs, offsets)

    def expected_counts(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Compute expected counts with the forward-backward algorithm (the E-step).

        The result has one column per state. Its rows are the emission counts for each symbol, the
        transition counts for each previous state, and finally the start counts.
        """
        indices, steps = _interleave(starts, lengths)
        symbols = symbols[indices].astype(np.intp)
        state_probs, scales = self._forward(symbols, steps)
        transition_sums = np.zeros_like(self.transition)
        weighted_beta = state_probs[:0]
        for low, high in reversed(steps):
            transition_sums += (
                state_probs[low : low + len(weighted_beta)].T @ weighted_beta
            )
            beta = np.ones_like(state_probs[low:high])
            beta[: len(weighted_beta)] = weighted_beta @ self.transition.T
            state_probs[low:high] *= beta
            weighted_beta = (
                beta * self.emission.take(symbols[low:high], 0) / scales[low:high, None]
            )
        emission_counts = [
            np.bincount(symbols, probs, len(self.emission)) for probs in state_probs.T
        ]
        start_counts = state_probs[: len(weighted_beta)].sum(axis=0)
        return np.vstack(
            [
                np.column_stack(emission_counts),
                transition_sums * self.transition,
                start_counts,
            ]
        )

    def _forward(
        self, symbols: np.ndarray, steps: list
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the scaled forward pass, returning normalized probabilities and scaling factors."""
        state_probs = self.emission.take(symbols, 0)
        scales = np.empty(len(symbols))
        predicted = self.start[None, :]
        ones = np.ones(len(self.start))
        for low, high in steps:
            alpha = state_probs[low:high]
            alpha *= predicted[: high - low]
            scales[low:high] = total = alpha @ ones
            alpha /= total[:, None]
            predicted = alpha @ self.transition
        return state_probs, scales

    def _improved(
        self, sequences: DataFrame, weights: np.ndarray, chunk_length: int
    ) -> HiddenMarkovModel:
        state_columns = [f"state_{state}" for state in range(len(self.start))]
        shape = (len(weights) + len(state_columns) + 1, len(state_columns))

        def compute_partial_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(shape)
            for batch in batches:
                for a, b in chunk_ranges(
                    pc.binary_length(batch["symbols"]).to_numpy(), CHUNK_BYTES
                ):
                    packed = TextBuffer.of(batch["symbols"][a:b])
                    symbols = np.frombuffer(packed.data, SYMBOL_TYPE)
                    offsets = packed.bounds // symbols.itemsize
                    _, starts, lengths = split_ranges(
                        offsets[:-1], np.diff(offsets), chunk_length
                    )
                    counts += self.expected_counts(symbols, starts, lengths)
            nonzero_rows = np.flatnonzero(counts.any(axis=1))
            yield pa.record_batch(
                [nonzero_rows, *counts[nonzero_rows].T], names=["entry", *state_columns]
            )

        schema = ", ".join(
            ["entry long", *(f"{name} double" for name in state_columns)]
        )
        partial_df = sequences.select("symbols").mapInArrow(
            compute_partial_counts, schema
        )
        totals = (
            partial_df.groupBy("entry")
            .agg(*(F.sum(c).alias(c) for c in state_columns))
            .toArrow()
        )
        counts = np.zeros(shape)
        counts[totals["entry"].to_numpy()] = np.column_stack(
            [totals[name] for name in state_columns]
        )

        state_prior = _normalize_counts(counts[: len(weights)].sum(axis=0) + 1, axis=0)
        state_probs = _normalize_counts(counts + _PRIOR_COUNT * state_prior, axis=1)
        emission = _normalize_counts(
            weights[:, None] * state_probs[: len(weights)], axis=0
        )
        return HiddenMarkovModel(
            state_probs[-1], state_probs[len(weights) : -1], emission
        )


def _normalize_counts(counts: np.ndarray, axis: int) -> np.ndarray:
    return counts / counts.sum(axis=axis, keepdims=True)


def _interleave(starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, list]:
    """Return symbol indices in time-major order (longest sequence first) and each step's range."""
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    indices = starts[np.argsort(-lengths, kind="stable")][
        ranges(0, batch_sizes)
    ] + sizes_to_group_ids(batch_sizes)
    offsets = sizes_to_offsets(batch_sizes).tolist()
    return indices, list(zip(offsets, offsets[1:]))
