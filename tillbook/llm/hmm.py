"""A hidden Markov model over integer symbols, with each recursion step vectorized across sequences."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tillbook.llm.ragged import concat_ranges

# Added to every expected count so that no sequence has zero probability.
_PSEUDO_COUNT = 0.01


@dataclass(frozen=True)
class HiddenMarkovModel:
    """An HMM with probabilities ``start[state]``, ``transition[state, next state]`` and ``emission[state, symbol]``."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def guess(
        cls, symbol_counts: np.ndarray, n_states: int, seed: int
    ) -> HiddenMarkovModel:
        """Create an initial model with a self-transition bias and randomly weighted emissions for each state."""
        weights = np.random.default_rng(seed).gamma(
            0.5, size=(n_states, len(symbol_counts))
        )
        return cls._normalised(
            np.ones(n_states),
            1 + 4 * n_states * np.eye(n_states),
            symbol_counts * weights,
        )

    @property
    def size(self) -> int:
        """The number of parameters."""
        return self.start.size + self.transition.size + self.emission.size

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each full sequence, marginalized over all state paths."""
        lengths = np.diff(offsets)
        order = np.argsort(-lengths, kind="stable")
        log_likelihoods = np.zeros(len(order))
        for _, _, scales in self._forward(symbols, offsets[order], lengths[order]):
            log_likelihoods[: len(scales)] += np.log10(scales)
        return log_likelihoods[np.argsort(order)]

    def expected_counts(
        self, symbols: np.ndarray, offsets: np.ndarray, run_length: int
    ) -> np.ndarray:
        """Compute the expected count of each parameter with the forward-backward algorithm, as one flat array.

        Sequences are split into runs of at most ``run_length`` and processed as a batch. No symbols are dropped.
        """
        n_runs = -(-np.diff(offsets) // run_length)
        starts = np.repeat(offsets[:-1], n_runs) + run_length * concat_ranges(
            np.zeros_like(n_runs), n_runs
        )
        lengths = np.minimum(np.repeat(offsets[1:], n_runs) - starts, run_length)
        order = np.argsort(-lengths, kind="stable")
        steps = list(self._forward(symbols, starts[order], lengths[order]))
        if not steps:
            return np.zeros(self.size)

        transition_weights = np.zeros_like(self.transition)
        backward_message = np.empty((len(self.start), 0))
        for observed, alpha, scales in reversed(steps):
            n_continuing = backward_message.shape[1]
            transition_weights += alpha[:, :n_continuing] @ backward_message.T
            beta = np.ones_like(alpha)
            beta[:, :n_continuing] = self.transition @ backward_message
            backward_message = self.emission.take(observed, axis=1) * beta / scales
            # Update alpha in place to the posterior state probabilities given the whole run.
            alpha *= beta
        all_observed = np.concatenate([observed for observed, _, _ in steps])
        emission_counts = [
            np.bincount(
                all_observed,
                np.concatenate([alpha[state] for _, alpha, _ in steps]),
                self.emission.shape[1],
            )
            for state in range(len(self.start))
        ]
        return np.concatenate(
            [
                steps[0][1].sum(axis=1),
                (transition_weights * self.transition).ravel(),
                *emission_counts,
            ]
        )

    def reestimated(self, counts: np.ndarray) -> HiddenMarkovModel:
        """Return the model re-estimated from the summed ``expected_counts`` (the Baum-Welch M-step)."""
        start, transition, emission = np.split(
            counts, np.cumsum([self.start.size, self.transition.size])
        )
        return self._normalised(
            start,
            transition.reshape(self.transition.shape),
            emission.reshape(self.emission.shape),
        )

    @classmethod
    def _normalised(cls, *counts: np.ndarray) -> HiddenMarkovModel:
        smoothed = [table + _PSEUDO_COUNT for table in counts]
        return cls(*(table / table.sum(axis=-1, keepdims=True) for table in smoothed))

    def _forward(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Run the scaled forward algorithm on sequences sorted by descending length, one column per active sequence.

        Each step yields the observed symbols, the state probabilities given the sequence so far, and the scaling
        factors: the probability of each symbol given the preceding ones.
        """
        predicted = np.repeat(self.start[:, None], len(starts), axis=1)
        for step, n_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        ):
            observed = symbols[starts[:n_active] + step].astype(np.intp)
            alpha = predicted[:, :n_active] * self.emission.take(observed, axis=1)
            scales = alpha.sum(axis=0)
            alpha /= scales
            predicted = self.transition.T @ alpha
            yield observed, alpha, scales
