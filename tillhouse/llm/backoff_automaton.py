"""An n-gram model as a weighted automaton with failure arcs (Allauzen, Mohri and Roark, 2003).

Each state represents a word history. Each n-gram seen in training is an arc from its history, weighted
with its smoothed log probability. A word without an arc follows the state's failure arc, which adds
the backoff weight and drops the oldest word from the history. The root has an arc for every word.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

ROOT_STATE = 0
_LANE_TOKENS = 256


@dataclass(frozen=True)
class NGramTable:
    """The distinct n-grams of one order.

    ``prefix`` and ``suffix`` index the next lower order: the n-gram without its last and first word,
    respectively. ``count`` is the Kneser-Ney count: the raw count for the highest order, otherwise the
    continuation count (distinct preceding words). For the n-gram as a history, ``followers`` is the
    number of distinct next words and ``total`` is the sum of their counts.
    """

    prefix: np.ndarray
    suffix: np.ndarray
    count: np.ndarray
    total: np.ndarray | None = None
    followers: np.ndarray | None = None


@dataclass(frozen=True)
class BackoffAutomaton:
    """A backoff n-gram automaton. ``arcs`` indexes each arc by the key ``state * n_words + word``."""

    order: int
    n_words: int
    arcs: pd.Index
    arc_target: np.ndarray
    arc_weight: np.ndarray
    failure_target: np.ndarray
    failure_weight: np.ndarray
    start_state: int

    @classmethod
    def kneser_ney(
        cls,
        tables: Sequence[NGramTable],
        total: int,
        vocab_size: int,
        start_idx: int,
        discount: float,
    ) -> BackoffAutomaton:
        """Build an automaton from n-gram tables of orders 1, 2, ... with interpolated Kneser-Ney smoothing.

        Word IDs are unigram indices. ``total`` and ``vocab_size`` are the sum and number of all unigram
        counts, even if ``tables`` holds only a subset. One extra word represents out-of-vocabulary words.
        ``start_idx`` is the index of the start-of-text history among the longest histories.
        """
        words = np.arange(len(tables[0].count))
        totals = np.array([total])
        followers = np.array([vocab_size])
        probability = np.array([1 / (vocab_size + 1)])
        labels = words
        states = np.array([ROOT_STATE])
        arcs = []
        failure_targets = [states]
        failure_weights = []
        for order, ngrams in enumerate(tables, 1):
            divisor = np.maximum(totals, 1)
            backoff = np.where(totals > 0, discount * followers / divisor, 1)
            failure_weights.append(np.log10(backoff))
            discounted_probability = (
                np.maximum(ngrams.count - discount, 0) / divisor[ngrams.prefix]
            )
            probability = (
                discounted_probability
                + backoff[ngrams.prefix] * probability[ngrams.suffix]
            )
            labels, seen = (
                (labels[ngrams.suffix], np.flatnonzero(ngrams.count))
                if order > 1
                else (words, words)
            )
            sources = states[ngrams.prefix[seen]]
            targets = states[ngrams.suffix]
            if order < len(tables):
                failure_targets.append(targets)
                targets = states = states[-1] + 1 + np.arange(len(targets))
                totals, followers = ngrams.total, ngrams.followers
            arcs.append(
                (
                    sources * len(words) + labels[seen],
                    targets[seen],
                    np.log10(probability[seen]),
                )
            )
        keys, arc_target, arc_weight = map(np.concatenate, zip(*arcs))
        failure_arcs = np.concatenate(failure_targets), np.concatenate(failure_weights)
        return cls(
            len(tables),
            len(words),
            pd.Index(keys),
            arc_target,
            arc_weight,
            *failure_arcs,
            states[start_idx],
        )

    def step(
        self, states: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one word per state and return the next states and the words' log10 probabilities."""
        states = states.copy()
        weights = np.zeros(len(words))
        pending = np.arange(len(words))
        while len(pending):
            arcs = self.arcs.get_indexer(
                states[pending] * self.n_words + words[pending]
            )
            matched = pending[arcs >= 0]
            pending = pending[arcs < 0]
            arcs = arcs[arcs >= 0]
            weights[matched] += self.arc_weight[arcs]
            states[matched] = self.arc_target[arcs]
            weights[pending] += self.failure_weight[states[pending]]
            states[pending] = self.failure_target[states[pending]]
        return states, weights

    def traverse(self, words: np.ndarray, begin: int) -> np.ndarray:
        """Return each word's log10 probability given its history. The token ``begin`` starts a new text.

        The sequence is split into chunks (lanes) for vectorized scoring. A state depends only on the last
        ``order - 1`` words, so overlapping the lanes by that many words gives each the correct initial state.
        """
        overlap = self.order - 1
        padded = np.pad(
            words, (overlap, -len(words) % _LANE_TOKENS), constant_values=begin
        )
        lanes = np.lib.stride_tricks.sliding_window_view(
            padded, overlap + _LANE_TOKENS
        )[::_LANE_TOKENS]
        states = np.full(len(lanes), ROOT_STATE)
        weights = np.empty(lanes.T.shape)
        for position, current_words in enumerate(np.ascontiguousarray(lanes.T)):
            states, weights[position] = self.step(states, current_words)
            states[current_words == begin] = self.start_state
        return weights[overlap:].T.ravel()[: len(words)]
