"""Weighted backoff automaton for an n-gram model, built over the tokens of one block of documents.

Each state represents an n-gram history. An arc consumes a token seen after that history in training and is weighted
by its log10 probability. If no arc matches, a failure arc adds the backoff weight and drops the oldest history token.

Allauzen, Mohri and Roark, "Generalized algorithms for constructing statistical language models", ACL 2003.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from runloom.llm.batches import lengths_to_offsets, run_start_mask

# End-of-document token id. In a history, it marks the start of the next document.
END = 0
ROOT_STATE = 0
LANE_TOKENS = 128
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class UnigramStats:
    """Total and distinct token counts in the training data."""

    n_tokens: int
    n_distinct: int

    def probability(self, counts: np.ndarray) -> np.ndarray:
        return (counts + 0.5) / (self.n_tokens + 0.5 * (self.n_distinct + 1))


@dataclass(frozen=True)
class Smoothing:
    """Smoothing parameters: a history seen ``c`` times gets a backoff pseudo-count of ``scale * c ** growth``."""

    scale: float = 6.0
    growth: float = 0.75

    def backoff_share(self, counts: np.ndarray) -> np.ndarray:
        """Return the probability mass reserved for the lower-order model, given the history counts."""
        pseudo_count = self.scale * np.maximum(counts, 1) ** self.growth
        return pseudo_count / (counts + pseudo_count)


@dataclass(frozen=True)
class Ngrams:
    """Distinct n-grams of one length in a token sequence, with ids assigned in sorted order of their ``hashes``.

    ``place`` maps each n-gram id to one of its end positions. For each token position, ``ending_at`` holds the id of
    the n-gram ending there, and ``in_document`` is true if that n-gram does not cross the start of its document.
    """

    hashes: np.ndarray
    place: np.ndarray
    ending_at: np.ndarray
    in_document: np.ndarray


def find_ngrams(tokens: np.ndarray, token_hashes: np.ndarray, length: int) -> Ngrams:
    """Extract the n-grams of ``tokens``. The last token must be ``END``; it wraps around as the first one's history."""
    hashes = unigram_hashes = token_hashes[tokens]
    in_document = np.ones(len(tokens), bool)
    for lag in range(1, length):
        history = np.roll(hashes, 1)
        hashes = (history ^ history >> 31) * HASH_MULTIPLIER + unigram_hashes
        if lag < length - 1:
            in_document &= np.roll(tokens, lag) != END
    sort_order = np.argsort(hashes).astype(np.int32)
    is_first = run_start_mask(hashes[sort_order])
    ngram_ids = np.empty(len(tokens), np.int32)
    ngram_ids[sort_order] = np.cumsum(is_first, dtype=np.int32) - 1
    end_positions = sort_order[is_first]
    return Ngrams(hashes[end_positions], end_positions, ngram_ids, in_document)


@dataclass(frozen=True)
class BackoffAutomaton:
    """Array-backed automaton in which ``arcs`` maps a (state, token) key to an arc index.

    ``weight`` and ``target`` are indexed by arc; ``failure`` and ``backoff`` are indexed by state.
    """

    start: int
    order: int
    arcs: pd.Index
    weight: np.ndarray
    target: np.ndarray
    failure: np.ndarray
    backoff: np.ndarray

    @classmethod
    def build(
        cls,
        tokens: np.ndarray,
        levels: Sequence[tuple[Ngrams, np.ndarray]],
        unigrams: UnigramStats,
        smoothing: Smoothing,
    ) -> "BackoffAutomaton":
        """Build the states and arcs reachable by ``tokens`` from their n-grams and corpus counts at each order.

        The root has an arc for every token, so out-of-vocabulary words get the unknown-word probability.
        """
        state_offsets = (
            1 + lengths_to_offsets([len(counts) for _, counts in levels])
        ).tolist()
        words, counts = levels[0]
        start = state_offsets[0] + int(words.ending_at[-1])
        probability = unigrams.probability(counts)
        keys = [_arc_keys(np.int32(ROOT_STATE), tokens[words.place])]
        weights = [np.log10(probability)]
        targets = [state_offsets[0] + np.arange(len(counts), dtype=np.int32)]
        failures = [np.full(1 + len(counts), ROOT_STATE, np.int32)]
        backoffs = [np.zeros(1)]
        for level in range(1, len(levels)):
            (lower_order, lower_order_counts), (ngrams, counts) = (
                levels[level - 1],
                levels[level],
            )
            history = lower_order.ending_at[ngrams.place - 1]
            suffix = lower_order.ending_at[ngrams.place]
            backoff_mass = smoothing.backoff_share(lower_order_counts)
            mass_per_count = (1 - backoff_mass) / np.maximum(lower_order_counts, 1)
            probability = (
                counts * mass_per_count[history]
                + backoff_mass[history] * probability[suffix]
            )
            backoffs.append(np.log10(backoff_mass))
            target = state_offsets[level - 1] + suffix
            if level + 1 < len(levels):
                failures.append(target)
                target = state_offsets[level] + np.arange(len(counts), dtype=np.int32)
            seen = np.flatnonzero(counts)
            token = tokens[ngrams.place[seen]]
            keys.append(_arc_keys(state_offsets[level - 1] + history[seen], token))
            weights.append(np.log10(probability[seen]))
            targets.append(np.where(token == END, start, target[seen]))
        keys, *arrays = map(
            np.concatenate, (keys, weights, targets, failures, backoffs)
        )
        return cls(start, len(levels), pd.Index(keys, copy=False), *arrays)

    def walk(self, tokens: np.ndarray) -> np.ndarray:
        """Compute each token's log10 probability in a single left-to-right pass.

        Tokens are split into vectorized lanes that advance in lockstep. A state depends only on the last ``order - 1``
        tokens, so each lane initializes its state by replaying that many tokens from the previous lane.
        """
        weights = np.zeros(len(tokens))
        lane_starts = np.arange(0, len(tokens), LANE_TOKENS)
        states = np.full(len(lane_starts), ROOT_STATE, np.int32)
        for step in range(1 - self.order, min(LANE_TOKENS, len(tokens))):
            positions = lane_starts + step
            positions = positions[positions < len(tokens)]
            states, step_weights = self._advance(
                states[: len(positions)], tokens.take(positions, mode="wrap")
            )
            if step >= 0:
                weights[positions] = step_weights
        return weights

    def _advance(
        self, states: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one token per lane, following failure arcs until a matching arc is found."""
        weights = np.zeros(len(states))
        arcs = self.arcs.get_indexer(_arc_keys(states, tokens))
        while len(unmatched := np.flatnonzero(arcs < 0)):
            weights[unmatched] += self.backoff[states[unmatched]]
            states[unmatched] = self.failure[states[unmatched]]
            arcs[unmatched] = self.arcs.get_indexer(
                _arc_keys(states[unmatched], tokens[unmatched])
            )
        return self.target[arcs], weights + self.weight[arcs]


def _arc_keys(states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return (states.astype(np.uint64) << 32 | tokens.astype(np.uint64)) * HASH_MULTIPLIER
