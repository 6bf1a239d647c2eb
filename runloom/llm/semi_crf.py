"""A semi-Markov conditional random field, which scores segments of bounded length rather than single tokens.

Segment arrays are indexed by ``[last token, length - 1]``. Label 0 marks a token outside any entity. Outside segments
have length 1 and score 0, and the transition between two of them also scores 0.

Sarawagi and Cohen, "Semi-Markov conditional random fields for information extraction", NIPS 2004.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from operator import itemgetter
from typing import NamedTuple

import numpy as np

OUTSIDE_LABEL = 0
LOG_ZERO = -1e9
NEGLIGIBLE_THRESHOLD = 1e-5


class Lattice(NamedTuple):
    """A mask of candidate segments and one row of feature ids per candidate, in mask order."""

    is_candidate: np.ndarray
    features: np.ndarray


class Segment(NamedTuple):
    first: int
    last: int
    label: int


class Path(NamedTuple):
    """A Viterbi path: its total score, its last entity, and a backpointer to the preceding path."""

    total: float
    entity: Segment | None = None
    before: "Path | None" = None


@dataclass
class SemiCrf:
    """A semi-Markov CRF with ``weights[feature, label]`` and ``transitions[previous label, next label]``."""

    weights: np.ndarray
    transitions: np.ndarray

    def total_weights(self, features: np.ndarray) -> np.ndarray:
        """Sum the per-label weights for each column of feature ids."""
        totals = self.weights.take(features[0], axis=0)
        for row in features[1:]:
            totals += self.weights.take(row, axis=0)
        return totals

    def scores(self, lattice: Lattice) -> np.ndarray:
        """Return the score of every (segment, label) pair."""
        scores = np.full((*lattice.is_candidate.shape, len(self.transitions)), LOG_ZERO)
        scores[lattice.is_candidate] = self.total_weights(lattice.features.T)
        scores[:, :, OUTSIDE_LABEL] = LOG_ZERO
        scores[:, 0, OUTSIDE_LABEL] = 0
        return scores

    def floor(self) -> np.ndarray:
        """Return the pruning threshold for each label.

        A segment scoring at or below it never outscores labelling its tokens as outside, regardless of context.
        """
        max_entry_gain = (self.transitions - self.transitions[:, [OUTSIDE_LABEL]]).max(
            axis=0
        )
        max_exit_gain = (self.transitions - self.transitions[OUTSIDE_LABEL]).max(axis=1)
        return np.where(
            np.arange(len(max_entry_gain)) == OUTSIDE_LABEL,
            np.inf,
            -max_entry_gain - max_exit_gain,
        )

    def best_segments(
        self, scored_segments: Iterable[tuple[Segment, float]]
    ) -> list[Segment]:
        """Return the entities of the best segmentation (Viterbi). ``scored_segments`` must be sorted by first token.

        Segments scoring at or below ``floor`` may be omitted, so decoding iterates over entities rather than tokens.
        Ties prefer the outside label, then the segmentation whose last entity ends earliest, then starts earliest.
        """
        transitions, paths_by_end, outside_path = (
            self.transitions.tolist(),
            {},
            Path(0.0),
        )

        def advance_outside_path(end: float) -> Path:
            ended_paths = (
                path
                for last in sorted(paths_by_end)
                if last < end
                for path in paths_by_end.pop(last)
            )
            extended_paths = (
                path._replace(
                    total=path.total + transitions[path.entity.label][OUTSIDE_LABEL]
                )
                for path in ended_paths
            )
            return max([outside_path, *extended_paths], key=itemgetter(0))

        for segment, score in scored_segments:
            outside_path = advance_outside_path(segment.first - 1)
            adjacent_paths = paths_by_end.get(segment.first - 1, ())
            predecessors = [
                (path.total + transitions[path.entity.label][segment.label], path)
                for path in adjacent_paths
            ]
            total, prev_path = max(
                [
                    (
                        outside_path.total + transitions[OUTSIDE_LABEL][segment.label],
                        outside_path,
                    ),
                    *predecessors,
                ],
                key=itemgetter(0),
            )
            paths_by_end.setdefault(segment.last, []).append(
                Path(total + score, segment, prev_path)
            )
        path, entities = advance_outside_path(np.inf), []
        while path.entity:
            entities.append(path.entity)
            path = path.before
        return entities[::-1]

    def marginals(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run forward-backward on a batch; return labelled segment probabilities and expected transition counts."""
        n_sequences, n_tokens, max_length, n_labels = scores.shape
        entry_scores = np.empty((n_sequences, n_tokens + 1, n_labels))
        entry_scores[:, 0] = self.transitions[OUTSIDE_LABEL]
        length_probs, prev_label_probs = [], []
        for last in range(n_tokens):
            n_lengths = min(max_length, last + 1)
            end_scores, probs = _logsumexp_and_softmax(
                entry_scores[:, last::-1][:, :n_lengths] + scores[:, last, :n_lengths]
            )
            length_probs.append(probs)
            entry_scores[:, last + 1], probs = _logsumexp_and_softmax(
                end_scores[:, :, None] + self.transitions
            )
            prev_label_probs.append(probs)

        segment_probs = np.zeros(scores.shape)
        transition_counts = np.zeros_like(self.transitions)
        start_probs = np.zeros_like(entry_scores)
        start_probs[:, n_tokens, OUTSIDE_LABEL] = 1
        for last in reversed(range(n_tokens)):
            n_lengths = min(max_length, last + 1)
            pair_probs = prev_label_probs[last] * start_probs[:, None, last + 1]
            transition_counts += pair_probs.sum(axis=0)
            segment_probs[:, last, :n_lengths] = (
                length_probs[last] * pair_probs.sum(axis=2)[:, None]
            )
            start_probs[:, last::-1][:, :n_lengths] += segment_probs[
                :, last, :n_lengths
            ]
        transition_counts[OUTSIDE_LABEL] += start_probs[:, 0].sum(axis=0)
        return segment_probs, transition_counts


def train_semi_crf(
    examples: Sequence[tuple[Lattice, Sequence[Segment]]],
    n_features: int,
    n_labels: int,
    epochs: int = 3,
    batch_size: int = 32,
    learning_rate: float = 0.5,
) -> SemiCrf:
    """Train with AdaGrad to maximize the conditional likelihood of the gold entities, which must be candidates.

    Transitions are clipped so that adjacency to another entity never favours a segment, which keeps ``floor`` tight.
    """
    model = SemiCrf(
        np.zeros((n_features, n_labels), np.float32), np.zeros((n_labels, n_labels))
    )
    weight_accumulator = np.full_like(model.weights, 0.1)
    transition_accumulator = np.ones_like(model.transitions)
    sorted_examples = sorted(examples, key=lambda example: len(example[0].is_candidate))
    batches = [
        sorted_examples[start : start + batch_size]
        for start in range(0, len(sorted_examples), batch_size)
    ]
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for batch_index in rng.permutation(len(batches)):
            active_features, weight_grads, transition_grads = _gradients(
                model, batches[batch_index]
            )
            weight_accumulator[active_features] += weight_grads**2
            model.weights[active_features] -= (
                learning_rate
                * weight_grads
                / np.sqrt(weight_accumulator[active_features])
            )
            transition_accumulator += transition_grads**2
            model.transitions -= (
                learning_rate * transition_grads / np.sqrt(transition_accumulator)
            )
            model.transitions = model.transitions.clip(
                max=model.transitions[:, [OUTSIDE_LABEL]]
                + model.transitions[OUTSIDE_LABEL]
            )
    return model


def _gradients(
    model: SemiCrf, batch: Sequence[tuple[Lattice, Sequence[Segment]]]
) -> tuple[np.ndarray, ...]:
    """Return a batch's active feature ids and its weight and transition gradients (expected minus observed counts)."""
    n_labels = len(model.transitions)
    scores = np.full((len(batch), *batch[-1][0].is_candidate.shape, n_labels), LOG_ZERO)
    scores[:, :, 0, OUTSIDE_LABEL] = 0
    is_candidate = np.zeros(scores.shape[:3], bool)
    for row, (lattice, _) in enumerate(batch):
        scores[row, : len(lattice.is_candidate)] = model.scores(lattice)
        is_candidate[row, : len(lattice.is_candidate)] = lattice.is_candidate
    segment_grads, transition_grads = model.marginals(scores)
    for row, (_, entities) in enumerate(batch):
        label_by_end = {entity.last: entity.label for entity in entities}
        entity_starts = {entity.first for entity in entities}
        for first, last, label in entities:
            segment_grads[row, last, last - first, label] -= 1
            transition_grads[label_by_end.get(first - 1, OUTSIDE_LABEL), label] -= 1
            transition_grads[label, OUTSIDE_LABEL] -= last + 1 not in entity_starts
    transition_grads[OUTSIDE_LABEL, OUTSIDE_LABEL] = 0

    # Skip negligible gradients: most candidates drop to near-zero probability early in training.
    candidate_grads = segment_grads[is_candidate]
    is_significant = (
        np.abs(candidate_grads[:, OUTSIDE_LABEL + 1 :]).max(axis=1)
        > NEGLIGIBLE_THRESHOLD
    )
    features = np.concatenate([lattice.features for lattice, _ in batch])[
        is_significant
    ]
    active_features, inverse = np.unique(features.ravel(), return_inverse=True)
    grads_by_label = [
        np.bincount(inverse, np.repeat(grads, features.shape[1]), len(active_features))
        for grads in candidate_grads[is_significant].T
    ]
    return active_features, np.column_stack(grads_by_label), transition_grads


def _logsumexp_and_softmax(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-sum-exp and softmax of ``logits`` along axis 1."""
    max_logit = logits.max(axis=1, keepdims=True)
    weights = np.exp(np.maximum(logits - max_logit, -100))
    total = weights.sum(axis=1, keepdims=True)
    return (max_logit + np.log(total))[:, 0], weights / total
