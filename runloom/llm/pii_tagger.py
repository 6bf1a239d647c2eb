"""Detect free-form PII with a semi-Markov CRF over all segments of a text.

Every segment of at most ``MAX_TOKENS`` tokens is scored, provided it lies within one line and does not overlap a regex
match. Context cues, such as a title before a name, are ordinary features and are not required to detect an entity.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from runloom.llm.batches import lengths_to_offsets
from runloom.llm.pii_patterns import Span, pattern_spans
from runloom.llm.semi_crf import Lattice, Segment, SemiCrf, train_semi_crf
from runloom.llm.span_features import (
    CONTEXT_TOKENS,
    FEATURE_BITS,
    MAX_TOKENS,
    Tokens,
    tokenize,
)

TOKENS_AT_ONCE = 1 << 13

# Texts are tokenised together, so each is padded on both sides to keep features from leaking between them.
CONTEXT_PADDING = "\n" * CONTEXT_TOKENS


@dataclass(frozen=True)
class Tagger:
    """A trained model and its entity kinds. Label ``i`` (starting at 1) maps to ``kinds[i - 1]``."""

    kinds: Sequence[str]
    model: SemiCrf

    def spans(
        self, texts: Sequence[str], excluded_spans: Sequence[Sequence[Span]]
    ) -> list[list[Span]]:
        """Return each text's predicted entities outside its ``excluded_spans``, sorted by kind and start."""
        tokens, offsets = _tokenize_all(texts, excluded_spans)
        predictions = [[] for _ in texts]
        for first, last, label in self.model.best_segments(self._contenders(tokens)):
            text_index = offsets.searchsorted(tokens.starts[first], side="right") - 1
            start = int(tokens.starts[first] - offsets[text_index])
            end = int(tokens.ends[last] - offsets[text_index])
            predictions[text_index].append(Span(self.kinds[label - 1], start, end))
        return list(map(sorted, predictions))

    def _contenders(self, tokens: Tokens) -> Iterator[tuple[Segment, float]]:
        """Score every segment-label pair and yield those above the model's threshold, ordered by first token."""
        thresholds = self.model.floor().astype(np.float32)
        for chunk_start in range(0, len(tokens.starts), TOKENS_AT_ONCE):
            chunk = tokens.part(
                chunk_start, chunk_start + CONTEXT_TOKENS + TOKENS_AT_ONCE + MAX_TOKENS
            )
            start_scores, end_scores = map(
                self.model.total_weights, chunk.edge_features()
            )
            candidates = []
            for end_offset, (is_candidate, features) in enumerate(
                chunk.whole_features()
            ):
                scores = (
                    self.model.total_weights(features)
                    + start_scores[: len(is_candidate)]
                    + end_scores[end_offset:]
                )
                first_indices, labels = np.divmod(
                    np.flatnonzero(scores > thresholds), len(thresholds)
                )
                keep_mask = (
                    is_candidate[first_indices]
                    & (first_indices >= CONTEXT_TOKENS)
                    & (first_indices < CONTEXT_TOKENS + TOKENS_AT_ONCE)
                )
                for first, label in zip(
                    first_indices[keep_mask].tolist(), labels[keep_mask].tolist()
                ):
                    candidates.append(
                        (
                            Segment(
                                chunk_start + first,
                                chunk_start + first + end_offset,
                                label,
                            ),
                            scores.item(first, label),
                        )
                    )
            yield from sorted(candidates)


def train_tagger(examples: Iterable[tuple[str, Sequence[Span]]]) -> Tagger:
    """Train a tagger on (text, spans) pairs. Entities that do not align with a candidate segment are ignored."""
    texts, annotations = zip(*examples)
    kinds = sorted({span.kind for spans in annotations for span in spans})
    tokens, offsets = _tokenize_all(texts, list(map(pattern_spans, texts)))
    token_bounds, (is_candidate, features), lattices = (
        tokens.starts.searchsorted(offsets),
        _build_lattice(tokens),
        [],
    )
    feature_offsets = lengths_to_offsets(is_candidate.sum(axis=1))
    for spans, offset, token_start, token_end in zip(
        annotations, offsets, token_bounds, token_bounds[1:] - CONTEXT_TOKENS
    ):
        lattice, text_tokens = Lattice(
            is_candidate[token_start:token_end],
            features[feature_offsets[token_start] : feature_offsets[token_end]],
        ), tokens.part(token_start, token_end)
        start_to_token, end_to_token = (
            {pos: i for i, pos in enumerate((positions - offset).tolist())}
            for positions in (text_tokens.starts, text_tokens.ends)
        )
        segments = [
            Segment(start_to_token[start], end_to_token[end], 1 + kinds.index(kind))
            for kind, start, end in spans
            if start in start_to_token
            and end in end_to_token
            and end_to_token[end] - start_to_token[start] < MAX_TOKENS
        ]
        lattices.append(
            (
                lattice,
                [
                    seg
                    for seg in segments
                    if lattice.is_candidate[seg.last, seg.last - seg.first]
                ],
            )
        )
    return Tagger(kinds, train_semi_crf(lattices, 1 << FEATURE_BITS, 1 + len(kinds)))


def _tokenize_all(
    texts: Sequence[str], excluded_spans: Sequence[Sequence[Span]]
) -> tuple[Tokens, np.ndarray]:
    """Tokenise the padded, concatenated texts and return the tokens with each text's start offset."""
    offsets = len(CONTEXT_PADDING) + lengths_to_offsets(
        [len(text) + len(CONTEXT_PADDING) for text in texts]
    )
    shifted_spans = [
        Span(kind, start + offset, end + offset)
        for spans, offset in zip(excluded_spans, offsets)
        for kind, start, end in spans
    ]
    return tokenize(CONTEXT_PADDING.join(["", *texts, ""]), shifted_spans), offsets


def _build_lattice(tokens: Tokens) -> Lattice:
    """Build the training lattice of all candidate segments and their features."""
    start_features, end_features = tokens.edge_features()
    features_by_length = list(tokens.whole_features())
    is_candidate = np.zeros((len(tokens.starts), MAX_TOKENS), bool)
    segment_features = np.zeros(
        (len(features_by_length[0][1]), *is_candidate.shape), np.uint32
    )
    for end_offset, (candidate_mask, features) in enumerate(features_by_length):
        (
            is_candidate[end_offset:, end_offset],
            segment_features[:, end_offset:, end_offset],
        ) = (candidate_mask, features)
    last_indices, end_offsets = np.nonzero(is_candidate)
    features = np.concatenate(
        [
            start_features[:, last_indices - end_offsets],
            end_features[:, last_indices],
            segment_features[:, last_indices, end_offsets],
        ]
    )
    return Lattice(is_candidate, features.T)
