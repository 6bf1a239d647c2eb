"""Vectorized tokenization and feature hashing for all candidate spans of a text.

Each span has start and end boundary features, which are shared with other spans, and span-level features.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from runloom.llm.batches import lengths_to_offsets
from runloom.llm.pii_patterns import Span

MAX_TOKENS = 10
CONTEXT_TOKENS = 3
FEATURE_BITS = 18

# Character class bit flags. A joiner between two alphanumeric characters is part of their token.
SPACE = 0
LOWER = 1
UPPER = 2
DIGIT = 4
JOINER = 8
MARK = 16
JOINER_CHARS = "-./@+_"

MAX_SHAPE_LENGTH = 16
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
HASH_POWERS = np.cumprod(np.full(64, HASH_MULTIPLIER), dtype=np.uint32)


def _build_character_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build class, lowercase and shape tables for the Unicode BMP. Higher code points use the last entry, a MARK."""

    def classify_char(char: str) -> tuple[int, int, int]:
        if char.isalnum():
            char_class = DIGIT if char.isdigit() else UPPER if char.isupper() else LOWER
            return (
                char_class,
                ord(char.lower()[0]),
                ord("0" if char_class == DIGIT else "a"),
            )
        if char.isspace() and char != "\n":
            return SPACE, 0, 0
        return JOINER if char in JOINER_CHARS else MARK, ord(char), ord(char)

    classes, lower, shapes = np.array(
        [classify_char(chr(code)) for code in range(1 << 16)], np.uint32
    ).T.copy()
    return classes.astype(np.uint8), lower, shapes


CHARACTER_TABLES = _build_character_tables()


class Tokens(NamedTuple):
    """Per-token arrays of character offsets and hashes of the lowercase text, prefix, coarse form and exact shape."""

    starts: np.ndarray
    ends: np.ndarray
    word: np.ndarray
    prefix: np.ndarray
    form: np.ndarray
    shape: np.ndarray
    n_digits: np.ndarray
    is_barred: np.ndarray

    def part(self, start: int, end: int) -> "Tokens":
        return Tokens(*(column[start:end] for column in self))

    def edge_features(self) -> tuple[np.ndarray, np.ndarray]:
        """Return boundary features for the spans that start and that end at each token, one column per token."""
        word, form = self.word, self.form
        left_edge = _combine_hashes(
            _combine_hashes(np.roll(form, 1), self.starts == np.roll(self.ends, 1)),
            form,
        )
        prev_words = [np.roll(word, lag) for lag in range(1, CONTEXT_TOKENS + 1)]
        right_context = _combine_hashes(np.roll(word, -1), form)
        start_features = [
            _combine_hashes(word, form),
            left_edge,
            right_context,
            _combine_hashes(*prev_words[:2]),
            *(_combine_hashes(prev, form) for prev in prev_words),
        ]
        end_features = [
            word,
            np.roll(left_edge, -1),
            right_context,
            _combine_hashes(prev_words[0], form),
        ]
        return _to_feature_indices(
            start_features + prev_words[:2], 0
        ), _to_feature_indices(end_features, 16)

    def whole_features(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield a validity mask and span-level features for each span length, starting at 1.

        Both are indexed by the span's first token. A span is valid if it contains no excluded token.
        """
        digit_cumsum = lengths_to_offsets(self.n_digits).astype(np.uint32)
        excluded_cumsum = lengths_to_offsets(self.is_barred)
        forms, shapes = self.form, self.shape
        for length in range(1, min(MAX_TOKENS, len(forms)) + 1):
            n_spans = len(forms)
            size_bucket = np.minimum(
                (self.ends[length - 1 :] - self.starts[:n_spans]).astype(np.uint32)
                // 3,
                20,
            )
            columns = [
                forms,
                shapes,
                _combine_hashes(digit_cumsum[length:] - digit_cumsum[:n_spans], length),
                _combine_hashes(forms, size_bucket),
                _combine_hashes(self.prefix[:n_spans], size_bucket),
                _combine_hashes(forms, self.word[:n_spans]),
            ]
            yield excluded_cumsum[length:] == excluded_cumsum[
                :n_spans
            ], _to_feature_indices(columns, 32)
            forms = _combine_hashes(forms[:-1], self.form[length:])
            shapes = _combine_hashes(shapes[:-1], self.shape[length:])


def tokenize(text: str, excluded_spans: Sequence[Span]) -> Tokens:
    """Split ``text``, which must start with a newline, into words, newlines and single punctuation characters.

    Newlines and tokens that overlap ``excluded_spans`` are excluded from all candidate spans.
    """
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    classes, lower, shapes = (
        table.take(codes, mode="clip") for table in CHARACTER_TABLES
    )
    in_word = classes & (LOWER | UPPER | DIGIT) > 0
    in_word[1:-1] |= (classes[1:-1] == JOINER) & in_word[:-2] & in_word[2:]
    is_boundary = np.pad(~(in_word[:-1] & in_word[1:]), 1, constant_values=True)
    starts = np.flatnonzero(is_boundary[:-1] & (classes > SPACE))
    ends = np.flatnonzero(is_boundary[1:] & (classes > SPACE)) + 1

    positions = np.arange(len(codes), dtype=np.int32)
    powers = HASH_POWERS.take(
        positions - np.repeat(positions[starts], np.diff(starts, append=len(codes))),
        mode="clip",
    )
    word, shape, n_digits = (
        np.add.reduceat(values, starts, dtype=np.uint32)
        for values in (lower * powers, shapes * powers, classes == DIGIT)
    )
    prefix = sum(
        codes[np.minimum(starts + offset, ends - 1)] * HASH_POWERS[offset]
        for offset in range(4)
    )
    class_mask = np.bitwise_or.reduceat(classes, starts).astype(np.uint32)
    lengths = (ends - starts).astype(np.uint32)
    is_alpha = class_mask <= LOWER | UPPER
    form = _combine_hashes(
        class_mask,
        np.where(
            is_alpha, classes[starts], np.where(in_word[starts], 0, codes[starts])
        ),
    )
    shape = np.where(
        is_alpha,
        form,
        np.where(
            lengths > MAX_SHAPE_LENGTH, _combine_hashes(form, lengths // 8), shape
        ),
    )

    is_excluded = codes[starts] == ord("\n")
    for _, start, end in excluded_spans:
        is_excluded[
            ends.searchsorted(start, side="right") : starts.searchsorted(end)
        ] = True
    return Tokens(starts, ends, word, prefix, form, shape, n_digits, is_excluded)


def _to_feature_indices(
    columns: Sequence[np.ndarray], first_template_id: int
) -> np.ndarray:
    """Map hashed values to feature indices, with one row per feature template."""
    return np.stack(
        [
            _combine_hashes(_combine_hashes(column, template_id), 0)
            >> 32 - FEATURE_BITS
            for template_id, column in enumerate(columns, first_template_id)
        ]
    )


def _combine_hashes(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    return (left ^ left >> 15) * HASH_MULTIPLIER + right
