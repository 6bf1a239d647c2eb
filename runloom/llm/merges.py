"""Vectorised byte-pair encoding (BPE) of word batches, using a tokenizer's vocabulary and merge rules."""

import heapq
import json
import re
from collections.abc import Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from runloom.llm.batches import lengths_to_offsets, concat_ranges

# Pieces up to this length are merged as matrix rows. That is quadratic in length, so longer pieces use a heap.
MATRIX_WIDTH = 48
NO_RULE = np.iinfo(np.uint32).max

# Pieces use a 256-character byte-level alphabet. Each special token gets one placeholder code point, starting here.
FIRST_SPECIAL_ID = 0x200


class MergeRules:
    """A byte-level BPE tokenizer with an end-of-word suffix, loaded from a ``tokenizers`` JSON file.

    The tokenizer must drop whitespace so that text can be encoded word by word. Normalisation and pre-tokenization are
    delegated to the library because they depend on its Unicode tables; this class applies the merges.
    """

    def __init__(self, path: str):
        config_json = Path(path).read_text(encoding="utf-8")
        config = json.loads(config_json)
        tokenizer = Tokenizer.from_str(config_json)
        model = config["model"]
        suffix = config["model"].get("end_of_word_suffix")
        self.normalizer = tokenizer.normalizer
        self.splitter = tokenizer.pre_tokenizer
        if (
            not (suffix and self.normalizer and self.splitter)
            or config["decoder"]
            or self._split("a\né") != ["a", "Ã©"]
        ):
            raise ValueError(
                f"{path} is not a byte-level BPE tokenizer with word ends that drops white space"
            )

        vocabulary = model["vocab"]
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_token = {
            token_id: token for token, token_id in (vocabulary | special_tokens).items()
        }
        self.tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)],
            pa.string(),
        )
        self.special_spelling = {
            token: chr(FIRST_SPECIAL_ID + i) for i, token in enumerate(special_tokens)
        }
        alternation = "|".join(
            map(re.escape, sorted(special_tokens, key=len, reverse=True))
        )
        self.special_pattern = re.compile(f"({alternation or '(?!)'})")

        self.inner_ids, self.final_ids = np.zeros(
            (2, FIRST_SPECIAL_ID + len(special_tokens)), np.int64
        )
        self.final_ids[FIRST_SPECIAL_ID:] = list(special_tokens.values())
        for symbol in ByteLevel.alphabet():
            self.inner_ids[ord(symbol)], self.final_ids[ord(symbol)] = (
                vocabulary[symbol],
                vocabulary[symbol + suffix],
            )
        left_ids, right_ids, self.merged = np.transpose(
            [
                (vocabulary[first], vocabulary[second], vocabulary[first + second])
                for first, second in model["merges"]
            ]
        )
        self.rules = pd.Index(left_ids * len(self.tokens) + right_ids)

    def encode_words(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count of each word and a flat array of token ids in word order."""
        pieces_by_word = list(map(self._pieces, words))
        pieces = list(chain.from_iterable(pieces_by_word))
        offsets = lengths_to_offsets(np.fromiter(map(len, pieces), np.int64))
        code_points = np.frombuffer("".join(pieces).encode("utf-16-le"), np.uint16)
        symbols = self.inner_ids[code_points]
        symbols[offsets[1:] - 1] = self.final_ids[code_points[offsets[1:] - 1]]
        merged_lengths = self._merge(symbols, offsets)
        word_offsets = lengths_to_offsets(merged_lengths)[
            lengths_to_offsets(np.fromiter(map(len, pieces_by_word), np.int64))
        ]
        return (
            np.diff(word_offsets),
            symbols[concat_ranges(offsets[:-1], merged_lengths)],
        )

    def _split(self, text: str) -> list[str]:
        return [
            piece
            for piece, _ in self.splitter.pre_tokenize_str(
                self.normalizer.normalize_str(text)
            )
        ]

    def _pieces(self, word: str) -> list[str]:
        parts = self.special_pattern.split(word)
        pieces = self._split(parts[0])
        for i in range(1, len(parts), 2):
            pieces += [self.special_spelling[parts[i]], *self._split(parts[i + 1])]
        return pieces

    def _merge(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Apply merges to each piece in place, lowest rank first and leftmost on ties. Return the merged lengths."""
        input_lengths = np.diff(offsets)
        merged_lengths = np.ones(len(input_lengths), np.int64)
        for piece_id in np.flatnonzero(input_lengths > MATRIX_WIDTH):
            token_ids = self._merge_long(
                symbols[offsets[piece_id] : offsets[piece_id + 1]].tolist()
            )
            (
                symbols[offsets[piece_id] : offsets[piece_id] + len(token_ids)],
                merged_lengths[piece_id],
            ) = token_ids, len(token_ids)

        piece_ids = np.zeros(0, np.int64)
        matrix = np.zeros((0, MATRIX_WIDTH), np.int64)
        for width in range(MATRIX_WIDTH, 1, -1):
            columns = np.arange(width)
            new_piece_ids = np.flatnonzero(input_lengths == width)
            piece_ids = np.append(piece_ids, new_piece_ids)
            matrix = np.vstack(
                [matrix, symbols[offsets[new_piece_ids, None] + columns]]
            )
            pair_keys = matrix[:, :-1] * len(self.tokens) + matrix[:, 1:]
            ranks = (
                self.rules.get_indexer(pair_keys.ravel())
                .astype(np.uint32)
                .reshape(pair_keys.shape)
            )
            best_pos = ranks.argmin(axis=1)
            best_rank = ranks[np.arange(len(piece_ids)), best_pos]
            done = best_rank == NO_RULE
            (
                symbols[offsets[piece_ids[done], None] + columns],
                merged_lengths[piece_ids[done]],
            ) = (matrix[done], width)
            piece_ids = piece_ids[~done]
            matrix = matrix[~done]
            best_pos = best_pos[~done]
            best_rank = best_rank[~done]
            matrix[np.arange(len(piece_ids)), best_pos] = self.merged[best_rank]
            matrix = matrix[columns != best_pos[:, None] + 1].reshape(-1, width - 1)
        symbols[offsets[piece_ids]] = matrix[:, 0]
        return merged_lengths

    def _merge_long(self, symbols: list[int | None]) -> list[int]:
        end = len(symbols)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))

        def get_merge_rank(pos: int) -> int | None:
            if pos < 0 or symbols[pos] is None or next_pos[pos] == end:
                return None
            pair_key = symbols[pos] * len(self.tokens) + symbols[next_pos[pos]]
            return self.rules.get_loc(pair_key) if pair_key in self.rules else None

        heap = sorted(
            (rank, pos)
            for pos in range(end)
            if (rank := get_merge_rank(pos)) is not None
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_merge_rank(pos) == rank:
                removed_pos = next_pos[pos]
                symbols[pos], symbols[removed_pos] = int(self.merged[rank]), None
                next_pos[pos], prev_pos[next_pos[removed_pos]] = (
                    next_pos[removed_pos],
                    pos,
                )
                for affected_pos in (prev_pos[pos], pos):
                    if (rank := get_merge_rank(affected_pos)) is not None:
                        heapq.heappush(heap, (rank, affected_pos))
        return [symbol for symbol in symbols if symbol is not None]
