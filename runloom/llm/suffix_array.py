"""Blockwise suffix sorting with a difference cover, for the block of text processed by one task.

Only the suffixes that start at cover positions are ranked in advance. For any two positions, some shift smaller than
the period maps both to cover positions. Suffixes that match for a full period can therefore be ordered with one rank
comparison, however long their common prefix is, and each bucket can be sorted without the others in memory.

Kärkkäinen, "Fast BWT in small space by blockwise suffix sorting", Theoretical Computer Science 387 (2007).
"""

from collections.abc import Iterator

import numpy as np

from runloom.llm.batches import run_start_mask

# Every remainder modulo the period is the difference of two members of the cover.
PERIOD = 64
DIFFERENCE_COVER = (0, 1, 2, 5, 14, 16, 34, 42, 59)

BUCKET_SUFFIXES = 1 << 16
SPLITTER_STRIDE = 64


class SuffixSorter:
    """Sorts arbitrary suffixes of the byte array ``text``. A suffix that is a prefix of another sorts first."""

    def __init__(self, text: np.ndarray):
        self.length = len(text)
        padded = np.concatenate([text, np.zeros(3 * PERIOD, np.uint8)])
        self._eights = np.ndarray(len(padded) - 7, ">u8", padded, strides=(1,))
        in_cover = np.isin(np.arange(2 * PERIOD) % PERIOD, DIFFERENCE_COVER)
        cover_windows = np.lib.stride_tricks.sliding_window_view(in_cover, PERIOD)[
            :PERIOD
        ]
        self._shift = (cover_windows[:, None, :] & cover_windows[None, :, :]).argmax(
            axis=2
        )
        self._slot = np.cumsum(in_cover[:PERIOD]) - 1
        self._ranks = self._rank_sample()

    def sorted_buckets(
        self, positions: np.ndarray, bucket_size: int = BUCKET_SUFFIXES
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of ``positions`` in buckets. Suffixes with the same 8-byte prefix share a bucket."""
        stride = min(SPLITTER_STRIDE, bucket_size)
        splitters = np.unique(
            np.sort(self._read(positions[::stride]))[:: bucket_size // stride]
        )
        bucket_ids = np.searchsorted(splitters, self._read(positions), side="right")
        for bucket_id in np.flatnonzero(np.bincount(bucket_ids)):
            bucket, starts = self._sort_by_period(positions[bucket_ids == bucket_id])
            yield self._resolve_ties(bucket, starts)

    def agree(self, left: np.ndarray, right: np.ndarray, n_bytes: int) -> np.ndarray:
        """Return a mask of the suffix pairs whose first ``n_bytes`` match. ``n_bytes`` must be at least 8."""
        candidates = np.arange(len(left))
        for offset in [n_bytes - 8, *range(0, n_bytes - 8, 8)]:
            candidates = candidates[
                self._eights[left[candidates] + offset]
                == self._eights[right[candidates] + offset]
            ]
        is_equal = np.zeros(len(left), bool)
        is_equal[candidates] = True
        return is_equal

    def _read(self, positions: np.ndarray) -> np.ndarray:
        return self._eights[positions].astype(np.uint64)

    def _sort_by_period(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sort suffixes by their first ``PERIOD`` bytes, reading a few more bytes at a time only to break ties.

        Returns the sorted positions and a mask marking the start of each tie group.
        """
        keys = self._read(positions)
        order = np.argsort(keys)
        positions = positions[order]
        starts = run_start_mask(keys[order])
        tied, depth = np.flatnonzero(_tie_mask(starts)), 8
        while len(tied) and depth < PERIOD:
            group_ids = np.cumsum(starts[tied], dtype=np.uint64)
            n_bytes = min((64 - int(group_ids[-1]).bit_length()) // 8, PERIOD - depth)
            keys = (
                group_ids << 8 * n_bytes
                | self._read(positions[tied] + depth) >> 64 - 8 * n_bytes
            )
            tied = _refine_ties(positions, starts, tied, keys)
            depth += n_bytes
        return positions, starts

    def _rank_sample(self) -> np.ndarray:
        """Rank the suffixes at cover positions by prefix doubling.

        This works because shifting a cover position by a multiple of the period gives another cover position.
        """
        sample = (np.arange(0, self.length, PERIOD)[:, None] + DIFFERENCE_COVER).ravel()
        sample, starts = self._sort_by_period(sample[sample < self.length])
        ranks = np.zeros(len(sample) + 1, np.int64)
        changed = np.arange(len(sample))
        tied = np.flatnonzero(_tie_mask(starts))
        prefix_len = PERIOD
        while True:
            ranks[self._index(sample[changed])] = np.maximum.accumulate(
                np.where(starts[changed], changed, 0)
            )
            if not len(tied):
                return ranks
            next_ranks = self._rank_at(ranks, sample[tied] + prefix_len) + prefix_len
            keys = np.cumsum(starts[tied]) * (len(sample) + prefix_len + 1) + next_ranks
            changed = tied
            tied = _refine_ties(sample, starts, tied, keys)
            prefix_len = 2 * prefix_len

    def _index(self, positions: np.ndarray) -> np.ndarray:
        return (
            positions // PERIOD * len(DIFFERENCE_COVER) + self._slot[positions % PERIOD]
        )

    def _rank_at(self, ranks: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Look up the ranks of cover positions. Positions past the end of the text get decreasing negative ranks."""
        in_bounds_ranks = ranks.take(self._index(positions), mode="clip")
        return np.where(
            positions < self.length, in_bounds_ranks, self.length - 1 - positions
        )

    def _resolve_ties(self, positions: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Quicksort all tie groups at once, using the sample ranks to compare each suffix with its group's pivot."""
        rng = np.random.default_rng(0)
        tied = np.flatnonzero(_tie_mask(starts))
        while len(tied):
            suffixes = positions[tied]
            group_offsets = np.flatnonzero(starts[tied])
            group_ids = np.cumsum(starts[tied]) - 1
            pivot = suffixes[
                rng.integers(group_offsets, np.append(group_offsets[1:], len(tied)))
            ][group_ids]
            shift = self._shift[suffixes % PERIOD, pivot % PERIOD]
            side = np.sign(
                self._rank_at(self._ranks, suffixes + shift)
                - self._rank_at(self._ranks, pivot + shift)
            )
            tied = _refine_ties(positions, starts, tied, 3 * group_ids + side)
        return positions


def _tie_mask(starts: np.ndarray) -> np.ndarray:
    """Return a mask of the elements that belong to a run longer than one."""
    return ~(starts & np.append(starts[1:], True)[: len(starts)])


def _refine_ties(
    positions: np.ndarray, starts: np.ndarray, tied: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Sort the ``tied`` entries in place by ``keys``, which must preserve group order. Return indices still tied."""
    order = np.argsort(keys)
    positions[tied] = positions[tied[order]]
    starts[tied] = new_starts = run_start_mask(keys[order])
    return tied[_tie_mask(new_starts)]
