"""A minimal acyclic finite-state transducer from words to id sequences, stored in one memory-mappable flat array.

Ids are emitted as soon as the prefix read so far determines them. The remaining output then often depends only on the
suffix, and equivalent states are deduplicated, so words share suffixes as well as prefixes.

Mihov and Maurel, "Direct construction of minimal acyclic subsequential transducers", CIAA 2000.
"""

import io
from collections.abc import Mapping
from itertools import chain, groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from runloom.llm.batches import to_flat_bytes, lengths_to_offsets, concat_ranges

# Sentinel arc label that follows the last byte of a word.
END_OF_WORD = 256
N_LABELS = END_OF_WORD + 1


def compile_transducer(entries: Mapping[bytes, tuple[int, ...]]) -> bytes:
    """Return a serialized ``Transducer`` that maps exactly the words in ``entries`` to their ids."""
    states: dict[tuple, int] = {(): 0}

    def build_state(
        words: list[tuple[bytes, tuple]], depth: int, n_emitted: int
    ) -> int:
        """Return the state reached after reading ``depth`` labels of sorted ``words`` and emitting ``n_emitted`` ids."""
        arcs = []
        for label, group in groupby(
            words,
            lambda entry: entry[0][depth] if depth < len(entry[0]) else END_OF_WORD,
        ):
            subtree = list(group)
            common_ids = (
                subtree[0][1]
                if len(subtree) == 1
                else commonprefix([ids for _, ids in subtree])
            )
            target = (
                0
                if label == END_OF_WORD
                else build_state(subtree, depth + 1, len(common_ids))
            )
            arcs.append((label, target, common_ids[n_emitted:]))
        return states.setdefault(tuple(sorted(arcs)), len(states))

    start = build_state(sorted(entries.items()), 0, 0)
    arcs = list(chain.from_iterable(states))
    sections = (
        [start, len(arcs)],
        (
            state * N_LABELS + label
            for state_arcs, state in states.items()
            for label, _, _ in state_arcs
        ),
        (target for _, target, _ in arcs),
        lengths_to_offsets(np.array([len(ids) for _, _, ids in arcs], np.int64)),
        chain.from_iterable(ids for _, _, ids in arcs),
    )
    buffer = io.BytesIO()
    np.save(buffer, np.fromiter(chain(*sections), np.int64))
    return buffer.getvalue()


class Transducer:
    """A compiled transducer, memory-mapped so that all workers on a machine share one copy."""

    def __init__(self, path: str):
        table = np.asarray(np.load(path, mmap_mode="r"))
        self.start, n_arcs = table[:2]
        self.keys, self.targets, self.id_offsets, self.ids = np.split(
            table[2:], [n_arcs, 2 * n_arcs, 3 * n_arcs + 1]
        )

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a mask of known words, the id count per word (0 if unknown), and the flattened ids in word order."""
        data, offsets = to_flat_bytes(words, padding=1)
        is_known = np.zeros(len(words), bool)
        active = np.arange(len(words) if len(self.keys) else 0)
        states = np.full(len(active), self.start)
        positions = offsets[active]
        words_by_step = [active[:0]]
        arcs_by_step = [active[:0]]
        while len(active):
            at_end = positions == offsets[active + 1]
            lookup_keys = states * N_LABELS + np.where(
                at_end, END_OF_WORD, data[positions].astype(np.int64)
            )
            arcs = np.minimum(
                np.searchsorted(self.keys, lookup_keys), len(self.keys) - 1
            )
            found = self.keys[arcs] == lookup_keys
            words_by_step.append(active[found])
            arcs_by_step.append(arcs[found])
            is_known[active[found & at_end]] = True
            can_advance = found & ~at_end
            active = active[can_advance]
            states = self.targets[arcs[can_advance]]
            positions = positions[can_advance] + 1
        word_idx = np.concatenate(words_by_step)
        arc_idx = np.concatenate(arcs_by_step)
        n_ids = self.id_offsets[arc_idx + 1] - self.id_offsets[arc_idx]
        emitting = np.flatnonzero(is_known[word_idx] & (n_ids > 0))
        emitting = emitting[np.argsort(word_idx[emitting], kind="stable")]
        counts = np.bincount(word_idx[emitting], n_ids[emitting], len(words)).astype(
            np.int64
        )
        return (
            is_known,
            counts,
            self.ids[
                concat_ranges(self.id_offsets[arc_idx[emitting]], n_ids[emitting])
            ],
        )
