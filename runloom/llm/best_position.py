"""Top-k retrieval over impact-ordered posting lists with early termination (best position algorithm).

Each document read from one list is looked up in all other lists, which gives its score and its *position* in each. A
list's *best position* is the end of its contiguous prefix of seen positions. Scanning resumes from there, and the sum
of the impacts at the best positions is an upper bound on the score of any unseen document. Random accesses advance the
best positions past the last scanned ones, so this bound drops faster than that of the threshold algorithm.

Akbarinia, Pacitti and Valduriez, "Best position algorithms for top-k queries", VLDB 2007.
"""

from typing import NamedTuple

import numpy as np

from runloom.llm.batches import lengths_to_offsets, concat_ranges

LOOKUP_BATCH_SIZE = 1 << 20


class TopKResult(NamedTuple):
    """The top ``documents`` in rank order, their ``scores``, and the number of documents scored during the search."""

    documents: np.ndarray
    scores: np.ndarray
    n_scored: int


class ImpactLists:
    """Posting lists sorted by descending impact. List and document ids start at 0, and impacts are non-negative."""

    def __init__(
        self, list_ids: np.ndarray, documents: np.ndarray, impacts: np.ndarray
    ):
        order = np.lexsort((-impacts, list_ids))
        self.documents = documents[order]
        self.impacts = impacts[order]
        self.offsets = lengths_to_offsets(np.bincount(list_ids))
        keys = _pack_key(list_ids[order], self.documents)
        self._places = np.argsort(keys)
        self._keys = keys[self._places]

    def top(self, list_ids: np.ndarray, k: int, stride: int = 8) -> TopKResult:
        """Return the ``k`` documents with the highest positive total impact over the distinct ``list_ids``.

        Ties go to the smaller document id. The first iteration scans ``stride`` positions per list, and the stride
        grows by 50% each iteration. The search stops only when the upper bound is strictly below the k-th score,
        because an unseen document with an equal score could still win the tie-break.
        """
        starts = self.offsets[list_ids]
        sizes = self.offsets[list_ids + 1] - self.offsets[list_ids]
        # Each list's seen flags end with a sentinel that is never set, so its best position stops at the list's end.
        seen_offsets = lengths_to_offsets(sizes + 1)
        is_seen = np.zeros(seen_offsets[-1], bool)
        best_positions = np.zeros(len(list_ids), np.int64)
        top_k = TopKResult(np.empty(0, np.int64), np.empty(0, np.int64), 0)
        while len(active_lists := np.flatnonzero(best_positions < sizes)):
            upper_bound = self.impacts[(starts + best_positions)[active_lists]].sum()
            if upper_bound < (top_k.scores[-1] if len(top_k.scores) == k else 1):
                break
            scan_lengths = np.minimum(sizes - best_positions, stride)
            is_new = ~is_seen[
                concat_ranges(seen_offsets[:-1] + best_positions, scan_lengths)
            ]
            candidates = np.unique(
                self.documents[
                    concat_ranges(starts + best_positions, scan_lengths)[is_new]
                ]
            )
            for batch in np.array_split(
                candidates, 1 + len(candidates) * len(active_lists) // LOOKUP_BATCH_SIZE
            ):
                list_idx, doc_idx, posting_idx = self._look_up(
                    list_ids[active_lists], batch
                )
                is_seen[
                    posting_idx + (seen_offsets[:-1] - starts)[active_lists[list_idx]]
                ] = True
                scores = np.zeros(len(batch), np.int64)
                np.add.at(scores, doc_idx, self.impacts[posting_idx])
                top_k = _merge_top_k(top_k, batch, scores, k)
            for i in active_lists:
                best_positions[i] += is_seen[
                    seen_offsets[i] + best_positions[i] : seen_offsets[i + 1]
                ].argmin()
            stride += stride // 2
        return top_k

    def _look_up(
        self, list_ids: np.ndarray, documents: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each matching posting's index into ``list_ids``, ``documents`` and the posting arrays."""
        query_keys = _pack_key(list_ids[:, None], documents)
        key_idx = np.minimum(self._keys.searchsorted(query_keys), len(self._keys) - 1)
        list_idx, doc_idx = np.nonzero(self._keys[key_idx] == query_keys)
        return list_idx, doc_idx, self._places[key_idx[list_idx, doc_idx]]


def _pack_key(list_ids: np.ndarray, documents: np.ndarray) -> np.ndarray:
    return list_ids.astype(np.int64) << 32 | documents


def _merge_top_k(
    top_k: TopKResult, documents: np.ndarray, scores: np.ndarray, k: int
) -> TopKResult:
    n_scored = top_k.n_scored + len(documents)
    documents = np.append(top_k.documents, documents[scores > 0])
    scores = np.append(top_k.scores, scores[scores > 0])
    top_idx = np.lexsort((documents, -scores))[:k]
    return TopKResult(documents[top_idx], scores[top_idx], n_scored)
