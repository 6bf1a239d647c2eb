"""Detect and collapse consecutively repeated word sequences in a text.

Words are processed one at a time, with no lookahead. Whenever a block of 2^k words is complete, at every multiple of
half its size, a ``BlockMatcher`` (a *catcher* in the paper) starts comparing the suffix of the text with it. If the
block recurs within its own size, the two occurrences contain a *square*: a word sequence that appears twice in a row.
Squares with the same period merge into a run, which is extended until the first mismatch.

A run with period p and length 4p always contains such a block of p to 2p words, and that block first recurs exactly
p words later. Each matcher therefore needs to find only one recurrence, and a text of n words takes O(n log n)
comparisons in the worst case. In ordinary prose nearly every matcher is discarded at its first word.

Kosolobov, "Online detection of repetitions with backtracking", CPM 2015.
"""

from collections.abc import Hashable, Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, col, get, when

from runloom.llm.batches import map_texts, lengths_to_offsets, split_words
from runloom.llm.common import (
    pack_passthrough_columns,
    sanitize_utf8,
    unpack_passthrough_columns,
)
from runloom.operators.rows import ensure_parallelism

RESULT_SCHEMA = "struct<runs: array<struct<start: long, length: long, period: long>>, collapsed: string>"
MIN_SUPPORTED_REPEATS = 4


class Run(NamedTuple):
    """A sequence of ``length`` words, beginning at word index ``start``, that repeats every ``period`` words."""

    start: int
    length: int
    period: int


def collapse_runs(
    docs: DataFrame,
    min_words: int = 6,
    min_repeats: int = MIN_SUPPORTED_REPEATS,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Collapse every maximal run of at least ``min_words`` words and ``min_repeats`` times its smallest period.

    Returns, per input row, the ``keep`` columns, ``runs`` sorted by start and period, and ``collapsed``: the words left
    after dropping all but the first period of each run, joined by single spaces. Runs may overlap. No text is shuffled.

    A null, empty or blank text has no runs and collapses to an empty string. Long texts are not truncated. Rows are
    processed independently, including duplicates and rows with null ids. Empty input returns an empty result. Other
    columns are ignored, and output columns overwrite ``keep`` columns of the same name.
    """
    if min_repeats < MIN_SUPPORTED_REPEATS:
        raise ValueError(f"min_repeats must be {MIN_SUPPORTED_REPEATS} at least")
    collapse_batch = partial(_collapse, min_words=min_words, min_repeats=min_repeats)
    result_df = ensure_parallelism(docs).select(
        pack_passthrough_columns(keep),
        map_texts(sanitize_utf8(col("text")), collapse_batch, RESULT_SCHEMA).alias(
            "found"
        ),
    )
    return unpack_passthrough_columns(
        result_df.select("row", "found.*"), ["runs", "collapsed"]
    )


def most_repeated_run(runs: Column) -> Column:
    """Return the run with the highest exact length-to-period ratio (the first on ties), or null if there are no runs."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        return when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return aggregate(runs, get(runs, 0), pick_more_repeated)


class BlockMatcher:
    """Incremental KMP matcher that finds the next occurrence of a block.

    ``matched`` is the length of the block prefix that currently matches a suffix of the text.
    """

    def __init__(self, words: list, start: int, size: int, next_occurrence: list[int]):
        """Build the block's failure table. A match can only start where its first word recurs, so skip ahead to those."""
        self.words = words
        self.start = start
        self.size = size
        self.matched, self.fallbacks = 0, {}
        pos = next_candidate = next_occurrence[start]
        while start < pos < start + size:
            self.advance(pos)
            if pos == next_candidate:
                next_candidate = next_occurrence[next_candidate]
            pos = pos + 1 if self.matched else next_candidate

    def advance(self, pos: int) -> int:
        """Consume the word at ``pos`` and return the smallest period of the text from the block's start through it."""
        words = self.words
        start = self.start
        matched = self.matched
        while matched and words[start + matched] != words[pos]:
            matched = self.fallbacks.get(matched, 0)
        if words[start + matched] == words[pos]:
            matched = self.fallbacks[pos + 1 - start] = matched + 1
        self.matched = matched
        return pos + 1 - start - matched


def find_periodic_runs(
    tokens: Iterable[Hashable], min_block_size: int = 2
) -> Iterator[Run]:
    """Yield maximal runs of at least two periods, each as soon as it ends.

    Detection is guaranteed for runs of at least four periods and at least ``1.5 * min_block_size`` words.
    """
    words, next_occurrence, last_seen = [], [], {}
    matchers: list[BlockMatcher] = []
    active_runs: dict[int, int] = {}
    for pos, word in enumerate(tokens):
        words.append(word)
        next_occurrence.append(0)
        prev_occurrence, last_seen[word] = last_seen.get(word, -1), pos
        if active_runs:
            for period in [
                period for period in active_runs if words[pos - period] != word
            ]:
                start = active_runs.pop(period)
                yield Run(start, pos - start, period)
        if prev_occurrence < 0:
            matchers = []
            continue
        next_occurrence[prev_occurrence] = pos

        size = min_block_size
        while size <= pos and 2 * pos % size == 0:
            start = pos - size
            # Safe to skip blocks inside a short-period run: any longer run has another block that extends past it.
            if (
                start <= prev_occurrence
                and next_occurrence[start]
                and not _is_within_short_run(start, size, active_runs)
            ):
                matchers.append(BlockMatcher(words, start, size, next_occurrence))
            size *= 2

        if matchers:
            pending_matchers, matchers = matchers, []
            for matcher in pending_matchers:
                period = matcher.advance(pos)
                if period > matcher.size:
                    continue
                if matcher.matched < matcher.size:
                    matchers.append(matcher)
                elif period not in active_runs:
                    active_runs[period] = _find_run_start(words, matcher.start, period)
    yield from (
        Run(start, len(words) - start, period) for period, start in active_runs.items()
    )


def _is_within_short_run(start: int, size: int, active_runs: dict[int, int]) -> bool:
    return any(
        run_start <= start and MIN_SUPPORTED_REPEATS * period <= size
        for period, run_start in active_runs.items()
    )


def _find_run_start(words: list, start: int, period: int) -> int:
    while start and words[start - 1] == words[start - 1 + period]:
        start -= 1
    return start


def _collapse(texts: pa.Array, min_words: int, min_repeats: int) -> pa.Array:
    words = split_words(texts)
    offsets = lengths_to_offsets(words.counts)
    keep_mask = np.ones(len(words.codes), bool)
    runs = []
    for doc_start, doc_end in pairwise(offsets.tolist()):
        candidate_runs = find_periodic_runs(
            words.codes[doc_start:doc_end].tolist(), 4 if min_words >= 6 else 2
        )
        qualifying_runs = (
            run
            for run in candidate_runs
            if run.length >= max(min_words, min_repeats * run.period)
        )
        runs.append(sorted(qualifying_runs, key=lambda run: (run.start, run.period)))
        for start, length, period in runs[-1]:
            keep_mask[doc_start + start + period : doc_start + start + length] = False
    retained_words = pa.ListArray.from_arrays(
        lengths_to_offsets(keep_mask)[offsets],
        words.vocabulary.take(words.codes[keep_mask]),
    )
    run_lists = pa.array(
        runs, pa.list_(pa.struct(dict.fromkeys(Run._fields, pa.int64())))
    )
    return pa.StructArray.from_arrays(
        [run_lists, pc.binary_join(retained_words, " ")], ["runs", "collapsed"]
    )
