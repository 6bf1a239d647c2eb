"""Brute-force reference implementations of the operators."""

import math
import re
from collections import Counter
from collections.abc import Sequence

import numpy as np
import xxhash


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text: str | None) -> list[str]:
    return words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))


def text_metrics(text: str | None) -> tuple[int, ...]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = [tuple(tokens[i : i + 3]) for i in range(len(tokens) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def remove_repeated_spans(
    texts: Sequence[str | None], min_bytes: int
) -> list[tuple[bytes, list[tuple[int, int]]]]:
    """Deduplicate byte spans across ``texts`` in order, returning each text's retained bytes and removed spans."""
    seen, results = set(), []
    for text in texts:
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if data[start : start + min_bytes] in seen:
                removal_mask[start : start + min_bytes] = b"\1" * min_bytes
            seen.add(data[start : start + min_bytes])
        retained = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append(
            (retained, [match.span() for match in re.finditer(b"\1+", removal_mask)])
        )
    return results


def simhash(text: str | None) -> int:
    tokens = lower_words(text)
    shingles = [
        tokens[i : i + 3] for i in range(max(len(tokens) - 2, min(len(tokens), 1)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def hamming_components(fingerprints: Sequence[int], max_distance: int) -> list[int]:
    """Label each unsigned fingerprint with the smallest index in its connected component."""
    bits = np.array(fingerprints, np.uint64)
    roots = np.full(len(fingerprints), -1)
    for root in range(len(bits)):
        frontier = [root] if roots[root] < 0 else []
        while frontier:
            neighbors = np.flatnonzero(
                (roots < 0)
                & (np.bitwise_count(bits ^ bits[frontier.pop()]) <= max_distance)
            )
            roots[neighbors] = root
            frontier += neighbors.tolist()
    return roots.tolist()


def find_pattern_spans(text: str) -> list[tuple[str, int, int]]:
    def parse_digits(match: str) -> list[int]:
        return [int(character) for character in match if character.isdigit()]

    def passes_luhn(digits: list[int]) -> bool:
        return (
            sum(digits[-1::-2])
            + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
        ) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda s: max(map(int, s.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda s: 13 <= len(parse_digits(s)) <= 19 and passes_luhn(parse_digits(s)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda s: 9 <= len(parse_digits(s)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


class NgramModel:
    """Reference n-gram language model with in-memory counts and recursive smoothing."""

    END = None

    def __init__(self, texts: Sequence[str | None], order: int):
        self.order = order
        self.counts = Counter()
        self.followed = Counter()
        for text in texts:
            for history, token in self.events(text):
                for start in range(len(history) + 1):
                    self.counts[history[start:], token] += 1
                    self.followed[history[start:]] += 1
        self.n_distinct = sum(not history for history, _ in self.counts)

    def events(self, text: str | None) -> list[tuple[tuple, str | None]]:
        tokens = [self.END, *lower_words(text), self.END]
        return [
            (tuple(tokens[max(0, i + 1 - self.order) : i]), tokens[i])
            for i in range(1, len(tokens))
        ]

    def probability(self, history: tuple, token: str | None) -> float:
        if not history:
            return (self.counts[(), token] + 0.5) / (
                self.followed[()] + 0.5 * (self.n_distinct + 1)
            )
        weight = 6 * max(1, self.followed[history]) ** 0.75
        smoothed = self.counts[history, token] + weight * self.probability(
            history[1:], token
        )
        return smoothed / (self.followed[history] + weight)

    def scores(self, text: str | None) -> tuple[int, int, int, float, float]:
        """Return the total, in-vocabulary and training token counts, then the unigram and n-gram log10 probabilities."""
        ngrams = self.events(text)
        return (
            len(ngrams),
            sum(self.counts[(), token] > 0 for _, token in ngrams),
            self.followed[()],
            sum(math.log10(self.probability((), token)) for _, token in ngrams),
            sum(math.log10(self.probability(*ngram)) for ngram in ngrams),
        )


def periodic_runs(words, min_words=6, min_repeats=4):
    """Find all maximal periodic runs by exhaustive search. Return (start, length, period) tuples and the retained words."""
    period_by_span = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                if end - start >= max(min_words, min_repeats * period):
                    period_by_span.setdefault((start, end - start), period)
                start = end - period + 1
    runs = sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )
    removed_positions = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return runs, [word for i, word in enumerate(words) if i not in removed_positions]


def cosine_groups(vectors, min_cosine):
    """Cluster vectors, keyed by ID, into connected components by all-pairs cosine similarity.

    Return (ID, neighbor count, root ID, is root) per vector, where the root is the component's smallest ID.
    """

    def is_similar(left, right):
        if (
            not left
            or not right
            or len(left) != len(right)
            or None in left + right
            or not any(left)
            or not any(right)
        ):
            return False
        return (
            sum(x * y for x, y in zip(left, right))
            / (math.hypot(*left) * math.hypot(*right))
            >= min_cosine
        )

    neighbors = {
        i: [j for j in vectors if j != i and is_similar(vectors[i], vectors[j])]
        for i in vectors
    }
    roots = {}
    for root in sorted(vectors):
        frontier = [root]
        while frontier:
            if (node := frontier.pop()) not in roots:
                roots[node] = root
                frontier += neighbors[node]
    return [(i, len(neighbors[i]), roots[i], roots[i] == i) for i in sorted(vectors)]


def bm25_ranking(docs, queries, k):
    """Score every document with BM25 and return the top ``k`` per query as (query ID, rank, document ID, score).

    ``docs`` and ``queries`` are lists of (ID, text) pairs.
    """

    def count_terms(text):
        return Counter(
            re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())
        )

    counts = [(doc_id, count_terms(text)) for doc_id, text in docs if count_terms(text)]
    n_terms = sum(tf.total() for _, tf in counts)
    doc_freq = Counter(term for _, tf in counts for term in tf)

    def score(query_terms, tf):
        norm = 50 + 50 * tf.total() * len(counts) // n_terms
        idf = {
            term: math.floor(
                1000 * math.log((2 * len(counts) + 2) / (2 * doc_freq[term] + 1))
            )
            for term in query_terms
        }
        return sum(
            weight * (10**9 * tf[term] // (1000 * tf[term] + 20 * norm))
            for term, weight in idf.items()
        )

    return [
        (query_id, rank, doc_id, -neg_score)
        for query_id, text in queries
        for rank, (neg_score, doc_id) in enumerate(
            sorted((-score(count_terms(text), tf), i) for i, tf in counts)[:k], 1
        )
        if neg_score
    ]
