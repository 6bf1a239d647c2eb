"""Detect and mask personally identifiable information (PII) in documents.

Regular expressions detect email addresses, IP addresses, card numbers and international phone numbers. A semi-Markov
conditional random field detects free-form entities, jointly predicting their boundaries and kinds.
"""

from collections.abc import Iterator
from itertools import starmap

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, length, lit, pmod, size, when, xxhash64

from runloom.llm.batches import map_texts
from runloom.llm.common import (
    document_key,
    hash_sample,
    evaluate_once,
    sanitize_utf8,
    stored,
    split_on_whitespace,
)
from runloom.llm.pii_examples import generate_synthetic_examples
from runloom.llm.pii_patterns import Span, pattern_spans
from runloom.llm.pii_tagger import Tagger, train_tagger

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"
PASSAGE_WORDS = 8
PLAIN_WORD_PATTERN = r"^[^0-9@=]{1,15}$"


def fit_tagger(
    docs: DataFrame, sample_size: int = 1000, n_examples: int = 5000
) -> Tagger:
    """Train a tagger without annotations by inserting synthetic entities into one passage per hash-sampled document.

    If the input is empty, passages are generated from random letters. For annotated texts, use ``train_tagger``.
    """
    hashed_df = docs.select(xxhash64(*document_key().values()).alias("draw"), "text")
    sample_df = hash_sample(hashed_df, sample_size, "draw")
    plain_words = F.filter(
        split_on_whitespace(sanitize_utf8(col("text"))),
        lambda word: word.rlike(PLAIN_WORD_PATTERN),
    )

    def extract_passage(words: Column) -> Column:
        start = pmod("draw", greatest(size(words) - PASSAGE_WORDS, lit(1))).cast("int")
        return F.slice(words, start + 1, PASSAGE_WORDS)

    passages = sorted(
        words
        for (words,) in stored(
            sample_df.select(evaluate_once(plain_words, extract_passage).alias("words"))
        ).collect()
    )
    return train_tagger(
        generate_synthetic_examples([words for words in passages if words], n_examples)
    )


def find_pii(text: Column, tagger: Tagger) -> Column:
    """Return the PII spans of a text as ``SPANS_SCHEMA``: regex matches first, then model predictions.

    Offsets are in code points, end exclusive. Regex spans of different kinds may overlap; model spans never overlap
    another span. A null or empty text has no spans, and long texts are not truncated. Ties between segmentations
    favour leaving tokens untagged, then the entity that ends first.
    """
    spans_type = pa.list_(
        pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
    )

    def detect_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [spans for _, spans in _detect_spans(texts, tagger)], spans_type
        )

    return map_texts(sanitize_utf8(text), detect_batch, SPANS_SCHEMA)


def mask_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each PII span in ``text`` with its kind, e.g. ``[EMAIL]``, and recompute ``n_chars`` if present.

    Overlapping spans are merged and labelled with the first span's kind. Null texts stay null. All rows, including
    duplicates, and all other columns are preserved. Empty input returns an empty result.
    """

    def mask_batch(texts: pa.Array) -> pa.Array:
        return pa.array(starmap(_mask_spans, _detect_spans(texts, tagger)), pa.string())

    text = col("text")
    masked_df = docs.withColumn(
        "text",
        when(text.isNotNull(), map_texts(sanitize_utf8(text), mask_batch, "string")),
    )
    return (
        masked_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else masked_df
    )


def _detect_spans(texts: pa.Array, tagger: Tagger) -> Iterator[tuple[str, list[Span]]]:
    """Pair each text with its PII spans.

    The model runs on every text. The regexes are skipped for texts with no digit or ``@``, since they cannot match.
    """
    prefilter_mask, texts = (
        pc.match_substring_regex(texts, "[@0-9]").to_pylist(),
        texts.to_pylist(),
    )
    regex_spans = [
        pattern_spans(text) if may_match else []
        for text, may_match in zip(texts, prefilter_mask)
    ]
    return zip(texts, map(list.__add__, regex_spans, tagger.spans(texts, regex_spans)))


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
