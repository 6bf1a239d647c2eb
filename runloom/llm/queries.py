"""Queries that run each corpus operator with its production settings on the full tables in a data directory.

The directory contains ``documents.parquet`` (doc_id, text, lang, source, n_chars), ``labels.parquet`` (doc_id, quality,
toxic), ``embeddings.parquet`` (vec_id, embedding) and ``benchmark.parquet`` (item_id, text). Long outputs are reported
as SHA-256 digests.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    length,
    lit,
    lower,
    lpad,
    sequence,
    sha2,
    size,
    transform,
)

from runloom.llm import (
    bpe,
    host_rules,
    mixing,
    ngram_model,
    pii,
    quality,
    repeats,
    search,
    simhash,
    toxicity,
)
from runloom.llm.common import deduplicate_with_counts, in_fold
from runloom.llm.lexical_index import build_index
from runloom.llm.lexical_search import rank_documents
from runloom.llm.merges import MergeRules
from runloom.llm.near_vectors import find_near_duplicate_vectors
from runloom.llm.pii_patterns import PATTERN_KINDS
from runloom.operators.rows import ensure_parallelism

TOKENIZER_FILE = "word_bpe_49k.json"
LANGUAGE_MIXTURE = mixing.Mixture({"en": 0.5, "de": 0.175, "fr": 0.175, "es": 0.15})
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7

# Holdout folds excluded from training, as (modulus, remainder) arguments to ``in_fold``.
QUALITY_HOLDOUT = (5, 0)
TOXICITY_HOLDOUT = (3, 1)
LANGUAGE_MODEL_HOLDOUT = (5, 1)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def host_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document metrics and keep the documents that pass the base rules and come from an acceptable source."""
    return host_rules.apply_host_rules(read_corpus_table(spark, data_dir))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and then decode every document. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    return tokenize_documents(read_corpus_table(spark, data_dir), tokenizer_dir).drop(
        "ids"
    )


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's token count, token ``ids``, and digests of the ids and the decoded text."""
    return _encode_documents(
        docs.select("doc_id", "text"), _build_encoder(docs, tokenizer_dir)
    )


def tokenize_with_copy_numbers(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Like ``tokenize_documents``, but encode duplicates only once and number them with a zero-based ``copy_no``."""
    deduplicated = deduplicate_with_counts(docs.select("doc_id", "text"))
    encoded = _encode_documents(
        deduplicated, _build_encoder(docs, tokenizer_dir), "n_copies"
    )
    return encoded.withColumn(
        "copy_no", explode(sequence(lit(0), col("n_copies") - 1))
    ).drop("n_copies")


def _build_encoder(docs: DataFrame, tokenizer_dir: str | None) -> bpe.Encoder:
    return bpe.build_encoder(
        docs,
        MergeRules(
            str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE)
        ),
    )


def _encode_documents(
    docs: DataFrame, encoder: bpe.Encoder, *extra_cols: str
) -> DataFrame:
    encoded = (
        ensure_parallelism(docs)
        .withColumn("both", encoder.round_trip(col("text")))
        .select("doc_id", "both.*", *extra_cols)
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
        *extra_cols,
    )


def domain_mixing(
    spark: SparkSession,
    data_dir: str,
    domain: str = "lang",
    mixture: mixing.Mixture = LANGUAGE_MIXTURE,
) -> DataFrame:
    """Compute per-document sampling rates and copy counts so that the ``domain`` column matches the mixture weights."""
    docs = read_corpus_table(spark, data_dir)
    return mixing.compute_sampling_rates(
        docs, train_domain_classifier(docs, data_dir, domain, mixture), mixture
    )


def train_domain_classifier(
    docs: DataFrame, data_dir: str, domain: str, mixture: mixing.Mixture
) -> mixing.DomainClassifier:
    """Train a classifier on the hand-labelled documents to predict the ``domain`` column."""
    labelled = docs.join(
        read_corpus_table(docs.sparkSession, data_dir, "labels"), "doc_id", "left_semi"
    )
    domain_labels = labelled.select("doc_id", col(domain).alias("domain"))
    return mixing.fit_domain_classifier(docs, domain_labels, list(mixture.weights))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PII spans in each document, with counts and a digest of the pattern-based matches."""
    docs = read_corpus_table(spark, data_dir)
    pii_spans = ensure_parallelism(docs).select(
        "doc_id", pii.find_pii(col("text"), pii.fit_tagger(docs)).alias("spans")
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return concat_ws(
            ",",
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    return pii_spans.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of at least 100 bytes that occur earlier in the corpus."""
    return repeats.remove_duplicate_substrings(
        read_corpus_table(spark, data_dir), min_bytes=100
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and classify it with both the global and the per-language threshold."""
    docs = read_corpus_table(spark, data_dir)
    is_held_out = in_fold(*TOXICITY_HOLDOUT)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    classifier = toxicity.fit_toxicity_classifier(docs, labels)
    return toxicity.flag_toxic(
        docs, labels, classifier, default_threshold=TOXICITY_THRESHOLD
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        col("threshold").alias("language_threshold"),
        "flagged",
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth ``vec_id``, find the top five other vectors by inner product."""
    vectors = search.quantize(
        read_corpus_table(spark, data_dir, "embeddings"), scale=256
    )
    return search.top_k(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        read_corpus_table(spark, data_dir), shingle_words=3, max_distance=3
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality."""
    doc_stats = quality.compute_document_statistics(read_corpus_table(spark, data_dir))
    score = quality.fit_from_statistics(
        doc_stats, _read_quality_training_labels(spark, data_dir)
    ).score_measured(col("statistics"))
    scored = doc_stats.select(
        "doc_id", in_fold(*QUALITY_HOLDOUT).alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def train_quality_classifier(
    docs: DataFrame, data_dir: str
) -> quality.QualityClassifier:
    """Train the quality classifier on the labels outside the holdout fold."""
    return quality.fit_quality_classifier(
        docs, _read_quality_training_labels(docs.sparkSession, data_dir)
    )


def _read_quality_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").filter(
        ~in_fold(*QUALITY_HOLDOUT)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on the documents outside the holdout fold."""
    return ngram_model.score_documents(
        read_corpus_table(spark, data_dir), ~in_fold(*LANGUAGE_MODEL_HOLDOUT), order=3
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count, its group, and whether it is the representative to keep."""
    return find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), min_cosine=0.95
    )


def lexical_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve the top 50 documents for each benchmark item by lexical relevance."""
    index = build_index(read_corpus_table(spark, data_dir))
    return rank_documents(index, read_corpus_table(spark, data_dir, "benchmark"), k=50)
