"""Corpus preprocessing pipeline: quality filtering, near-deduplication, PII masking, language mixing, tokenization.

Each stage takes the Spark session, the previous stage's output, and the corpus table directory. All stages except
the last preserve the input columns, including extra columns with any name. Null text is treated as empty, duplicate
rows are treated as copies, and empty input produces empty output at every stage. Long texts are not truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from runloom.llm import mixing, pii, queries, simhash
from runloom.llm.common import passing_tables
from runloom.operators.rows import ensure_parallelism


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents whose quality classifier score is below the threshold."""
    score = queries.train_quality_classifier(docs, sf_dir).score(col("text"))
    return ensure_parallelism(docs).filter(score >= queries.QUALITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by SimHash, keeping the smallest id in each near-duplicate group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with their entity type labels."""
    return pii.mask_pii(ensure_parallelism(docs), pii.fit_tagger(docs))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each language reaches its target token share."""
    mixture = queries.LANGUAGE_MIXTURE
    return mixing.mix_documents(
        docs, queries.train_domain_classifier(docs, sf_dir, "lang", mixture), mixture
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning its token ids, digests of the ids and decoded text, and its copy number."""
    return queries.tokenize_with_copy_numbers(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", mask_personal_data),
    ("mixing", mix_languages),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each intermediate result is materialized as Parquet and deleted once the next stage's output has been written.
    """
    return _run_stages(spark, STAGES, sf_dir)


def _run_stages(spark: SparkSession, stages: list, sf_dir: str) -> DataFrame:
    if not stages:
        return queries.read_corpus_table(spark, sf_dir)
    *upstream_stages, (_, stage) = stages
    with passing_tables(spark) as materialize:
        return materialize(
            stage(spark, _run_stages(spark, upstream_stages, sf_dir), sf_dir)
        )
