"""Generate images for text-to-image requests and pair each prompt with its image."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, isnotnull, isnull, posexplode, size, struct

from runloom import stand_ins
from runloom.functions.common import failed_checks, fill_null, size_or_zero
from runloom.operators.external import RetryPolicy, map_batches
from runloom.plans.config import JobConfig, with_settings
from runloom.session import parallelism
from runloom.sources.tables import read_table

FLOAT_WIDTHS = (16, 32)
SCHEDULERS = ("pndm", "dpms", "ddim")

# Defaults for generation parameters that a request leaves unset.
GENERATION_DEFAULTS = {
    "num_inference_steps": 25,
    "random_seed": 42,
    "height": 512,
    "width": 512,
    "guidance_scale": 7.5,
}

REQUEST_SETTINGS = """
    model_id string, prompts array<string>, fp_bits int, scheduler string,
    num_inference_steps int, random_seed bigint, height int, width int, guidance_scale double"""


@dataclass(frozen=True, kw_only=True)
class GenerationConfig(JobConfig):
    """``model`` takes a batch of request dicts (prompt, seed and settings) and returns one image per request."""

    model: Callable[[list[dict]], list[bytes]] = stand_ins.plaid_painter
    batch_size: int = 16
    retry: RetryPolicy = RetryPolicy()


def validate_requests(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split image requests into valid and rejected DataFrames, listing failed checks in ``problems``."""
    validation_errors = failed_checks(
        {
            "fp_bits": ~fill_null("fp_bits", 0).isin(*FLOAT_WIDTHS),
            "scheduler": ~fill_null("scheduler", "").isin(*SCHEDULERS),
        }
    )
    requests = with_settings(runs, REQUEST_SETTINGS, "image_prompts").withColumn(
        "problems", validation_errors
    )
    is_valid = size("problems") == 0
    return requests.filter(is_valid), requests.filter(~is_valid).select(
        "run_id", "fp_bits", "scheduler", "problems"
    )


def prompt_image_table(
    spark: SparkSession, data_dir: str, config: JobConfig = JobConfig()
) -> DataFrame:
    """Pair each valid request's prompts with the images stored by its run, and quarantine invalid requests."""
    requests, rejected_df = validate_requests(read_table(spark, data_dir, "runs"))
    prompts_with_images = F.slice("prompts", 1, size_or_zero("media"))
    pairs_df = requests.select(
        "*", posexplode(prompts_with_images).alias("position", "prompt")
    ).select(
        "run_id",
        "position",
        "model_id",
        "prompt",
        get("media", "position").alias("image"),
    )
    return config.open_store(spark).publish_all(
        prompt_images=pairs_df, rejected_requests=rejected_df
    )[0]


def generate_images(requests: DataFrame, config: GenerationConfig) -> DataFrame:
    """Return one row per request and non-null prompt, with its generated ``image``.

    Each prompt's ``seed`` is the request seed plus the prompt's position, so results are independent of batching.
    """
    prompts = (
        requests.fillna(GENERATION_DEFAULTS)
        .select("*", posexplode("prompts").alias("position", "prompt"))
        .filter(isnotnull("prompt"))
        .withColumn("seed", col("random_seed") + col("position"))
    )
    setting_cols = [
        "model_id",
        "fp_bits",
        "scheduler",
        "num_inference_steps",
        "height",
        "width",
        "guidance_scale",
    ]
    output_cols = ["run_id", "position", "model_id", "prompt", "seed"]
    # Inference costs far more than shuffling prompts: rebalance, then sort so each task loads each model only once.
    inputs_df = prompts.select(
        *output_cols, struct(*setting_cols, "prompt", "seed").alias("request")
    )
    inputs_df = inputs_df.repartition(
        parallelism(requests.sparkSession)
    ).sortWithinPartitions("request")
    generated_df = map_batches(
        inputs_df,
        "request",
        "image",
        "binary",
        config.model,
        config.batch_size,
        config.retry,
    )
    return generated_df.drop("request")


def prompt_image_generation(
    spark: SparkSession, data_dir: str, config: GenerationConfig = GenerationConfig()
) -> DataFrame:
    """Generate and publish an image for each prompt of each valid request, using the configured model.

    Null prompts are skipped and recorded in ``missing_prompts``.
    """
    requests, rejected_df = validate_requests(read_table(spark, data_dir, "runs"))
    images = generate_images(requests, config)
    prompts = requests.select(
        "run_id", posexplode("prompts").alias("position", "prompt")
    )
    missing_df = prompts.filter(isnull("prompt")).drop("prompt")
    store = config.open_store(spark)
    return store.publish_all(
        generated_images=images,
        rejected_requests=rejected_df,
        missing_prompts=missing_df,
    )[0]
