"""Evaluation results: the sample table with costs, per-run totals and cross-run comparisons."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnull,
    json_object_keys,
    lit,
    parse_json,
    size,
    sort_array,
    to_json,
    when,
    xxhash64,
)

from runloom.functions import chat, variant
from runloom.functions.common import fill_null
from runloom.functions.pricing import TOKEN_RATES, Rates, completion_cost
from runloom.operators.frames import expand_struct, pivot_by_position, stringify_nested
from runloom.operators.joins import hot_join, many_to_many_join
from runloom.operators.ordered import rank_rows
from runloom.operators.rows import union_all
from runloom.plans.config import JobConfig
from runloom.plans.evals import log
from runloom.plans.evals.log import LINE_KEY, SAMPLE_KEY
from runloom.plans.evals.transcripts import GRADING_LEVELS
from runloom.sources.scratch import materialize
from runloom.sources.store import Store
from runloom.sources.tables import read_table, read_tables

SCORING_TYPES = ("match", "metrics")
SCORE_COLUMNS = """
    run_id sample_id match_line metrics_line eval_name model registry_version correct choice score tokens
    completion_cost""".split()

# A HyperLogLog sketch with 2^14 registers has a standard error of about 0.8 percent.
SKETCH_BITS = 14


@dataclass(frozen=True, kw_only=True)
class ResultsConfig(JobConfig):
    """Configuration for results jobs. ``rates`` gives each model family's price per thousand tokens."""

    rates: Rates = TOKEN_RATES


def publish_sample_table(
    store: Store, lines: DataFrame, runs: DataFrame, rates: Rates = TOKEN_RATES
) -> DataFrame:
    """Publish the wide sample table from parsed, deduplicated ``lines``, and write unused lines separately."""
    is_supported_event = col("is_event") & col("event_type").isin(*log.PAYLOADS)
    is_unused = ~is_supported_event & ~col("kind").isin("spec", "final_report")
    extracted_cols = {
        "line": when(is_unused, col("line")),
        "spec": variant.convert(
            "spec", "struct<eval_name: string, completion_fns: array<string>>"
        ),
        "data": when(col("event_type").isin(*SCORING_TYPES), to_json("data")),
    }
    lines = materialize(lines.withColumns(extracted_cols).drop("final_report"))
    table, _ = store.publish_all(
        eval_samples=stringify_nested(sample_table(lines, runs, rates)),
        unused_lines=lines.filter(col("line").isNotNull()).select(
            *LINE_KEY, "kind", "event_type", "line"
        ),
    )
    return table


def scored_samples(lines: DataFrame, type_counts: DataFrame) -> DataFrame:
    """Return one row per sample and combination of its scoring events.

    ``type_counts`` holds each run's ``n_scoring_types``. Samples missing a scoring event type used elsewhere in their
    run are only partially scored and are excluded. Each case is joined separately, rather than with outer joins, so
    that Spark can split skewed samples with many events.
    """
    matches, metrics = (
        log.filter_events(lines, name, "data").withColumnsRenamed(
            {"line_no": f"{name}_line", "data": f"{name}_data"}
        )
        for name in SCORING_TYPES
    )
    single_type = union_all([matches, metrics]).withColumn("n_scoring_types", lit(1))
    unscored = log.filter_events(lines, "sampling").select(
        *SAMPLE_KEY, lit(0).alias("n_scoring_types")
    )
    join_keys = ["run_id", "n_scoring_types"]
    case_dfs = [
        many_to_many_join(matches, metrics, SAMPLE_KEY),
        hot_join(single_type, type_counts, join_keys, "left_semi"),
        hot_join(unscored, type_counts, join_keys, "left_semi").distinct(),
    ]
    return union_all(case_dfs).drop("n_scoring_types")


def sample_table(lines: DataFrame, runs: DataFrame, rates: Rates) -> DataFrame:
    """Build the wide table of scored samples with pivoted grading levels, run settings and completion cost."""
    scoring_types = collect_set(
        when(
            col("is_event") & col("event_type").isin(*SCORING_TYPES), col("event_type")
        )
    )
    per_run = lines.groupBy("run_id").agg(
        log.first_non_null("spec"), size(scoring_types).alias("n_scoring_types")
    )
    settings = log.eval_settings(runs).select(
        "run_id", "model", "override_prompt", "registry_version"
    )
    run_metadata = materialize(
        expand_struct(per_run, "spec").join(settings, "run_id", "left")
    )
    levels = pivot_by_position(
        log.filter_events(lines, "sampling"), SAMPLE_KEY, "line_no", GRADING_LEVELS
    )
    table = hot_join(scored_samples(lines, run_metadata), levels, SAMPLE_KEY)
    table = hot_join(table, run_metadata.drop("n_scoring_types"), "run_id")
    return with_transcripts(table).withColumn(
        "completion_cost", completion_cost("tokens", "model", rates)
    )


def with_transcripts(df: DataFrame) -> DataFrame:
    """Replace each grading level's messages with a transcript and its Markdown and HTML renderings."""
    for level in GRADING_LEVELS:
        # The verdict applies only to the original answer, not to grader responses.
        verdict = lit(None) if level else log.verdict()
        transcript = chat.append_answer(f"{level}messages", f"{level}sampled", verdict)
        rendered_cols = {
            f"{level}markdown": chat.to_markdown(f"{level}transcript"),
            f"{level}html": chat.to_html(f"{level}transcript"),
        }
        df = df.withColumn(
            f"{level}transcript", when(col(f"{level}prompt").isNotNull(), transcript)
        )
        df = df.withColumns(rendered_cols).drop(f"{level}messages")
    return df


def eval_sample_table(
    spark: SparkSession, data_dir: str, config: ResultsConfig = ResultsConfig()
) -> DataFrame:
    """Publish the wide table of scored samples from evaluation logs and return its scores and costs.

    The published table also includes the prompts, answers and rendered transcripts of up to three grading levels and
    the full scoring event payloads. Nested columns are serialized as JSON.
    """
    raw_log, runs = read_tables(spark, data_dir, "eval_log", "runs")
    table = publish_sample_table(
        config.open_store(spark), log.deduplicate_lines(raw_log), runs, config.rates
    )
    return table.select(*SCORE_COLUMNS)


def table_totals(events: DataFrame) -> DataFrame:
    """Compute the sample table's ``n_rows`` and ``tokens_generated`` per run without building the table.

    A sample's row count is the product of its event counts for each scoring type the run uses. Those types are only
    known after aggregating the run, so sums are computed for every case and the applicable one is selected.
    """
    first_payloads = log.first_payloads()
    counts = [count_if(col("event_type") == name).alias(name) for name in SCORING_TYPES]
    samples = events.groupBy(*SAMPLE_KEY).agg(
        first_payloads["sampling_line"], first_payloads["tokens"], *counts
    )
    n_matches = col("match")
    n_metrics = col("metrics")
    uses_match = F.max(n_matches) > 0
    uses_metrics = F.max(n_metrics) > 0
    per_row = {
        "n_rows": col("sampling_line").isNotNull().cast("int"),
        "tokens_generated": fill_null("tokens", 0),
    }
    totals = (
        when(uses_match & uses_metrics, F.sum(amount * n_matches * n_metrics))
        .when(uses_match | uses_metrics, F.sum(amount * (n_matches + n_metrics)))
        .otherwise(F.sum(amount))
        .alias(name)
        for name, amount in per_row.items()
    )
    return samples.groupBy("run_id").agg(*totals)


def eval_run_summary(
    spark: SparkSession, data_dir: str, config: ResultsConfig = ResultsConfig()
) -> DataFrame:
    """Summarize the final report, token total and cost of each evaluation run that logged a spec.

    The raw logs are published as a new version of ``results``. Runs missing a spec or report are listed in
    ``unclosed_runs``.
    """
    raw_log, runs = read_tables(spark, data_dir, "eval_log", "runs")
    json_cols = [
        to_json("spec").alias("spec"),
        to_json(log.report_values(col("final_report"))).alias("report"),
    ]
    projected = log.read_log(spark, data_dir).select(
        *LINE_KEY, "sample_id", "is_event", "event_type", "tokens", *json_cols
    )
    lines = materialize(projected.distinct())
    run_metadata = lines.groupBy("run_id").agg(
        log.first_non_null("spec"), log.first_non_null("report")
    )
    summary = (
        run_metadata.filter(col("spec").isNotNull())
        .join(table_totals(lines.filter("is_event")), "run_id", "left")
        .fillna(0, ["n_rows", "tokens_generated"])
        .join(log.eval_settings(runs), "run_id", "left")
        .select(
            "run_id",
            variant.field(parse_json("spec"), "eval_name").alias("eval_name"),
            "model",
            sort_array(json_object_keys("report")).alias("report_keys"),
            "n_rows",
            "tokens_generated",
            completion_cost("tokens_generated", "model", config.rates).alias(
                "total_completion_cost"
            ),
            "spec",
            "report",
        )
    )
    flags = run_metadata.select(
        "run_id",
        isnull("spec").alias("lacks_spec"),
        isnull("report").alias("lacks_report"),
    )
    published, *_ = config.open_store(spark).publish_all(
        run_summaries=summary,
        results=raw_log,
        unclosed_runs=flags.filter("lacks_spec OR lacks_report"),
    )
    return published.drop("spec", "report")


def eval_model_cost_ranking(
    spark: SparkSession, data_dir: str, rates: Rates = TOKEN_RATES
) -> DataFrame:
    """Rank each eval's models by accuracy across all their runs, and report their cost."""
    graded = log.answered_samples(log.read_log(spark, data_dir)).filter(
        col("verdict").isNotNull()
    )
    per_run = graded.groupBy("run_id").agg(
        count("*").alias("n_samples"),
        count_if("verdict").alias("n_correct"),
        F.sum("tokens").alias("tokens"),
    )
    settings = log.eval_settings(read_table(spark, data_dir, "runs")).dropna(
        subset=["eval", "model"]
    )
    per_model = (
        per_run.join(settings, "run_id")
        .groupBy("eval", "model")
        .agg(
            F.sum("n_samples").alias("n_samples"),
            (F.sum("n_correct") / F.sum("n_samples")).alias("accuracy"),
            fill_null(F.sum("tokens"), 0).alias("tokens"),
        )
        .withColumn("cost", completion_cost("tokens", "model", rates))
    )
    return rank_rows(per_model, ["eval"], -col("accuracy"), ["model"], "model_rank")


def prompt_experiment_grid(
    spark: SparkSession, data_dir: str, config: JobConfig = JobConfig()
) -> DataFrame:
    """Compare system prompts across dataset versions by each eval's mean score.

    Individual scores are published as chart points, each with its transcript as Markdown hover text.
    """
    group_keys = ["eval", "override_prompt", "registry_version"]
    events = log.read_log(spark, data_dir).filter(
        col("is_event") & col("event_type").isin("sampling", "metrics")
    )
    events = materialize(
        events.select(
            *SAMPLE_KEY, "line_no", "event_type", "messages", "sampled", "score"
        )
    )
    payloads = log.first_payloads()
    hover = chat.to_markdown(
        chat.append_answer("messages", "sampled", lit(None))
    ).alias("hover")
    hover_texts = (
        events.groupBy(*SAMPLE_KEY)
        .agg(payloads["messages"], payloads["sampled"])
        .select(*SAMPLE_KEY, hover)
    )
    scores = (
        events.filter(col("score").isNotNull())
        .select(*SAMPLE_KEY, "line_no", "score")
        .distinct()
    )
    settings = log.eval_settings(read_table(spark, data_dir, "runs")).select(
        "run_id", *group_keys
    )
    points = hot_join(
        hot_join(scores, settings, "run_id"), hover_texts, SAMPLE_KEY, "left"
    )
    return (
        config.open_store(spark)
        .publish("score_points", points)
        .groupBy(*group_keys)
        .agg(
            count_distinct("run_id").alias("n_runs"),
            count("*").alias("n_scores"),
            avg("score").alias("mean_score"),
        )
    )


def approx_distinct_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct prompts per model, for sizing a completion cache.

    Prompts are hashed map-side, so their text is never shuffled.
    """
    prompt = variant.field("data", "prompt", "variant")
    canonical_prompt = coalesce(to_json(chat.parse_messages(prompt)), to_json(prompt))
    calls = (
        log.read_log(spark, data_dir)
        .filter(
            col("is_event")
            & (col("event_type") == "sampling")
            & variant.is_present(prompt)
        )
        .select(*LINE_KEY, xxhash64(canonical_prompt).alias("fingerprint"))
        .distinct()
    )
    models = log.eval_settings(read_table(spark, data_dir, "runs")).filter(
        col("model").isNotNull()
    )
    estimate = hll_sketch_estimate(hll_sketch_agg("fingerprint", SKETCH_BITS))
    by_model = hot_join(calls, models, "run_id").groupBy("model")
    return by_model.agg(count("*").alias("n_calls"), estimate.alias("approx_prompts"))
