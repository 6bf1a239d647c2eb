"""Stream evaluation logs into per-sample results and per-run totals while the evaluations are still running."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_min,
    bool_or,
    coalesce,
    col,
    collect_set,
    current_timestamp,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter

from runloom.plans.evals import log
from runloom.plans.evals.log import LINE_KEY, SAMPLE_KEY
from runloom.sources.store import Store
from runloom.streaming.runner import ReplayConfig, build_batch_writer, replay
from runloom.streaming.state import (
    select_branch,
    map_side_combine,
    first_row_per_key,
    multiplex_streams,
)

EVENT_TYPES = ("sampling", "match", "metrics")
FIRST_LINE_COLUMNS = tuple(f"{event_type}_line" for event_type in EVENT_TYPES)
TOTAL_COLUMNS = ("n_samples", "n_scored", "n_correct", "tokens")

# Spark rejects chained aggregations in update mode because updates could be double-counted or dropped as late.
# Disabling the check is safe here: the updates are deltas, and there is no watermark.
CHAINED_AGGREGATION_SETTINGS = {
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false"
}


def extract_log_facts(lines: DataFrame) -> DataFrame:
    """Extract event and final-report facts from parsed lines. An event's ``amount`` is its token count or verdict."""

    def build_fact(sample_id: Column, fact_type: Column, amount: Column) -> Column:
        return struct(
            sample_id.alias("sample_id"),
            fact_type.alias("fact"),
            zeroifnull(amount).alias("amount"),
        )

    event_fact = build_fact(
        col("sample_id"),
        col("event_type"),
        coalesce("tokens", log.verdict().cast("bigint")),
    )
    report_fact = build_fact(lit(None), lit("final_report"), lit(0))
    is_counted = col("is_event") & col("event_type").isin(*EVENT_TYPES)
    facts = array_compact(
        array(
            when(is_counted, event_fact), when(isnotnull("final_report"), report_fact)
        )
    )
    return lines.select(*LINE_KEY, inline(facts))


def broken_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(col("kind").isin(*log.BROKEN_KINDS)).select(
        *LINE_KEY, "kind", "line"
    )


def compute_sample_deltas(facts: DataFrame) -> DataFrame:
    """Return ``FIRST_LINE_COLUMNS`` and the deltas of ``TOTAL_COLUMNS`` for each sample with facts in the micro-batch.

    Facts are stored with their batch timestamp, so a sample's previous totals can be derived from state. A map-side
    combine keeps only its first fact of each type among thousands of lines, so state stays small even for hot keys.
    """
    first_facts = map_side_combine(
        facts,
        lambda table: first_row_per_key(
            table.sort_by("line_no"), [*SAMPLE_KEY, "fact"]
        ),
    )
    fact_set = collect_set(struct("line_no", "fact", "amount", "batch")).alias("facts")
    batch_timestamp = {"batch": current_timestamp()}
    samples = (
        first_facts.withColumns(batch_timestamp)
        .groupBy(*SAMPLE_KEY)
        .agg(fact_set)
        .withColumns(batch_timestamp)
    )
    current_facts = col("facts")
    previous_facts = F.filter("facts", lambda fact: fact["batch"] != col("batch"))
    return samples.select(
        *SAMPLE_KEY,
        *(
            _first_fact(current_facts, fact_type)["line_no"].alias(name)
            for fact_type, name in zip(EVENT_TYPES, FIRST_LINE_COLUMNS)
        ),
        *(
            (new - old).alias(name)
            for name, new, old in zip(
                TOTAL_COLUMNS, _totals(current_facts), _totals(previous_facts)
            )
        ),
        _first_fact(current_facts, "final_report").isNotNull().alias("finished"),
    )


def _first_fact(facts: Column, fact_type: str) -> Column:
    return array_min(F.filter(facts, lambda fact: fact["fact"] == fact_type))


def _totals(facts: Column) -> list[Column]:
    sampling = _first_fact(facts, "sampling")
    verdict = coalesce(_first_fact(facts, "match"), _first_fact(facts, "metrics"))
    amounts = lit(1), verdict.isNotNull(), verdict["amount"], sampling["amount"]
    return [
        zeroifnull(when(sampling.isNotNull(), amount.cast("bigint")))
        for amount in amounts
    ]


def stream_eval_logs(log_lines: DataFrame, store: Store) -> DataStreamWriter:
    """Upsert results into ``live_samples`` and ``live_totals``, and malformed lines into ``live_broken_lines``.

    A streaming aggregation sums the per-sample deltas, so a micro-batch never reads a table or re-aggregates a run.
    """
    lines = log.parse_log(log_lines)
    deltas = compute_sample_deltas(extract_log_facts(lines))
    sample_and_run_deltas = deltas.withColumn(
        "sample_id", explode(array_distinct(array("sample_id", lit(None))))
    )
    totals = sample_and_run_deltas.groupBy(*SAMPLE_KEY).agg(
        *(F.min(name).alias(name) for name in FIRST_LINE_COLUMNS),
        *(F.sum(name).alias(name) for name in TOTAL_COLUMNS),
        bool_or("finished").alias("finished"),
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        updates = select_branch(batch, "sums")
        is_run = isnull("sample_id")
        samples = updates.filter(~is_run).drop("finished")
        runs = updates.filter(is_run).drop("sample_id", *FIRST_LINE_COLUMNS)
        store.concurrently(
            lambda: store.upsert("live_totals", runs, ["run_id"], batch_id),
            lambda: store.upsert("live_samples", samples, SAMPLE_KEY, batch_id),
            lambda: store.upsert(
                "live_broken_lines",
                select_branch(batch, "broken").distinct(),
                LINE_KEY,
                batch_id,
            ),
        )

    stream = multiplex_streams(sums=totals, broken=broken_lines(lines))
    return build_batch_writer(
        stream, store, "eval_logs", process_batch, settings=CHAINED_AGGREGATION_SETTINGS
    )


def stream_eval_totals(
    spark: SparkSession, data_dir: str, config: ReplayConfig = ReplayConfig()
) -> DataFrame:
    """Keep per-sample results and run totals up to date while evaluations append to their logs."""
    store = config.open_store(spark)
    replay(
        spark,
        data_dir,
        "eval_log",
        store,
        config,
        lambda lines: stream_eval_logs(lines, store),
    )
    return store.read("live_totals").filter(col("n_samples") > 0)
