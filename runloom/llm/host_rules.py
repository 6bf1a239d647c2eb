"""Quality rules for single documents, and verdicts on the hosts that they come from.

Rule failures are counted per host. A host with few documents says little about itself, so its failure rate is shrunk
towards that of the corpus with a beta prior, which is estimated from all hosts. Only built-in functions are used.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    flatten,
    get,
    inline,
    length,
    lit,
    lower,
    nullif,
    regexp_count,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    trim,
    try_parse_url,
    when,
    xxhash64,
)

from runloom.llm.common import (
    WORD_PATTERN,
    pack_passthrough_columns,
    evaluate_once,
    stored,
    text_or_empty,
    unpack_passthrough_columns,
    split_on_whitespace,
)
from runloom.operators.joins import hot_join
from runloom.operators.rows import ensure_parallelism

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 3
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityThresholds:
    """The limits for one document, and the share of failing documents at which a whole host is rejected."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.1
    min_word_length: float = 3.0
    max_word_length: float = 10.0
    max_host_failure_rate: float = 0.5

    def failures(self) -> dict[str, Column]:
        """For each rule, whether a document with the columns ``MEASURES`` fails it."""
        n_words = col("n_words")
        return {
            "short": n_words < self.min_words,
            "repetitive": 100 * col("n_repeat_words")
            > self.max_repeat_percent * n_words,
            "symbol_heavy": col("n_symbols") > self.max_symbols_per_word * n_words,
            "odd_words": ~col("word_chars").between(
                self.min_word_length * n_words, self.max_word_length * n_words
            ),
        }


@dataclass(frozen=True)
class BetaPrior:
    """A beta distribution of failure rates: its mean, and the correlation of two documents of one host.

    It is worth ``1 / correlation - 1`` documents, so hosts that differ only by chance all get the mean.
    """

    mean: float
    correlation: float

    def shrink(self, n_failed: Column, n_documents: Column) -> Column:
        own = self.correlation
        prior = 1 - self.correlation
        return (own * n_failed + prior * self.mean) / (own * n_documents + prior)


def apply_host_rules(
    docs: DataFrame,
    origin: str = "source",
    rules: QualityThresholds = QualityThresholds(),
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Measure every document and judge it by the base rules and by its host, named in the column ``origin``.

    Returns the columns ``keep``, the ``MEASURES``, ``base_failed`` (short or repetitive), ``kept`` (neither
    ``base_failed`` nor from a rejected host), ``host`` and ``host_failure_rate``, one row per input row.

    A null or empty text has all measures 0 and fails as short; texts of any length are measured whole. A document
    with a null or blank origin has no host and is judged alone. Repeated rows each count for their host. A rate
    exactly at the limit passes. An empty table gives an empty result. A kept column named like a result is replaced.
    """
    measured = stored(
        ensure_parallelism(docs).select(
            pack_passthrough_columns(keep),
            extract_host(col(origin)).alias("host"),
            inline(array(compute_text_metrics(text_or_empty()))),
        )
    )
    verdicts = evaluate_hosts(measured, rules).select(
        "host", "host_failure_rate", "host_rejected"
    )
    failures = rules.failures()
    judged = (
        hot_join(measured, verdicts, "host", "left")
        .withColumn("base_failed", failures["short"] | failures["repetitive"])
        .withColumn(
            "kept", ~col("base_failed") & ~col("host_rejected").eqNullSafe(True)
        )
    )
    return unpack_passthrough_columns(
        judged, [*METRIC_COLUMNS, "base_failed", "kept", "host", "host_failure_rate"]
    )


def evaluate_hosts(
    measured: DataFrame, rules: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """One row per ``host``: its failures by rule, its shrunk rate of documents failing any, and ``host_rejected``.

    A host is rejected if that rate is above the limit and the host does worse than the corpus as a whole.
    """
    failures = rules.failures()
    hosts = stored(
        measured.filter(col("host").isNotNull())
        .groupBy("host")
        .agg(
            count("*").alias("n_documents"),
            count_if(reduce(or_, failures.values())).alias("n_failed"),
            *(count_if(failed).alias(f"n_{rule}") for rule, failed in failures.items()),
        )
    )
    prior = fit_prior(hosts)
    n_failed = col("n_failed")
    n_documents = col("n_documents")
    rate = prior.shrink(n_failed, n_documents)
    rejected = (rate > rules.max_host_failure_rate) & (
        n_failed / n_documents > prior.mean
    )
    return hosts.withColumns({"host_failure_rate": rate, "host_rejected": rejected})


def fit_prior(hosts: DataFrame) -> BetaPrior:
    """Estimate the prior from ``n_failed`` of ``n_documents`` per host, by the moments of the beta-binomial law.

    The more the hosts differ beyond chance, the fewer documents the prior is worth.
    """
    size = col("n_documents").cast("double")
    failed = col("n_failed").cast("double")
    n_hosts, total, failures, squared_sizes, squared_rates = hosts.agg(
        count("*"),
        F.sum(size),
        F.sum(failed),
        F.sum(size * size),
        F.sum(failed * failed / size),
    ).first()
    mean = failures / total if n_hosts else 0.0
    if n_hosts < 2 or total == n_hosts or mean in (0.0, 1.0):
        return BetaPrior(mean, 0.0)
    chi_square = (squared_rates - total * mean**2) / (mean * (1 - mean))
    correlation = (chi_square - (n_hosts - 1)) / (
        total - squared_sizes / total - (n_hosts - 1)
    )
    return BetaPrior(mean, min(max(correlation, 0.0), 1.0))


def extract_host(origin: Column) -> Column:
    """The lower-case host of a URL, without ``www.``; any other name stands for itself, and a blank one for none."""
    name = lower(trim(origin.cast("string")))
    host = when(name.contains("://"), try_parse_url(name, lit("HOST")))
    return nullif(regexp_replace(coalesce(host, name), r"^www\.", ""), lit(""))


def compute_text_metrics(text: Column) -> Column:
    """The struct of ``MEASURES`` of a text that is not null."""

    def measure(words: Column) -> Column:
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        values = (
            F.size(words),
            length(concat_ws("", words)),
            regexp_count(text, lit(SYMBOL_PATTERN)),
            evaluate_once(
                lines, lambda found: F.size(found) - F.size(array_distinct(found))
            ),
            _count_repeat_words(words),
        )
        return struct(
            *(
                value.cast("long").alias(name)
                for name, value in zip(METRIC_COLUMNS, values)
            )
        )

    return evaluate_once(split_on_whitespace(text), measure)


def _count_repeat_words(words: Column) -> Column:
    """How many words lie in a window that occurs more than once.

    Sorting numbers is much cheaper than sorting text. So windows are first sorted as a hash with their place in its
    low half, and only those that share a hash are then compared by their words.
    """

    def window(at: Column) -> list[Column]:
        return [words[at + step] for step in range(REPEAT_WINDOW)]

    def spelled(key: Column) -> Column:
        at = key.bitwiseAND(2**32 - 1).cast("int")
        return struct(concat_ws(" ", *window(at)).alias("text"), at.alias("at"))

    places = sequence(lit(0), F.size(words) - REPEAT_WINDOW)
    keys = transform(
        places, lambda at: shiftleft(xxhash64(*window(at)), 32).bitwiseOR(at)
    )
    suspects = _filter_duplicate_keys(keys, lambda key: shiftright(key, 32))
    repeats = _filter_duplicate_keys(transform(suspects, spelled), lambda it: it.text)
    covered = transform(
        repeats, lambda it: array(*(it.at + step for step in range(REPEAT_WINDOW)))
    )
    return when(F.size(words) < REPEAT_WINDOW, 0).otherwise(
        F.size(array_distinct(flatten(covered)))
    )


def _filter_duplicate_keys(items: Column, lead: Callable[[Column], Column]) -> Column:
    """The items whose ``lead``, the part that they sort by first, is also that of another item."""

    def beside_an_equal(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda it, i: (lead(it) == lead(get(ordered, i - 1)))
            | (lead(it) == lead(get(ordered, i + 1))),
        )

    return evaluate_once(sort_array(items), beside_an_equal)
