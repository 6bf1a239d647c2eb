"""Load raw files from evaluation tools and repositories into the input table schemas."""

import json

import yaml
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    convert_timezone,
    from_json,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    parse_url,
    posexplode,
    regexp_extract,
    regexp_replace,
    replace,
    row_number,
    split,
    substr,
    to_json,
    url_decode,
    url_encode,
    when,
)

from runloom.functions import variant
from runloom.functions.common import fill_null, integer_divide
from runloom.operators.external import RetryPolicy, map_batches
from runloom.operators.ordered import number_rows
from runloom.operators.rows import with_computed
from runloom.session import changed_settings, parallelism
from runloom.sources.files import Folder

CONFIG_BATCH_SIZE = 100

# Logs written by Spark have one partition folder ``log=RUN_ID.N`` per segment of this many lines, with one file each.
SEGMENT_LINES = 100_000
SEGMENT_KEY = ["log"]
SEGMENT_PATH_PATTERN = r"(?:\A|/)log=([^/]*)\.([0-9]+)/[^/]*\z"

# A bundle is a file containing the logs of many runs. Each line is prefixed with its run ID and line number.
BUNDLE_FILE_GLOB = "part-*.json"
BUNDLE_PREFIX_PATTERN = r'\A(\{"run_id":"(?:[^"\\]++|\\.)*+","line_no":[0-9]+),?'

CHUNK_PATH_PATTERN = r"([^/]*)\.([0-9]+)\.jsonl\z"


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read JSON Lines files as ``path``, ``modified_at``, ``line_no`` (zero-based) and ``line``.

    Large files are read in parallel splits. Line numbers are derived from the split offset and the row order
    within each split.
    """
    # Cap the listing parallelism; otherwise Spark starts one task per subfolder.
    listing_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            parallelism(spark)
        )
    }
    with changed_settings(spark, listing_conf):
        files = spark.read.text(
            folder, recursiveFileLookup=True, pathGlobFilter="{*.jsonl*,part-*.json*}"
        )
    lines = files.select(
        _relative_path(spark, folder),
        col("_metadata.file_modification_time").alias("modified_at"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("read_order"),
        col("value").alias("line"),
    )
    numbered = number_rows(lines, ["path"], ["split_start", "read_order"], "line_no")
    return numbered.select("path", "modified_at", "line_no", "line")


def to_log_segments(records: DataFrame) -> DataFrame:
    """Prepare log records with ``run_id`` and ``line_no`` for a JSON Lines write partitioned by ``SEGMENT_KEY``."""
    segment_name = concat_ws(
        ".", url_encode("run_id"), integer_divide("line_no", SEGMENT_LINES)
    )
    partitioned = records.withColumn("log", segment_name).repartition(
        parallelism(records.sparkSession), *SEGMENT_KEY
    )
    return partitioned.sortWithinPartitions(*SEGMENT_KEY, "line_no").drop(
        "run_id", "line_no"
    )


def to_log_bundles(records: DataFrame) -> DataFrame:
    """Prepare log records for writing as one JSON Lines file per task, regardless of the number of runs.

    Lines are renumbered by position within their segment, as if each segment were a separate file.
    """
    segment_key = ["run_id", "_segment"]
    payload_columns = records.drop("run_id", "line_no").columns
    segmented = records.withColumn("_segment", integer_divide("line_no", SEGMENT_LINES))
    partitioned = segmented.repartition(parallelism(records.sparkSession), *segment_key)
    ranked = partitioned.withColumn(
        "_place", row_number().over(Window.partitionBy(*segment_key).orderBy("line_no"))
    )
    line_no = (col("_segment") * SEGMENT_LINES + col("_place") - 1).alias("line_no")
    return ranked.sortWithinPartitions(*segment_key, "line_no").select(
        "run_id", line_no, *payload_columns
    )


def _read_bundles(spark: SparkSession, folder: str) -> DataFrame:
    prefix_json = concat(regexp_extract("value", BUNDLE_PREFIX_PATTERN, 1), lit("}"))
    return spark.read.text(folder, pathGlobFilter=BUNDLE_FILE_GLOB).select(
        inline(array(from_json(prefix_json, "run_id string, line_no bigint"))),
        convert_timezone(None, lit("UTC"), "_metadata.file_modification_time").alias(
            "logged_at"
        ),
        regexp_replace("value", BUNDLE_PREFIX_PATTERN, "{").alias("line"),
    )


def read_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``eval_log`` from per-run ``RUN_ID.jsonl`` files, or ``to_log_segments`` or ``to_log_bundles`` output."""
    if Folder(spark, folder).has_any(BUNDLE_FILE_GLOB):
        return _read_bundles(spark, folder)
    segment_no = regexp_extract("path", SEGMENT_PATH_PATTERN, 2).try_cast("bigint")
    # The run ID is encoded twice: by ``to_log_segments``, then by Spark for the partition folder name.
    run_id_from_folder = url_decode(
        url_decode(regexp_extract("path", SEGMENT_PATH_PATTERN, 1))
    )
    run_id_from_file = regexp_extract("path", r"([^/]*)\.jsonl[^/]*\z", 1)
    return read_numbered_lines(spark, folder).select(
        when(segment_no.isNull(), run_id_from_file)
        .otherwise(run_id_from_folder)
        .alias("run_id"),
        (col("line_no") + fill_null(segment_no, 0) * SEGMENT_LINES).alias("line_no"),
        convert_timezone(None, lit("UTC"), "modified_at").alias("logged_at"),
        "line",
    )


def stream_log_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Read incoming log chunks as a stream of ``eval_log`` rows.

    The log shipper writes each chunk to the folder as ``RUN_ID.FIRST.jsonl``, where FIRST is its first line number.
    Chunks may arrive out of order and may overlap. Each line's timestamp is its file's modification time.
    """
    chunks = spark.readStream.text(
        folder, wholetext=True, pathGlobFilter="*.[0-9]*.jsonl"
    )
    run_id, offset = (
        regexp_extract("path", CHUNK_PATH_PATTERN, group) for group in (1, 2)
    )
    lines = split(regexp_replace("value", r"\r?\n\z", ""), r"\r?\n")
    modified_at = convert_timezone(
        None, lit("UTC"), "_metadata.file_modification_time"
    ).alias("logged_at")
    return (
        chunks.select(
            _relative_path(spark, folder),
            modified_at,
            posexplode(lines).alias("place", "line"),
        )
        .filter(col("path").rlike(CHUNK_PATH_PATTERN))
        .select(
            run_id.alias("run_id"),
            (offset.cast("bigint") + col("place")).alias("line_no"),
            "logged_at",
            "line",
        )
    )


def read_sample_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read eval sample files as the ``sample_lines`` table. Malformed lines are kept verbatim in ``input``."""
    parsed = variant.parse_json_strict(
        "line", "struct<input: variant, ideal: string, response: variant>"
    )
    return with_computed(read_numbered_lines(spark, folder), "sample", parsed).select(
        "path",
        "line_no",
        when(isnull("sample"), col("line"))
        .otherwise(to_json("sample.input"))
        .alias("input"),
        "sample.ideal",
        to_json("sample.response").alias("response"),
    )


def read_config_files(
    spark: SparkSession, folder: str, kind: str, repo: str | None = None
) -> DataFrame:
    """Recursively read YAML files as ``config_files`` rows of the given ``kind``, prefixing paths with ``repo``."""

    def convert_to_json(documents: list[str]) -> list[str]:
        return [
            json.dumps(yaml.safe_load(document), default=str) for document in documents
        ]

    files = spark.read.text(
        folder, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.{yaml,yml}"
    )
    repo_col = lit(repo).cast("string")
    configs = files.select(
        concat_ws("/", repo_col, _relative_path(spark, folder)).alias("path"),
        lit(kind).alias("kind"),
        repo_col.alias("repo"),
        "value",
    )
    return map_batches(
        configs,
        "value",
        "body",
        "string",
        convert_to_json,
        CONFIG_BATCH_SIZE,
        RetryPolicy(attempts=1),
    ).drop("value")


def _relative_path(spark: SparkSession, folder: str) -> Column:
    """Return a row's file path relative to ``folder``. Spark reports a URI, where ``+`` must not decode to a space."""
    abs_path = url_decode(
        replace(parse_url("_metadata.file_path", lit("PATH")), lit("+"), lit("%2B"))
    )
    return substr(
        abs_path, lit(len(Folder(spark, folder).absolute_path().rstrip("/")) + 2)
    ).alias("path")
