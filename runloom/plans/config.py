"""Job configuration and helpers for reading the configuration of platform runs."""

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_distinct, col, explode, from_json, inline

from runloom.sources.scratch import get_checkpoint_root
from runloom.sources.store import Store


@dataclass(frozen=True, kw_only=True)
class JobConfig:
    """Output location for a job's datasets. If ``output_dir`` is unset, a new directory on shared storage is used."""

    output_dir: str | None = None

    def open_store(self, spark: SparkSession) -> Store:
        return Store(
            spark,
            self.output_dir
            or f"{get_checkpoint_root(spark)}/runloom-output-{uuid4().hex}",
        )


def with_settings(runs: DataFrame, schema: str, *job_names: str) -> DataFrame:
    """Filter runs to ``job_names``, if given, and parse their JSON ``config`` into the columns in ``schema``."""
    if job_names:
        runs = runs.filter(col("job").isin(*job_names))
    return runs.select("*", inline(array(from_json("config", schema))))


def files_of_kind(config_files: DataFrame, kind: str) -> DataFrame:
    """Return the config files of the given kind, such as ``eval_registry``."""
    return config_files.filter(col("kind") == kind).drop("kind")


def listed_names(config_files: DataFrame, path: str, name: str) -> DataFrame:
    """Explode the distinct entries of the JSON string array in the file at ``path`` into the column ``name``."""
    entries = explode(array_distinct(from_json("body", "array<string>")))
    return config_files.filter(col("path") == path).select(entries.alias(name))
