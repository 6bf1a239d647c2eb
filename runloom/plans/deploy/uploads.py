"""Upload manifests for model repository deployments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, when

from runloom.operators.joins import hot_join, many_to_many_join
from runloom.plans.config import JobConfig
from runloom.plans.deploy.planning import plan_repository, repository_requests
from runloom.sources.scratch import materialize
from runloom.sources.tables import read_tables

VERSION_KEY = ["artifact", "version"]


def upload_manifest(plans: DataFrame, artifact_files: DataFrame) -> DataFrame:
    """Return one row per accepted deployment and file in its model version, with the destination ``object_key``."""
    prefix = col("remote_path")
    separator = when((prefix == "") | prefix.endswith("/"), "").otherwise("/")
    accepted = plans.filter(col("status") == "ok")
    files = hot_join(
        artifact_files,
        accepted.select(VERSION_KEY).distinct(),
        VERSION_KEY,
        "left_semi",
    ).distinct()
    object_key = concat(prefix, separator, "path").alias("object_key")
    uploads = many_to_many_join(accepted, files, VERSION_KEY)
    return uploads.select(
        "run_id", "path", "version", "bucket", object_key, "size_bytes", "digest"
    )


def repository_upload_manifest(
    spark: SparkSession, data_dir: str, config: JobConfig = JobConfig()
) -> DataFrame:
    """List every file of each model version deployed to a repository, with its destination bucket and object key.

    Deployments without uploads are reported with a ``reason``: their plan's status, or ``no_files``.
    """
    runs, events, files = read_tables(
        spark, data_dir, "runs", "artifact_events", "artifact_files"
    )
    plans = plan_repository(repository_requests(runs, events))
    plans = materialize(
        plans.select("run_id", "status", *VERSION_KEY, "bucket", "remote_path")
    )
    reason = (
        when(col("status") == "ok", "no_files").otherwise(col("status")).alias("reason")
    )
    unmatched = hot_join(
        plans, files.select(VERSION_KEY).distinct(), VERSION_KEY, "left_anti"
    ).select("run_id", reason)
    store = config.open_store(spark)
    return store.publish_all(
        upload_manifest=upload_manifest(plans, files),
        deployments_without_uploads=unmatched,
    )[0]
