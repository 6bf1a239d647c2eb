"""Convert run names and ids to and from the formats used by external systems."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, isnotnull, isnull, lit, when

from runloom.functions import names
from runloom.operators.joins import hot_join
from runloom.sources.tables import read_table


def label_collisions(runs: DataFrame) -> DataFrame:
    """Return each named run's DNS-safe ``label`` and the number of distinct names that map to it."""
    labelled = runs.filter(isnotnull("name")).withColumn(
        "label", names.to_dns_label("name")
    )
    name_counts = labelled.groupBy("label").agg(count_distinct("name").alias("n_names"))
    return hot_join(labelled, name_counts, "label").select(
        "run_id", "label", "n_names", (col("n_names") > 1).alias("collides")
    )


def run_label_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert run names to DNS-safe labels and flag collisions between different names."""
    return label_collisions(read_table(spark, data_dir, "runs"))


def decode_parents(runs: DataFrame) -> DataFrame:
    """Decode each child run's ``parent_run_id`` and classify it as ``known``, ``unknown`` or ``malformed``."""
    children = runs.filter(isnotnull("parent_ref")).withColumn(
        "parent_run_id", names.decode_run_id("parent_ref")
    )
    parents = runs.select(
        col("run_id").alias("parent_run_id"), lit(True).alias("exists")
    )
    status = (
        when(isnull("parent_run_id"), "malformed")
        .when(col("exists"), "known")
        .otherwise("unknown")
    )
    return hot_join(children, parents, "parent_run_id", "left").select(
        "run_id", "parent_run_id", status.alias("status")
    )


def parent_run_decoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode backend-encoded parent references to plain run ids, flagging malformed ones."""
    return decode_parents(read_table(spark, data_dir, "runs"))
