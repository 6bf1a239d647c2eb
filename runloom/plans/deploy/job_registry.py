"""Job registries: nested files that list a repository's jobs, each with example configs to submit."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runloom.functions import names
from runloom.operators.joins import many_to_many_join
from runloom.plans.config import JobConfig, files_of_kind
from runloom.sources.tables import read_table

# Jobs whose image does not run on ARM, and the name prefix for jobs that require a GPU.
X86_ONLY_JOBS = ("sql_query",)
GPU_JOB_PREFIX = "gpu_"


@dataclass(frozen=True, kw_only=True)
class MatrixConfig(JobConfig):
    """Container images to submit and the capabilities of the target host."""

    image_prefix: str = "example/job_"
    image_tag: str = "main"
    host_is_arm: bool = True
    host_has_gpu: bool = False
