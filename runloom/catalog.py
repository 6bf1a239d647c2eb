"""Registry of all jobs, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from runloom import streaming
from runloom.plans import deploy, evals, suites, sweeps, tracking, training

PACKAGES = (evals, suites, sweeps, deploy, training, tracking, streaming)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name) for package in PACKAGES for name in package.__all__
}
