"""The command line: list the jobs, run one with the settings of a YAML or JSON file, or load raw files as a table."""

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from dataclasses import is_dataclass, replace
from pathlib import Path
from typing import Any, get_args, get_origin

import yaml
from pyspark.sql import DataFrame, SparkSession

from runloom.catalog import JOBS
from runloom.session import build_session
from runloom.sources import raw_files
from runloom.sources.scratch import scratch_scope
from runloom.sources.store import Store

INPUT_PARAMETERS = ("spark", "data_dir")
RAW_READERS = {
    "eval_log": raw_files.read_log_files,
    "sample_lines": raw_files.read_sample_files,
    "config_files": raw_files.read_config_files,
}


def run_job(
    spark: SparkSession,
    name: str,
    data_dir: str | None,
    output_dir: str,
    settings: Mapping[str, Any],
) -> DataFrame:
    """Run a job and publish its result under the job name, alongside its other output datasets.

    ``settings`` supplies the job's config fields, or its keyword arguments if it takes no config.
    """
    job = JOBS[name]
    parameters = inspect.signature(job).parameters
    if "config" in parameters:
        settings = {"config": {**settings, "output_dir": output_dir}}
    kwargs = _build_arguments(job, settings)
    if "data_dir" in parameters:
        if data_dir is None:
            raise ValueError(f"{name} needs the folder of the input tables")
        kwargs["data_dir"] = data_dir
    with scratch_scope(spark):
        return Store(spark, output_dir).publish(name, job(spark, **kwargs))


def load_table(
    spark: SparkSession, table: str, source: str, data_dir: str, kind: str
) -> None:
    """Append the raw files under ``source`` to an input table. ``kind`` applies only to config files."""
    options = {"kind": kind} if table == "config_files" else {}
    with scratch_scope(spark):
        RAW_READERS[table](spark, source, **options).write.mode("append").parquet(
            f"{data_dir}/{table}.parquet"
        )


def _build_arguments(target: Callable, settings: Mapping[str, Any]) -> dict[str, Any]:
    """Convert raw settings to keyword arguments for a function or dataclass.

    Mappings populate nested dataclasses, and ``module:name`` strings resolve to callables such as a model or sender.
    """
    parameters = {
        name: p
        for name, p in inspect.signature(target).parameters.items()
        if name not in INPUT_PARAMETERS
    }
    if unknown := sorted(set(settings) - set(parameters)):
        raise ValueError(
            f"{target.__name__} has no settings {unknown}; it takes {sorted(parameters)}"
        )
    return {
        name: _convert_setting(value, parameters[name])
        for name, value in settings.items()
    }


def _convert_setting(value: Any, parameter: inspect.Parameter) -> Any:
    hint = parameter.annotation
    if is_dataclass(hint) and isinstance(value, Mapping):
        kwargs = _build_arguments(hint, value)
        return (
            replace(parameter.default, **kwargs)
            if isinstance(parameter.default, hint)
            else hint(**kwargs)
        )
    if isinstance(value, str) and Callable in map(get_origin, (hint, *get_args(hint))):
        return pkgutil.resolve_name(value)
    return value


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="runloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show every job with its purpose")
    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument("--data", help="the folder of the input tables")
    run_parser.add_argument(
        "--output", required=True, help="the folder in which the job keeps its datasets"
    )
    run_parser.add_argument(
        "--config", type=Path, help="a YAML or JSON file with the job's settings"
    )
    load_parser = subparsers.add_parser(
        "load", help="add raw JSON-lines or YAML files to an input table"
    )
    load_parser.add_argument("table", choices=RAW_READERS)
    load_parser.add_argument(
        "--source", required=True, help="the folder of the raw files"
    )
    load_parser.add_argument(
        "--data", required=True, help="the folder of the input tables"
    )
    load_parser.add_argument(
        "--kind", default="eval_registry", help="the kind of the configuration files"
    )
    args = parser.parse_args(argv)

    if args.command == "list":
        print(
            "\n".join(
                f"{name}: {inspect.getdoc(job).splitlines()[0]}"
                for name, job in JOBS.items()
            )
        )
        return
    if args.command == "load":
        load_table(build_session(), args.table, args.source, args.data, args.kind)
        return
    settings = (
        yaml.safe_load(args.config.read_text(encoding="utf-8")) if args.config else None
    )
    run_job(build_session(), args.job, args.data, args.output, settings or {}).show(
        truncate=40
    )
