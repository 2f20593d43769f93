"""Command-line interface with one subcommand per job and arguments derived from the job's signature."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from types import UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from tablewright.jobs import Job, discover_jobs
from tablewright.runtime.session import build_session, configure_shuffle_partitions
from tablewright.sources.delimited import read_csv
from tablewright.sources.folders import get_size_bytes
from tablewright.sources.parquet import write_parquet

_PREVIEW_ROWS = 20


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run one of `jobs` (the built-in jobs by default) and show or save its result and reports."""
    options = _build_parser(jobs or discover_jobs()).parse_args(argv)
    spark = build_session(options.master)
    configure_shuffle_partitions(
        spark,
        get_size_bytes(
            spark, options.data_dir if "data_dir" in options else options.input_dir
        ),
    )

    def save_or_show(name: str, build_df: Callable[[], DataFrame]) -> None:
        if options.save_to:
            print(f"{name}: {write_parquet(build_df(), f'{options.save_to}/{name}')}")
        else:
            print(f"{name}:")
            build_df().show(options.preview, truncate=40)

    job_kwargs = {}
    for parameter in _get_job_parameters(options.job):
        value = getattr(options, parameter.name)
        is_dataframe = value is not None and _get_parameter_type(parameter) is DataFrame
        job_kwargs[parameter.name] = (
            read_csv(spark, value, infer_types=True) if is_dataframe else value
        )
    if "report" in inspect.signature(options.job).parameters:
        job_kwargs["report"] = save_or_show
    result_df = options.job(spark, **job_kwargs)
    save_or_show("result", lambda: result_df)


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--master",
        help="where Spark runs, such as local[8]; by default spark-submit decides",
    )
    common.add_argument(
        "--save-to",
        metavar="FOLDER",
        help="write the result and the reports here, as Parquet",
    )
    common.add_argument(
        "--preview",
        metavar="ROWS",
        type=int,
        default=_PREVIEW_ROWS,
        help="rows shown if not saving",
    )

    parser = argparse.ArgumentParser(
        prog="tablewright", description="Run one of Tablewright's jobs."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, parents=[common], help=summary, description=description
        )
        subparser.set_defaults(job=job)
        for parameter in _get_job_parameters(job):
            _add_argument(subparser, parameter)
    return parser


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(job).parameters.values()
        if param.name not in ("spark", "report")
    ]


def _get_parameter_type(parameter: inspect.Parameter) -> type:
    """Return the parameter's type annotation with any `| None` removed."""
    annotation = parameter.annotation
    return (
        get_args(annotation)[0] if get_origin(annotation) is UnionType else annotation
    )


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    if parameter.kind is not parameter.KEYWORD_ONLY:
        parser.add_argument(parameter.name)
        return
    parameter_type = _get_parameter_type(parameter)
    if parameter.default is parameter.empty:
        kwargs = {"required": True}
    else:
        kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    if parameter_type is bool:
        kwargs["action"] = argparse.BooleanOptionalAction
    elif parameter_type is DataFrame:
        kwargs.update(metavar="CSV", help="a headed CSV file")
    elif get_origin(parameter_type) is Sequence:
        kwargs.update(nargs="+", type=get_args(parameter_type)[0])
    else:
        kwargs["type"] = parameter_type
    parser.add_argument("--" + parameter.name.replace("_", "-"), **kwargs)
