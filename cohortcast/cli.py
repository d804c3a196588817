"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence

from cohortcast.plans import (
    cross_validation,
    digits,
    features,
    full_training,
    history,
    images,
    ingest,
    matching,
    merge_trees,
    next_delivery,
    posts,
    prediction,
    profiles,
    site_store,
    tuning,
)
from cohortcast.runtime import build_session
from cohortcast.streaming import images as image_streams
from cohortcast.streaming import invitations as invitation_streams

JOB_MODULES = (
    ingest,
    site_store,
    profiles,
    history,
    features,
    matching,
    prediction,
    cross_validation,
    full_training,
    next_delivery,
    images,
    digits,
    merge_trees,
    posts,
    tuning,
    invitation_streams,
    image_streams,
)
JOBS = {job.__name__: job for module in JOB_MODULES for job in module.JOBS}


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[1:]


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation, default
) -> None:
    flag = "--" + name.replace("_", "-")
    if default is inspect.Parameter.empty:
        parser.add_argument(flag, required=True)
    elif annotation is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
    else:
        arg_type = (typing.get_args(annotation) or [annotation])[0]
        nargs = "+" if typing.get_origin(annotation) is Sequence else None
        parser.add_argument(
            flag,
            type=arg_type,
            nargs=nargs,
            default=default,
            help="default: %(default)s",
        )


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser from the job signatures."""
    parser = argparse.ArgumentParser(
        prog="cohortcast", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in _get_job_parameters(job):
            if dataclasses.is_dataclass(parameter.default):
                for field in dataclasses.fields(parameter.default):
                    _add_option(
                        subparser,
                        field.name,
                        field.type,
                        getattr(parameter.default, field.name),
                    )
            else:
                _add_option(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
        subparser.add_argument(
            "--result",
            help="a new folder for the result as Parquet; without it, some rows are shown",
        )
    return parser


def build_job_kwargs(job: Callable, options: dict) -> dict:
    """Build a job's keyword arguments from parsed options, reconstructing any settings dataclasses."""

    def resolve_argument(parameter: inspect.Parameter):
        if not dataclasses.is_dataclass(parameter.default):
            return options[parameter.name]
        overrides = {
            field.name: options[field.name]
            for field in dataclasses.fields(parameter.default)
        }
        return dataclasses.replace(parameter.default, **overrides)

    return {
        parameter.name: resolve_argument(parameter)
        for parameter in _get_job_parameters(job)
    }


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Configure logging, run the selected job, and write its result to Parquet or show it."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("cohortcast").setLevel(logging.INFO)
    job = jobs[options["job"]]
    result_df = job(build_session(), **build_job_kwargs(job, options))
    if options["result"]:
        result_df.write.parquet(options["result"])
    else:
        result_df.show()
