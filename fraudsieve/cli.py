"""Run any job from the command line: ``python -m fraudsieve <job> --data-dir <folder> ...``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from fraudsieve.plans import (
    ensembling,
    explanation,
    exploration,
    features,
    ingest,
    preparation,
    quality,
    review,
    scoring,
    training,
    workflows,
)
from fraudsieve.session import build_session, log
from fraudsieve.streaming import alerts, deliveries, merging, monitoring, recipients

JOB_MODULES = (
    *(
        workflows,
        ingest,
        exploration,
        features,
        preparation,
        training,
        ensembling,
        quality,
        explanation,
        review,
    ),
    *(scoring, deliveries, merging, monitoring, alerts, recipients),
)


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``modules`` whose first parameter is ``spark``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters), None) == "spark"
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job and one option per job parameter."""
    parser = argparse.ArgumentParser(
        prog="fraudsieve", description="Fraud detection jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            option = f"--{parameter.name.replace('_', '-')}"
            default = parameter.default
            if default is inspect.Parameter.empty:
                subparser.add_argument(option, required=True)
            elif isinstance(default, bool):
                subparser.add_argument(
                    option, default=default, action=argparse.BooleanOptionalAction
                )
            else:
                subparser.add_argument(
                    option,
                    default=default,
                    type=str if default is None else type(default),
                )
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the result as Parquet here instead of showing it",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run a job, then either show the first rows of its result or save the full result as Parquet."""
    options = vars(build_parser(modules).parse_args(argv))
    job = discover_jobs(modules)[options.pop("job")]
    output_path = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    result_df = job(build_session(), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=40)
