"""Run a job from the command line: ``python -m tallyloom JOB ARGUMENTS``."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from tallyloom import plans
from tallyloom.session import build_session

MAX_DISPLAY_ROWS = 20

JobRegistry = dict[str, Callable[..., DataFrame]]


def get_module_jobs(module: ModuleType) -> JobRegistry:
    """Return the public functions defined in ``module`` that take ``spark`` first and return a DataFrame."""
    jobs = {}
    for name, function in inspect.getmembers(module, inspect.isfunction):
        signature = inspect.signature(function)
        is_job = (
            next(iter(signature.parameters), None) == "spark"
            and signature.return_annotation is DataFrame
        )
        if (
            is_job
            and function.__module__ == module.__name__
            and not name.startswith("_")
        ):
            jobs[name] = function
    return jobs


def find_jobs() -> JobRegistry:
    """Discover the jobs in all modules of the ``plans`` package."""
    module_names = [
        info.name for info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    ]
    return {
        name: job
        for module in map(importlib.import_module, module_names)
        for name, job in get_module_jobs(module).items()
    }


def _build_parser(jobs: JobRegistry) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyloom", description="Run one job and show or store its result."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--result",
            help="a new folder for the result as Parquet; by default its start is shown",
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            option = "--" + parameter.name.replace("_", "-")
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name)
            elif parameter.default is False:
                subparser.add_argument(option, action="store_true")
            elif isinstance(parameter.default, int):
                subparser.add_argument(option, type=int, default=parameter.default)
            elif parameter.default is None:
                subparser.add_argument(option)
    return parser


def main(argv: Sequence[str] | None = None, jobs: JobRegistry | None = None) -> None:
    args = vars(_build_parser(jobs or find_jobs()).parse_args(argv))
    job = args.pop("job")
    result_dir = args.pop("result")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tallyloom").setLevel(logging.INFO)
    result_df = job(build_session(), **args)
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show(MAX_DISPLAY_ROWS)


if __name__ == "__main__":
    main()
