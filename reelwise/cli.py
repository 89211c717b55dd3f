"""Run any job from the command line: `python -m reelwise JOB --input-dir IN --output-dir OUT`.

A job's parameters are its options. Values other than text are written as JSON, such as `[10, 50]`.
"""

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass, replace
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

from reelwise import jobs
from reelwise.session import build_session
from reelwise.sources.tables import write_table
from reelwise.streaming import jobs as streaming_jobs

type Jobs = dict[str, Callable[..., DataFrame]]


def discover_jobs(*modules: ModuleType) -> Jobs:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_jobs() -> Jobs:
    """Return all batch and streaming movie jobs, keyed by name."""
    modules = [
        import_module(f"{jobs.__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(jobs.__path__)
    ]
    return discover_jobs(*modules, streaming_jobs)


def build_parser(offered: Jobs | None = None) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser("reelwise", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in (offered or get_all_jobs()).items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring,
        )
        subparser.add_argument(
            "--output-dir", required=True, help="where results are stored"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name not in ("spark", "output_dir"):
                required = parameter.default is parameter.empty
                subparser.add_argument(
                    "--" + parameter.name.replace("_", "-"),
                    type=_get_value_parser(parameter),
                    required=required,
                    default=argparse.SUPPRESS,
                    help=None if required else f"default: {parameter.default}",
                )
    return parser


def main(argv: Sequence[str] | None = None, offered: Jobs | None = None) -> None:
    """Run a job. If it takes no `output_dir`, write its result to a table named after the job."""
    options = vars(build_parser(offered).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("reelwise").setLevel(logging.INFO)
    job_name = options.pop("job")
    job = (offered or get_all_jobs())[job_name]
    spark = build_session()
    if "output_dir" in inspect.signature(job).parameters:
        job(spark, **options)
    else:
        output_dir = options.pop("output_dir")
        write_table(job(spark, **options), output_dir, job_name)


def _get_value_parser(parameter: inspect.Parameter) -> Callable[[str], object]:
    if is_dataclass(parameter.default):
        return lambda text: replace(parameter.default, **json.loads(text))
    return str if parameter.annotation in (str, str | None) else json.loads
