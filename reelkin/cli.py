"""Command-line interface. A job's options are the keyword-only parameters of its function."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from reelkin import jobs, streaming
from reelkin.plans.scratch import release_scratch
from reelkin.session import build_session
from reelkin.sources.output import Output

Job = Callable[..., DataFrame]

# Options shared by all jobs. They configure the session's ``TextFormat``.
_TEXT_OPTIONS = {
    "separator": {"help": "between the fields of a text line (default: ::)"},
    "encoding": {"help": "of catalogue lines (default: ISO-8859-1)"},
    "strict": {
        "help": "stop at any bad line",
        "action": "store_const",
        "const": "true",
    },
}


def discover_jobs() -> dict[str, Job]:
    """Find the job packages' public functions that take ``spark`` and ``data_dir`` first."""
    jobs_by_name = {}
    for package in (jobs, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                leading_params = list(inspect.signature(function).parameters)[:2]
                if leading_params == ["spark", "data_dir"] and not name.startswith("_"):
                    jobs_by_name[name] = function
    return jobs_by_name


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    default = parameter.default
    if parameter.name == "targets":
        parser.add_argument(
            flag, type=int, nargs="+", help="the users to work for, by id"
        )
        return
    if isinstance(default, bool):
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
        return
    is_multi_value = isinstance(default, tuple)
    parser.add_argument(
        flag,
        type=(
            str if default is None else type(default[0] if is_multi_value else default)
        ),
        nargs="+" if is_multi_value else None,
        default=default,
        help="default: %(default)s",
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "reelkin", description="Collaborative filtering on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted(discover_jobs().items()):
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="folder of input tables or text files")
        subparser.add_argument(
            "out_dir", help="folder in which the results are published"
        )
        for parameter in inspect.signature(job).parameters.values():
            if (
                parameter.kind is parameter.KEYWORD_ONLY
                and parameter.name not in _TEXT_OPTIONS
            ):
                _add_option(subparser, parameter)
        for name, settings in _TEXT_OPTIONS.items():
            subparser.add_argument(f"--{name}", **settings)
    return parser


def run(
    spark: SparkSession, job: Job, data_dir: str, out_dir: str, **options
) -> DataFrame:
    """Run a job. If it takes no ``out_dir``, publish its result under the job's name."""
    if "out_dir" in inspect.signature(job).parameters:
        return job(spark, data_dir, out_dir, **options)
    return Output(spark, out_dir).publish(
        **{job.__name__: job(spark, data_dir, **options)}
    )


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("reelkin").setLevel(logging.INFO)
    text_conf = {
        f"spark.reelkin.text.{name}": options.pop(name) for name in _TEXT_OPTIONS
    }
    conf_overrides = {key: value for key, value in text_conf.items() if value}
    with build_session(f"reelkin {options['job'].__name__}", conf_overrides) as spark:
        try:
            run(spark, **options).show()
        finally:
            release_scratch(spark)
