"""Command-line interface: `python -m tallybook <job> <input_dir> [options]`.

Every public function in `tallybook.plans` is exposed as a job, with its keyword parameters as options.
"""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from importlib import import_module
from types import NoneType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame

from tallybook import plans
from tallybook.session import build_session
from tallybook.sources.books import Books
from tallybook.sources.tables import Table


def _find_jobs() -> dict[str, Callable[..., DataFrame]]:
    module_names = (
        module_info.name
        for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    )
    modules = (
        import_module(name) for name in module_names if not name.endswith("_sql")
    )
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = _find_jobs()

# These options have no CLI default: it would not fit the user's data, or would make the output hard to find.
ASKED_FOR = ("output_dir", "as_of", "cutoff", "invoice_no", "first_number")

# The CLI warns about duplicate numbers before running these reports. Jobs that issue documents log their own warning.
_REPORT_MODULES = (
    "revenue",
    "clients",
    "receivables",
    "payments",
    "estimates",
    "predictions",
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    job, master, show, save = (
        options.pop(name) for name in ("job", "master", "show", "save")
    )
    if missing := _missing_options(options):
        parser.error(f"{job} needs {' and '.join(map(_flag, missing))}")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tallybook").setLevel(logging.INFO)

    spark = build_session(master)
    if JOBS[job].__module__.rpartition(".")[2] in _REPORT_MODULES:
        Books(spark, options["input_dir"]).warn_of_repeated_numbers()
    result_df = JOBS[job](
        spark, **{name: value for name, value in options.items() if value is not None}
    )
    if save:
        Table(spark, save).replace(result_df)
    else:
        result_df.show(show, truncate=False)


def _missing_options(options: Mapping[str, Any]) -> list[str]:
    """Return the names of required options that were not provided.

    For jobs that filter by `days`, `invoice_no` is optional and `as_of` is required only to anchor the lookback window.
    """
    required = set(ASKED_FOR)
    if "days" in options:
        required.remove("invoice_no")
        if options["days"] is None or options.get("invoice_no") is not None:
            required.remove("as_of")
    return [
        name for name, value in options.items() if name in required and value is None
    ]


def _flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallybook", description="Invoicing and receivables on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "input_dir", help="folder with the input tables or raw files"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            subparser.add_argument(
                _flag(parameter.name), **_build_option_kwargs(parameter)
            )
        subparser.add_argument(
            "--master",
            help="Spark master, such as local[8]; leave it out under spark-submit",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=50,
            metavar="ROWS",
            help="rows to print (default: 50)",
        )
        subparser.add_argument(
            "--save",
            metavar="TABLE",
            help="store the whole result there instead of printing",
        )
    return parser


def _build_option_kwargs(parameter: inspect.Parameter) -> dict[str, Any]:
    annotation = parameter.annotation
    default = None if parameter.name in ASKED_FOR else parameter.default
    if get_origin(annotation) is Sequence:
        return {
            "default": default,
            "nargs": "+",
            "help": f"default: {' '.join(default)}",
        }
    kwargs = {
        "default": default,
        "help": None if default is None else "default: %(default)s",
    }
    value_type = next(
        (member for member in get_args(annotation) if member is not NoneType),
        annotation,
    )
    if value_type is bool:
        return kwargs | {"action": argparse.BooleanOptionalAction}
    if value_type is date:
        return kwargs | {"type": _day, "metavar": "YYYY-MM-DD|today"}
    return kwargs | {"type": value_type}


def _day(text: str) -> date:
    return date.today() if text == "today" else date.fromisoformat(text)
