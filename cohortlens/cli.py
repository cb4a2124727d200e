"""Run any job, report, model or stream from the command line."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date
from itertools import chain

from pyspark.sql import DataFrame

import cohortlens
from cohortlens.session import build_session

_COMMAND_PACKAGES = (
    "cohortlens.jobs",
    "cohortlens.reports",
    "cohortlens.models",
    "cohortlens.streaming",
)

# Parameter types exposed as command-line options, mapped to their parsers.
_OPTION_TYPES = {int: int, float: float, date: date.fromisoformat, str | None: str}


def discover_entry_points(
    package_names: Sequence[str] = _COMMAND_PACKAGES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the packages' public functions whose first parameters are `spark` and `input_dir`, keyed by name."""
    entry_points = {}
    packages = map(importlib.import_module, package_names)
    for module in chain.from_iterable(
        pkgutil.iter_modules(pkg.__path__, f"{pkg.__name__}.") for pkg in packages
    ):
        for name, function in inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        ):
            if not name.startswith("_") and list(
                inspect.signature(function).parameters
            )[:2] == ["spark", "input_dir"]:
                entry_points[name] = function
    return dict(sorted(entry_points.items()))


def build_parser(
    package_names: Sequence[str] = _COMMAND_PACKAGES,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per entry point, using its docstring as help and its parameters as options."""
    parser = argparse.ArgumentParser(prog="cohortlens", description=cohortlens.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, function in discover_entry_points(package_names).items():
        docstring = inspect.getdoc(function)
        command = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring,
        )
        command.set_defaults(function=function)
        command.add_argument("input_dir", help="folder of the input tables")
        command.add_argument(
            "--output",
            help="new folder for the result; without it, a few rows are shown",
        )
        command.add_argument(
            "--format", default="parquet", choices=["parquet", "orc", "csv", "json"]
        )
        for parameter in inspect.signature(function).parameters.values():
            option = f"--{parameter.name.replace('_', '-')}"
            if parameter.annotation is bool:
                command.add_argument(
                    option,
                    action=argparse.BooleanOptionalAction,
                    default=parameter.default,
                )
            elif parameter.annotation in _OPTION_TYPES:
                command.add_argument(
                    option,
                    type=_OPTION_TYPES[parameter.annotation],
                    default=parameter.default,
                    help="default: %(default)s",
                )
    return parser


def main(
    argv: Sequence[str] | None = None, package_names: Sequence[str] = _COMMAND_PACKAGES
) -> None:
    """Parse the arguments, run the selected command, and write or show its result."""
    options = vars(build_parser(package_names).parse_args(argv))
    function = options.pop("function")
    output = options.pop("output")
    file_format = options.pop("format")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cohortlens").setLevel(logging.INFO)
    result = function(build_session(), **options)
    if output:
        result.write.save(output, file_format, header=True)
    else:
        result.show(truncate=False)
