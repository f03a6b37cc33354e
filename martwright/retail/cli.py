"""Command-line interface. Each job is exposed as a subcommand, with its parameters as options."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

import martwright.retail
from martwright.functions.dates import to_utc, utc_now
from martwright.quality.suite import ChecksFailedError, raise_on_error
from martwright.session import build_session
from martwright.sources.layout import DEFAULT_LAYOUT, Layout
from martwright.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Jobs in these packages report check results in their ``status`` column.
_STATUS_REPORTING_PACKAGES = ("martwright.retail.audits.", "martwright.retail.runs.")


def _time(text: str) -> datetime:
    return utc_now() if text == "now" else to_utc(datetime.fromisoformat(text))


def _parse_layout(text: str) -> Layout:
    return Layout(*text.split(":", maxsplit=2))


class _ThresholdsAction(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None) -> None:
        setattr(
            namespace,
            self.dest,
            {
                label: int(minimum)
                for label, minimum in (pair.split("=") for pair in values)
            },
        )


_OPTION_BY_TYPE = {
    "str": {},
    "int": {"type": int},
    "bool": {"action": argparse.BooleanOptionalAction},
    "date": {"type": date.fromisoformat, "metavar": "DATE"},
    "datetime": {"type": _time, "metavar": "TIME|now"},
    "Sequence[str]": {"nargs": "+"},
    "Sequence[datetime]": {"type": _time, "nargs": "*", "metavar": "TIME"},
    "Mapping[str, int]": {
        "action": _ThresholdsAction,
        "nargs": "+",
        "metavar": "LABEL=FLOOR",
    },
    "Layout": {
        "type": _parse_layout,
        "metavar": "PARTITION_COLUMN:TIME_COLUMN[:PERIOD]",
    },
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions in the retail packages that take a SparkSession and return a DataFrame."""
    jobs = {}
    for module in pkgutil.walk_packages(
        martwright.retail.__path__, "martwright.retail."
    ):
        for name, function in inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        ):
            if (
                function.__module__ == module.name
                and not name.startswith("_")
                and _is_job(function)
            ):
                jobs[name] = function
    return jobs


def _is_job(function: Callable) -> bool:
    hints = function.__annotations__
    return next(iter(hints), None) == "spark" and hints.get("return") == "DataFrame"


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="martwright", description="Run a job of the retail warehouse."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted(discover_jobs().items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows of the result to print",
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_parameter(subparser, parameter)
    return parser


def _add_parameter(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    if parameter.name == "target":
        subparser.add_argument(
            "--target", metavar="WAREHOUSE_DIR", help="default: a new scratch folder"
        )
        subparser.add_argument(
            "--warehouse-name", help="prefix of the target's schemas in the catalog"
        )
        return
    settings = _OPTION_BY_TYPE[parameter.annotation.removesuffix(" | None")]
    default = parameter.default
    if default is inspect.Parameter.empty:
        subparser.add_argument(parameter.name, **settings)
    else:
        option = "--" + parameter.name.replace("_", "-")
        subparser.add_argument(
            option,
            default=default,
            help=f"default: {_format_default(parameter)}",
            **settings,
        )


def _format_default(parameter: inspect.Parameter) -> str:
    default = parameter.default
    if isinstance(default, Mapping):
        return " ".join(f"{label}={minimum}" for label, minimum in default.items())
    if default in (None, (), DEFAULT_LAYOUT):
        return "now" if parameter.name == "as_of" else "none"
    return ", ".join(map(str, default)) if isinstance(default, tuple) else str(default)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job. Return exit code 1 if a data quality or freshness check reports an error; warnings return 0."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    num_rows = options.pop("show")
    warehouse_name = options.pop("warehouse_name", None)
    logging.basicConfig(format="%(levelname)s %(message)s")
    spark = build_session()
    if options.get("target"):
        options["target"] = Warehouse(spark, options["target"], warehouse_name)
    try:
        result = job(spark, **options)
        result.show(num_rows, truncate=40)
        if (
            job.__module__.startswith(_STATUS_REPORTING_PACKAGES)
            and "status" in result.columns
        ):
            raise_on_error(result)
    except ChecksFailedError as exc:
        logger.error("Checks failed: %s", exc)
        return 1
    return 0
