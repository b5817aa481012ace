"""Command-line interface for running jobs, SQL queries and warehouse maintenance."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any, get_args

from pyspark.sql import DataFrame, SparkSession

from pulsemart import streaming
from pulsemart.operators.constraints import ConstraintError
from pulsemart.plans import (
    analysis,
    estimates,
    learning,
    load,
    maintain,
    quality,
    reporting,
)
from pulsemart.plans.load.catalogs import seed_catalogs
from pulsemart.plans.load.ingest import receive_extract_files
from pulsemart.plans.maintain.insert import insert_rows
from pulsemart.plans.reporting.stored_views import register_warehouse
from pulsemart.session import get_session
from pulsemart.sources.tables import Tables
from pulsemart.sources.upkeep import compact_table, superseded_folders
from pulsemart.sources.workspace import temporary_intermediates
from pulsemart.streaming.runner import TriggerConfig

_GROUPS = (load, reporting, maintain, quality, analysis, estimates, learning, streaming)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(group, name) for group in _GROUPS for name in group.__all__
}


def query_warehouse(spark: SparkSession, source: str, statement: str) -> DataFrame:
    """Run a SQL query over a warehouse's tables and its three views."""
    register_warehouse(spark, source)
    return spark.sql(statement)


def insert_query(
    spark: SparkSession, target: str, table: str, statement: str
) -> Tables:
    """Insert the result of a SQL query into a table, unless it would violate a constraint."""
    return insert_rows(spark, target, table, query_warehouse(spark, target, statement))


# These commands return the names of published tables or directories instead of a DataFrame.
_COMMANDS = {
    "seed_catalogs": seed_catalogs,
    "receive_extract_files": receive_extract_files,
    "insert": insert_query,
    "compact_table": compact_table,
    "superseded_folders": superseded_folders,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    output_path = options.pop("output", None)
    num_rows = options.pop("rows", None)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("pulsemart").setLevel(logging.INFO)
    spark = get_session()
    with temporary_intermediates(spark):
        try:
            result = command(spark, **options)
        except (ConstraintError, FileNotFoundError) as error:
            raise SystemExit(f"pulsemart: {error}") from error
        if not isinstance(result, DataFrame):
            print(*sorted(result), sep="\n")
        elif output_path:
            result.write.parquet(output_path)
        else:
            result.show(num_rows, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="pulsemart", description="A workout warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, function in (_COMMANDS | {"sql": query_warehouse} | JOBS).items():
        description = inspect.getdoc(function)
        summary = description.partition("\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(command=function)
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            _add_parameter(subparser, parameter)
        if name not in _COMMANDS:
            subparser.add_argument(
                "--output", help="a new folder to store the result in, as Parquet"
            )
            subparser.add_argument(
                "--rows", type=int, default=20, help="rows to show otherwise"
            )
    return parser


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a job parameter as a positional argument if it is required, otherwise as an option."""
    name, default = parameter.name, parameter.default
    option = f"--{name.replace('_', '-')}"
    if default is parameter.empty:
        parser.add_argument(name)
    elif name == "target":
        parser.add_argument(
            "--target", help="the folder to publish the job's tables in"
        )
    elif name == "pace":
        help_text = "keep running at an interval such as '1 minute', instead of only catching up"
        parser.add_argument(
            "--every", dest=name, type=TriggerConfig, default=default, help=help_text
        )
    elif default is False:
        parser.add_argument(option, action="store_true")
    else:
        parser.add_argument(
            option,
            type=_get_argument_type(parameter),
            default=default,
            help=f"({default})",
        )


def _get_argument_type(parameter: inspect.Parameter) -> Callable[[str], Any]:
    default = parameter.default
    if default is None:
        return get_args(parameter.annotation)[0]
    if isinstance(default, date):
        return date.fromisoformat
    if isinstance(default, tuple):
        return lambda text: tuple(map(type(default[0]), text.split(",")))
    return type(default)
