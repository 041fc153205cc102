"""Run a job or query on a folder of input tables."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

from matchmart.analytics import queries as analytics
from matchmart.functions.keys import Sites
from matchmart.jobs import (
    api_tables,
    appearances,
    archiving,
    compaction,
    importing,
    inbox,
    intake,
    mending,
    publishing,
    refresh,
    staged,
    star_schema,
)
from matchmart.models import queries as models
from matchmart.plans import queries as plans
from matchmart.quality import queries as quality
from matchmart.runtime import build_session
from matchmart.sinks.csv_folders import write_csv
from matchmart.sinks.database import DatabaseWarehouse
from matchmart.sources import queries as sources
from matchmart.sources.schedules import PAIRING_STRATEGIES
from matchmart.steps import joining, reading, storing
from matchmart.streaming import queries as streaming
from matchmart.streaming import service

_LOAD_MODULES = (
    star_schema,
    refresh,
    publishing,
    intake,
    appearances,
    api_tables,
    staged,
)
_MAINTENANCE_MODULES = (inbox, mending, archiving, importing, compaction)
_QUERY_MODULES = (
    sources,
    plans,
    quality,
    analytics,
    models,
    streaming,
    service,
    reading,
    joining,
    storing,
)
_MODULES = (*_LOAD_MODULES, *_MAINTENANCE_MODULES, *_QUERY_MODULES)


def _json_file(path: str) -> dict[str, str]:
    return json.loads(Path(path).read_text(encoding="utf-8"))


_DAY = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_JDBC = {
    "type": _json_file,
    "metavar": "FILE",
    "help": "a JSON file of Spark JDBC options: url, user and so on",
}

# argparse settings for parameters that are not plain strings.
_OPTIONS = {
    **dict.fromkeys(("start", "stop", "run_date", "first_run_date", "cutoff"), _DAY),
    "job": {"choices": service.JOBS},
    "lists": {
        "metavar": "FOLDER",
        "help": "a Parquet warehouse whose mended lists are to be used",
    },
    "options": _JDBC,
    "pairing": {"choices": PAIRING_STRATEGIES},
    "strict": {"action": "store_true", "help": "fail on missing or unusable documents"},
    "target": {"metavar": "FOLDER", "help": "the Parquet warehouse to write to"},
}


def discover_commands(
    modules: Sequence[ModuleType] = _MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in `modules` whose first parameters are `spark` and `data_dir`, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _add_arguments(parser: argparse.ArgumentParser, command: Callable) -> None:
    parser.add_argument("data_dir", help="the folder of input tables")
    for parameter in list(inspect.signature(command).parameters.values())[2:]:
        if parameter.name == "sites":
            for field in fields(Sites):
                parser.add_argument(
                    f"--{field.name.replace('_', '-')}", default=field.default
                )
            continue
        settings = {
            "required": parameter.default is parameter.empty,
            **_OPTIONS.get(parameter.name, {}),
        }
        if parameter.annotation in (int, int | None):
            settings["type"] = int
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            default=argparse.SUPPRESS,
            **settings,
        )
        if parameter.name == "target":
            parser.add_argument("--database", default=argparse.SUPPRESS, **_JDBC)
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the result to a new folder instead of showing its top",
    )
    parser.add_argument(
        "--format",
        choices=("parquet", "csv"),
        default="parquet",
        help="the format for --save",
    )


def _build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="matchmart", description=__doc__)
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for name, command in discover_commands(modules).items():
        description = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(command=command)
        _add_arguments(subparser, command)
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _MODULES
) -> None:
    """Parse the command line, run the selected command from `modules`, and show or save its result."""
    parser = _build_parser(modules)
    arguments = vars(parser.parse_args(argv))
    if "database" in arguments and "target" in arguments:
        parser.error("give --target or --database, not both")
    command, output_path, file_format = (
        arguments.pop(name) for name in ("command", "save", "format")
    )
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("matchmart").setLevel(logging.INFO)

    spark = build_session()
    if "database" in arguments:
        arguments["target"] = DatabaseWarehouse(spark, arguments.pop("database"))
    if "sites" in inspect.signature(command).parameters:
        arguments["sites"] = Sites(
            **{field.name: arguments.pop(field.name) for field in fields(Sites)}
        )
    result = command(spark, **arguments)
    if output_path is None:
        result.show(truncate=False)
    elif file_format == "csv":
        write_csv(result, output_path, mode="errorifexists")
    else:
        result.write.parquet(output_path)
