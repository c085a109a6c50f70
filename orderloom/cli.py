"""Command-line interface: ``orderloom --settings FILE COMMAND [options]``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.errors import AnalysisException

from orderloom.commands import LOGGED_TABLES, Commands
from orderloom.errors import BadDataError, SettingsError, TableStateError
from orderloom.queries import all_queries
from orderloom.session import session_builder
from orderloom.settings import read_settings

_TIME = {"type": datetime.fromisoformat, "metavar": "TIME"}

# argparse options for each command parameter. Naive times are interpreted as shop local time.
_OPTIONS = {
    "run_at": _TIME
    | {"help": "the time of the run, such as 2024-07-15T10:30 (default: now)"},
    "first_hour": _TIME | {"help": "a time in the first hour that was due"},
    "last_hour": _TIME | {"help": "a time in the last hour that was due"},
    "first_mark": _TIME | {"help": "where extraction starts if it has never run"},
    "dates": {
        "type": date.fromisoformat,
        "nargs": "+",
        "help": "replace only these dates",
    },
    "interval": {
        "help": "keep running, a batch every '30 seconds' or so (default: catch up, end)"
    },
    "target": {"metavar": "PATH", "help": "where to write"},
    "keep": {"action": "store_true", "help": "also add the load to product_snapshots"},
    "reload": {
        "action": "store_true",
        "help": "first replace its products with the CSV",
    },
    "table": {"choices": sorted(LOGGED_TABLES), "help": "the table to read"},
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with a subcommand for each public method of :class:`Commands`."""
    parser = argparse.ArgumentParser(
        prog="orderloom", description="Run a job on the shop's data."
    )
    parser.add_argument(
        "--settings", required=True, metavar="FILE", help="a TOML settings file"
    )
    parser.add_argument(
        "--strict", action="store_true", help="fail instead of setting rows aside"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, method in vars(Commands).items():
        if name.startswith("_"):
            continue
        help_text = inspect.getdoc(method)
        command = subparsers.add_parser(
            _to_kebab_case(name), help=help_text, description=help_text
        )
        command.set_defaults(method=method)
        for param in list(inspect.signature(method).parameters.values())[1:]:
            command.add_argument(
                f"--{_to_kebab_case(param.name)}",
                required=param.default is param.empty,
                default=argparse.SUPPRESS,
                **_OPTIONS[param.name],
            )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = vars(build_parser().parse_args(arguments))
    method, settings_path, strict = map(options.pop, ["method", "settings", "strict"])
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("orderloom").setLevel(logging.INFO)
    try:
        settings = read_settings(settings_path)
        if strict:
            settings = replace(settings, report=replace(settings.report, strict=True))
        spark = session_builder().config(map=dict(settings.spark)).getOrCreate()
        method(Commands(spark, settings), **options)
    except (AnalysisException, BadDataError, SettingsError, TableStateError) as error:
        print(f"orderloom: {error}", file=sys.stderr)
        return 1
    return 0


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
