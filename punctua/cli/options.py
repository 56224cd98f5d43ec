"""Shared command-line options."""

import argparse
from collections.abc import Callable
from datetime import date

from punctua.defaults import TRIGGER_SEC
from punctua.operators.validation import DEFAULT_MIN_FILES, DEFAULT_MIN_ROWS

OPTIONS = {
    "date": dict(
        type=date.fromisoformat,
        nargs="+",
        required=True,
        dest="days",
        metavar="YYYY-MM-DD",
        help="the days to process",
    ),
    "landing": dict(default="landing", help="the landing folder"),
    "silver": dict(default="data/silver", help="the folder of the silver tables"),
    "gold": dict(default="data/gold", help="the folder of the gold table"),
    "staging": dict(default="data/staging", help="the staging area"),
    "table": dict(required=True, help="the serving table's name in the catalog"),
    "location": dict(
        help="where the serving table's files lie, if the catalog lacks the table"
    ),
    "min-files": dict(
        type=int, default=DEFAULT_MIN_FILES, help="least trip-update files of a day"
    ),
    "min-rows": dict(type=int, default=DEFAULT_MIN_ROWS, help="least records of a day"),
    "recording": dict(required=True, help="the folder of recorded Parquet tables"),
    "output": dict(required=True, help="the folder of the table to keep"),
    "checkpoint": dict(required=True, help="the stream's own checkpoint folder"),
    "interval": dict(
        type=int, default=TRIGGER_SEC, help="seconds between micro-batches"
    ),
    "once": dict(action="store_true", help="process what is there and stop"),
}


def add_command(
    subparsers, name: str, handler: Callable, *options: str
) -> argparse.ArgumentParser:
    """Add a subcommand with shared ``options``, using the handler's docstring as help text."""
    parser = subparsers.add_parser(
        name, help=handler.__doc__, description=handler.__doc__
    )
    parser.set_defaults(handler=handler)
    for option in options:
        parser.add_argument(f"--{option}", **OPTIONS[option])
    return parser
