"""Command-line interface. Failed validations and checks exit with 1 so a scheduler can stop."""

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from punctua.cli import batch, recordings, streams
from punctua.session import build_session


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "punctua", description="Transit delay analytics on Spark."
    )
    parser.set_defaults(needs_session=True)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for module in (streams, batch, recordings):
        module.register(subparsers)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("punctua").setLevel(logging.INFO)
    if spark is None and args.needs_session:
        spark = build_session()
    try:
        return args.handler(spark, args) or 0
    except FileNotFoundError as exc:
        print(exc, file=sys.stderr)
        return 1
