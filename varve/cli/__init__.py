"""Command-line interface for running jobs manually or from a scheduler.

Cluster, storage and database settings are Spark configuration: pass them to ``spark-submit``.
"""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from varve.cli import analyses, loads, streams, tables
from varve.cli.common import UsageError
from varve.plans.outcomes import LoadFailedError

logger = logging.getLogger("varve")


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Each command sets ``run`` to a handler that takes the session and parsed arguments."""
    parser = argparse.ArgumentParser(
        prog="varve", description="A sales lakehouse in four layers."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for module in (loads, streams, tables, analyses):
        module.add_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return 0 on success, or 1 if any tables could not be loaded."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        args.run(SparkSession.builder.appName("varve").getOrCreate(), args)
    except UsageError as exc:
        parser.error(str(exc))
    except LoadFailedError as load_error:
        logger.error("Not loaded: %s", load_error)
        return 1
    return 0
